"""Entity-first comparison, exploration and pseudonymization."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql
from twinledger.operators import explore as X
from twinledger.operators import pseudonymize as P
from twinledger.plans import entity_first, explore, pseudonymize

LAZY = [
    ("matched_totals", entity_first.matched_totals),
    ("unmatched_persons", entity_first.unmatched_persons),
    ("mapped_summary", entity_first.mapped_summary),
    ("sample_per_person", entity_first.sample_per_person),
    ("person_pair_counts", entity_first.person_pair_counts),
    ("group_records", entity_first.group_records),
    ("lookup_profile", entity_first.lookup_profile),
    ("filter_records", explore.filter_records),
    ("search_records", explore.search_records),
    ("dataset_stats", explore.dataset_stats),
    ("person_summary", explore.person_summary),
    ("pseudonymize_hash", pseudonymize.pseudonymize_hash),
    ("pseudonymize_sequential", pseudonymize.pseudonymize_sequential),
]
WRITING = [
    ("mapped_comparison", entity_first.mapped_comparison),
    ("pseudonym_audit", pseudonymize.pseudonym_audit),
    ("pseudonymize_exports", pseudonymize.pseudonymize_exports),
    ("write_delimited", pseudonymize.write_delimited),
]


@pytest.mark.parametrize("name,job", WRITING, ids=[n for n, _ in WRITING])
def test_written_outputs_match_reference_sql(spark, odd_dir, tmp_path, name, job):
    assert_matches_sql(job(spark, odd_dir, out_dir=str(tmp_path)), odd_dir, name)


def test_write_delimited_round_trips_in_utf16(spark, odd_dir, tmp_path):
    df = pseudonymize.write_delimited(spark, odd_dir, encoding="utf-16le", out_dir=str(tmp_path))
    assert_matches_sql(df, odd_dir, "write_delimited")


def test_exact_kth_value_against_sorting(spark):
    values = [Decimal(v) / 100 for v in [5, -3, 1000000, 7, 7, 7, 250000, -999999, 42, 0, 13]]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(18,2)")
    ordered = sorted(values)
    for k in range(len(values)):
        assert X.exact_kth_value(df, "v", k, buckets=4) == ordered[k]


def test_upper_median_and_junk_amounts(spark):
    lines = spark.createDataFrame(
        [("A", "W", a) for a in ["1", "2", "3", "4"]], "emp_name string, wage_type string, amount string"
    )
    assert X.dataset_stats(lines).first().median == Decimal("3.00")
    mixed = spark.createDataFrame(
        [("A", "W", None), ("A", "W", "10")], "emp_name string, wage_type string, amount string"
    )
    row = X.dataset_stats(mixed).first()
    assert (row.min, row.mean, row.median) == (Decimal("0.00"), Decimal("5.00"), Decimal("10.00"))


def test_nan_counts_as_zero_in_search(spark):
    lines = spark.createDataFrame(
        [("f", 1, "1", "202401", "W", "NaN"), ("f", 2, "1", "202401", "W", "10")],
        "file_name string, line_no bigint, pers_no string, for_period string, wage_type string, amount string",
    )
    got = X.search_records(lines, min_amount=0).collect()
    assert len(got) == 2 and got[0].amount_value == Decimal("0.00")


def test_hash_token_example(spark):
    df = spark.createDataFrame([("abc",), ("  abc  ",), ("   ",), (None,)], "emp_name string")
    got = [r[0] for r in df.select(P.hash_names(F.col("emp_name"))).collect()]
    assert got == ["USER_BA7816BF", "USER_BA7816BF", "   ", None]


def test_sequential_tokens_by_first_appearance(spark):
    df = spark.createDataFrame(
        [("f", 1, "B"), ("f", 2, "A"), ("f", 3, "B"), ("f", 4, " ")], "file_name string, line_no bigint, emp_name string"
    )
    tokens = P.tokens_by_first_appearance(df, ["file_name", "line_no"])
    got = P.apply_tokens(df, tokens).orderBy("line_no").select("name_token").collect()
    assert [r[0] for r in got] == ["EMP_00001", "EMP_00002", "EMP_00001", " "]


def test_saved_map_reuses_tokens(spark, tiny, tmp_path):
    first = tmp_path / "first"
    pseudonymize.pseudonymize_exports(spark, tiny, out_dir=str(first))
    saved = str(first / "restricted" / "name_map")
    again = pseudonymize.pseudonymize_exports(spark, tiny, out_dir=str(tmp_path / "again"), saved_map_dir=saved)
    before = spark.read.parquet(saved)
    after = spark.read.parquet(str(tmp_path / "again" / "restricted" / "name_map"))
    assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0
    assert again.count() > 0


def test_unmapped_person_shows_five_lines_and_group_count(spark):
    lines = spark.createDataFrame(
        [("9", "A" if i < 4 else "B", "f", i, "1.00") for i in range(7)],
        "pers_no string, wage_type string, file_name string, line_no bigint, amount string",
    )
    empty = lines.limit(0)
    id_map = spark.createDataFrame([], "legacy_pers_no string, new_pers_no string, row_no bigint, first_row_no bigint")
    catalog = spark.createDataFrame([], "wage_type string, long_text string, category string")
    from twinledger.operators import entity_first as E

    rows = E.unmatched_persons(lines, empty, id_map, catalog).collect()
    assert len(rows) == 5
    assert {(r.status, r.ecp_id, r.groups) for r in rows} == {("ECC Only", "Not Mapped", 2)}


def test_group_records_by_name(spark):
    # Names and amounts are made up for the test.
    from twinledger.operators import entity_first as E

    lines = spark.createDataFrame(
        [("f", 2, "1", " Ann ", "A", "1.00"), ("f", 1, "1", "Ann", "B", "2.00"), ("f", 3, "2", "  ", "A", "3.00")],
        "file_name string, line_no bigint, pers_no string, emp_name string, wage_type string, amount string",
    )
    rows = E.group_records_by_name(lines).collect()
    assert [(r.name, r.n_lines, [x.line_no for x in r.lines]) for r in rows] == [("Ann", 2, [1, 2])]
