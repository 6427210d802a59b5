"""Reconciliation of totals: Spark jobs against their reference SQL, plus worked cases."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from twinledger.operators import totals as T
from twinledger.plans import reconcile

LAZY = [
    ("reconcile_summary", reconcile.reconcile_summary),
    ("top_differences", reconcile.top_differences),
    ("category_status_totals", reconcile.category_status_totals),
    ("filter_results", reconcile.filter_results),
    ("sort_results", reconcile.sort_results),
    ("result_page", reconcile.result_page),
    ("amount_delta_status", reconcile.amount_delta_status),
    ("sum_by_key", reconcile.sum_by_key),
    ("map_ids", reconcile.map_ids),
    ("categorize", reconcile.categorize),
    ("normalize_amounts", reconcile.normalize_amounts),
    ("format_amounts", reconcile.format_amounts),
    ("comparison_key", reconcile.comparison_key),
    ("load_lookup", reconcile.load_lookup),
    ("load_code_catalog", reconcile.load_code_catalog),
    ("derived_columns", reconcile.derived_columns),
]


def test_rerun_replaces_stored_result(spark, tiny, tmp_path):
    first = reconcile.reconcile_totals(spark, tiny, out_dir=str(tmp_path), run_id="r1")
    again = reconcile.reconcile_totals(spark, tiny, out_dir=str(tmp_path), run_id="r1")
    assert again.count() == first.count()
    assert again.exceptAll(first).count() == 0


def _lines(spark, rows, legacy=True):
    cols = "pers_no string, wage_type string, amount string"
    return spark.createDataFrame(rows, cols)


def test_worked_case_sums_and_drops_unmapped(spark):
    legacy = _lines(spark, [("1", "A", "10.00"), ("1", "A", "20.00"), ("9", "A", "5.00")])
    new = _lines(spark, [("100", "A", "25.00")])
    id_map = spark.createDataFrame([("1", "100")], "legacy_pers_no string, new_pers_no string")
    catalog = spark.createDataFrame([("A", "a", "Earnings")], "wage_type string, long_text string, category string")
    rows = T.reconcile_totals(legacy, new, id_map, catalog).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.ecp_id, r.ecc_amount, r.ecp_amount, r.difference) == ("100", Decimal("30.00"), Decimal("25.00"), Decimal("-5.00"))
    assert r.status == "Matched" and r.wage_category == "Earnings"


@pytest.mark.parametrize("rule,expected", [
    ("sign", ["Matched", "ECC Only", "ECC Only", "ECP Only", "ECP Only", "ECP Only"]),
    ("presence", ["Matched", "ECC Only", "Matched", "Matched", "ECC Only", "Matched"]),
])
def test_status_rules(spark, rule, expected):
    # (ecc, ecp, has_ecc, has_ecp): (100, 90), (100, absent), (100, -5), (-5, -5), (-5, absent), (0, 0)
    rows = [(100, 90, True, True), (100, 0, True, False), (100, -5, True, True),
            (-5, -5, True, True), (-5, 0, True, False), (0, 0, True, True)]
    df = spark.createDataFrame(rows, "ecc int, ecp int, has_ecc boolean, has_ecp boolean")
    got = df.select(T.status_column(F.col("ecc"), F.col("ecp"), F.col("has_ecc"), F.col("has_ecp"), rule)).collect()
    assert [r[0] for r in got] == expected


def test_unknown_sort_column_fails_before_any_job(spark, tiny):
    with pytest.raises(ValueError, match="unknown sort column"):
        reconcile.sort_results(spark, tiny, sort=[("no_such_column", "asc")])


def test_top_differences_ties_break_on_key(spark):
    df = spark.createDataFrame(
        [("2", "A", "X", Decimal("0"), Decimal("5"), Decimal("5"), "ECP Only"),
         ("1", "A", "X", Decimal("5"), Decimal("0"), Decimal("-5"), "ECC Only")],
        "ecp_id string, wage_type string, wage_category string, ecc_amount decimal(18,2), "
        "ecp_amount decimal(18,2), difference decimal(18,2), status string",
    )
    for parts in (1, 2):
        top = T.top_differences(df.repartition(parts), 1).collect()
        assert [r.ecp_id for r in top] == ["1"]


def test_stored_run_serves_filters_and_pages(spark, tiny, tmp_path):
    reconcile.reconcile_totals(spark, tiny, out_dir=str(tmp_path), run_id="r")
    run = str(tmp_path / "r")
    live = reconcile.compute_totals(spark, tiny)
    stored = reconcile.filter_results(spark, tiny, status="ECP Only", results_dir=run)
    computed = reconcile.filter_results(spark, tiny, status="ECP Only")
    assert stored.exceptAll(computed).count() == 0 and computed.exceptAll(stored).count() == 0
    assert reconcile.filter_results(spark, tiny, status="no such status").count() == 0

    sort = [("difference", "desc"), ("wage_type", "asc")]
    page = reconcile.result_page(spark, tiny, status="Matched", sort=sort, page=2, page_size=10, results_dir=run).collect()
    matched = live.where("status = 'Matched'").orderBy(
        F.col("difference").desc_nulls_last(), F.col("wage_type").asc_nulls_first(),
        F.col("ecp_id").asc_nulls_first(), F.col("wage_type").asc_nulls_first(),
    ).collect()
    assert [r.row_pos for r in page] == list(range(11, 21))
    assert [(r.ecp_id, r.wage_type) for r in page] == [(r.ecp_id, r.wage_type) for r in matched[10:20]]
    assert {(r.total_rows, r.has_prev) for r in page} == {(len(matched), True)}
    beyond = reconcile.result_page(spark, tiny, page=10**6, page_size=10)
    assert beyond.count() == 0


def test_page_size_limits(spark, tiny):
    with pytest.raises(ValueError):
        reconcile.result_page(spark, tiny, page_size=5)
