"""Migration checks against plain-Python readings of the same tables, and worked cases."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import rawfiles
from tests.payroll import amount, clean, pay, table, winners
from twinledger.operators import migration as checks
from twinledger.operators import totals as T
from twinledger.operators import validation as V
from twinledger.plans import ingest, migration, reconcile
from twinledger.sources import exports

@pytest.fixture(params=["tiny", "odd_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_periods_and_open_lines_explain_the_totals(spark, tables):
    sums, sides = defaultdict(lambda: [Decimal(0), Decimal(0)]), defaultdict(lambda: ([], []))
    for system, file, line, *key, v in pay(tables):
        sums[tuple(key)][system == "ECP"] += v
        sides[(*key, v)][system == "ECP"].append((file, line))
    by_period = migration.reconcile_by_period(spark, tables).collect()
    assert {(r.ecp_id, r.wage_type, r.period): [r.ecc_amount, r.ecp_amount] for r in by_period} == dict(sums)
    assert len(by_period) == len(sums)
    for r in by_period:
        assert r.difference == r.ecp_amount - r.ecc_amount
        assert r.status == ("ECP Only" if r.ecc_amount <= 0 else "Matched" if r.ecp_amount > 0 else "ECC Only")

    expected = Counter()
    for key, (legacy, new) in sides.items():
        more = len(legacy) - len(new)
        system, rows = ("ECC", legacy) if more > 0 else ("ECP", new)
        expected.update((system, *place, *key) for place in sorted(rows)[len(rows) - abs(more) :])
    found = migration.open_lines(spark, tables).collect()
    assert Counter(map(tuple, found)) == expected
    gaps = Counter()
    for r in found:
        gaps[r.ecp_id, r.wage_type, r.period] += r.amount if r.system == "ECP" else -r.amount
    assert {k: v for k, v in gaps.items() if v} == {(r.ecp_id, r.wage_type, r.period): r.difference for r in by_period if r.difference}


def test_recoded_wage_types(spark, tables):
    codes = defaultdict(lambda: (set(), set()))
    for system, _, _, person, code, period, v in pay(tables):
        if person and code and period and v:
            codes[person, period, v][system == "ECP"].add(code)
    cases, persons = Counter(), defaultdict(set)
    for (person, _, _), (legacy, new) in codes.items():
        if len(legacy - new) == len(new - legacy) == 1:
            pair = (*(legacy - new), *(new - legacy))
            cases[pair] += 1
            persons[pair].add(person)
    found = migration.recoded_wage_types(spark, tables).collect()
    assert {(r.legacy_code, r.new_code): (r.cases, r.persons) for r in found} == {p: (n, len(persons[p])) for p, n in cases.items()}
    shares = Counter()
    for r in found:
        shares[r.legacy_code] += r.share
    assert all(abs(share - 1) < 1e-9 for share in shares.values())


def test_mapping_conflicts(spark, tables):
    rows = [(r["row_no"], clean(r["legacy_pers_no"]), clean(r["new_pers_no"])) for r in table(tables, "pers_map")]
    usable = [r for r in rows if r[1] and r[2]]
    last = {old: (n, new) for n, old, new in sorted(usable)}
    expected = [("blank", *r, last.get(r[1], (None,))[0]) for r in rows if r not in usable]
    for n, old, new in usable:
        if len({b for _, a, b in usable if a == old}) > 1:
            expected.append(("several_new", n, old, new, last[old][0]))
        claims = [m for m, to in last.values() if to == new]
        if last[old][0] == n and len(claims) > 1:
            expected.append(("several_legacy", n, old, new, max(claims)))
    assert sorted(map(tuple, migration.mapping_conflicts(spark, tables).collect()), key=str) == sorted(expected, key=str)


def test_suggested_mappings(spark, tables):
    ids = winners(tables)
    names, paid = (defaultdict(set), defaultdict(set)), (defaultdict(set), defaultdict(set))
    for side, name in enumerate(("legacy_lines", "new_lines")):
        for r in table(tables, name):
            number, person = clean(r["pers_no"]), " ".join((r["emp_name"] or "").split()).lower()
            if number and not (side == 0 and number in ids):
                names[side][number] |= {person} - {""}
                if v := amount(r["amount"]):
                    paid[side][number].add((clean(r["for_period"]), clean(r["wage_type"]), v))
    expected = []
    for old, own in names[0].items():
        found = sorted((-len(paid[0][old] & paid[1][new]), new) for new, theirs in names[1].items() if own & theirs)
        expected += [(old, new, -n, new in ids.values(), place) for place, (n, new) in enumerate(found, 1)]
    assert sorted(map(tuple, migration.suggest_mappings(spark, tables).collect())) == sorted(expected)


def test_a_name_that_many_persons_share(spark):
    lines = lambda first, n: spark.range(n).selectExpr(
        f"cast(id + {first} as string) pers_no", "if(id % 10 = 0, ' Lee  ANN', 'Name ' || id) emp_name", "'202401' for_period", "'A' wage_type", "cast(id as string) amount"
    )
    id_map = spark.createDataFrame([], "legacy_pers_no string, new_pers_no string")
    found = checks.suggest_mappings(lines(1000, 200), lines(5000, 200), id_map)
    assert found.count() == 20 * 20 + 180
    assert found.where("shared_pay = 1 and place = 1").count() == 199


def test_audit_adds_up_to_the_physical_lines(spark, tables):
    found = {r.file_name: r for r in migration.load_audit(spark, tables).collect()}
    texts = [f for f in rawfiles.files(tables) if rawfiles.is_txt(f)]
    assert found.keys() == {f["file_name"] for f in texts}
    for f in texts:
        r, lines = found[f["file_name"]], rawfiles.lines_of(f["content"])
        assert r.physical_lines == len(lines) - (lines[-1] == "")
        assert r.physical_lines == r.header_lines + r.blank_lines + r.repeated_headers + r.long_lines + r.kept_lines
        assert r.kept_lines == len(rawfiles.label_rows(f, [], True))


def test_audit_of_odd_files(spark):
    head = b"Pers.No.\tAmount"
    # Deliberately broken contents, made up for this test.
    files = {
        "empty.txt": b"",
        "header.txt": head,
        "mixed.txt": head + b"\r\n1\t5\n \t\n" + head + b"\n1\t2\t3\n\xff2\t99999999999999999999\r\xfe\n3\tabc\n4\n",
        "wide.txt": b"\xff\xfe" + (head.decode() + "\n1\tx\ud800\n2\t7\n").encode("utf-16-le", "surrogatepass") + b"1",
        "other.json": b"{}",
    }
    rows = [(name, "new", bytearray(content)) for name, content in files.items()]
    df = spark.createDataFrame(rows, "file_name string, source_system string, content binary")
    found = {r.file_name: tuple(r)[2:] for r in exports.load_audit(df).collect()}
    assert found == {
        # lines, headers, blank, repeated, long, kept, repaired, unread
        "empty.txt": (0, 0, 0, 0, 0, 0, 0, 0),
        "header.txt": (1, 1, 0, 0, 0, 0, 0, 0),
        "mixed.txt": (8, 1, 1, 1, 1, 4, 1, 2),
        "wide.txt": (4, 1, 1, 0, 0, 2, 2, 1),
    }


def test_audit_of_a_long_file(spark):
    # Made up for this test: memory must not grow with lines times file size.
    lines = [f"{n}\tName {n % 97}\t{n}.50" for n in range(60_000)]
    content = "\n".join(["Pers.No.\tName\tAmount", *lines]).encode()
    df = spark.createDataFrame([("long.txt", "new", bytearray(content))], "file_name string, source_system string, content binary")
    assert [tuple(r)[2:] for r in exports.load_audit(df).collect()] == [(60_001, 1, 0, 0, 0, 60_000, 0, 0)]


def state(spark, tables: str, since: datetime | None, tmp_path, run: str) -> dict:
    """The totals from the raw files received before ``since``."""
    lines = ingest.raw_lines(migration._deliveries(spark, tables).where(F.lit(since is None) | (F.col("received_at") < F.lit(since))))
    _, _, id_map, catalog = reconcile.inputs(spark, tables)
    split = [lines.where(F.col("source_system") == system) for system in ("legacy", "new")]
    return {(r.ecp_id, r.wage_type): r for r in T.reconcile_totals(*split, id_map, catalog).collect()}


def test_delivery_changes_compare_two_states(spark, odd_dir, tmp_path):
    times = sorted({f["received_at"] for f in rawfiles.files(odd_dir) if rawfiles.is_txt(f)})
    for since in (None, times[0], times[len(times) // 2]):
        cut = since or times[-1]
        before, after = state(spark, odd_dir, cut, tmp_path, "before"), state(spark, odd_dir, None, tmp_path, "after")
        found = {(r.ecp_id, r.wage_type): r for r in migration.delivery_changes(spark, odd_dir, since).collect()}
        assert found.keys() == after.keys()
        for key, r in found.items():
            now, was = after[key], before.get(key)
            assert (r.difference_after, r.status_after) == (now.difference, now.status)
            assert (r.difference_before, r.status_before) == ((was.difference, was.status) if was else (None, None))
            if was is None:
                assert r.change == "new"
            elif (was.ecc_amount, was.ecp_amount) == (now.ecc_amount, now.ecp_amount):
                assert r.change == "unchanged"
            else:
                assert r.change == ("resolved" if not now.difference and was.difference else "opened" if now.difference and not was.difference else "changed")


SHEET = "side string, source_column string, canonical_column string, dtype string, derived_expr string, row_no bigint"


def test_differences_by_mapping_sheet(spark, tmp_path):
    old = "No.;Period;Code;Text;Amount;Extra\n1 ;202401;A;same;1,000.00;x\n1;202401;A;second;5;x\n2;202401;B; one;(3.00);x\n3;202401;C;;n/a;x\n"
    new = "Id;Per;WT;Label;Sum\n1;202401;A;same;1000-\n2;202401;B;two;3-\n4;202401;D;t;1\n3;202401;C;;N/A\n"
    received = datetime(2024, 5, 1)
    files = [("a.txt", "legacy", received, bytearray(old.encode())), ("a2.txt", "legacy", received, bytearray(old.encode())), ("b.txt", "new", received, bytearray(new.encode()))]
    spark.createDataFrame(files, "file_name string, source_system string, received_at timestamp, content binary").write.parquet(f"{tmp_path}/export_files.parquet")
    names = ["entity_id", "period", "code", "label", "amount"]
    rows = [("A", f" {s} ", c, "float64" if c == "amount" else "string", None, i) for i, (s, c) in enumerate(zip(["No.", "Period", "Code", "Text", "Amount"], names))]
    rows += [("b ", s, c, None, None, i + 10) for i, (s, c) in enumerate(zip(["Id", "Per", "WT", "Label", "Sum"], names))]
    rows += [("A", "Extra", "extra", None, None, 20), ("", None, "gap", "float64", "amount_A - amount_B", 21)]
    spark.createDataFrame(rows, SHEET).write.parquet(f"{tmp_path}/mapping_sheet.parquet")
    found = migration.mapping_sheet_diff(spark, str(tmp_path), delimiter=";", job_id="7", out_dir=f"{tmp_path}/out").collect()
    assert {(r.Job_ID, r.Comparison_Key, r.Field_Name, r.Source_Value, r.Target_Value) for r in found} == {
        ("7", "1|202401|A", "amount", "1,000.00", "1000-"),
        ("7", "2|202401|B", "label", "one", "two"),
        ("7", "3|202401|C", "amount", "n/a", "N/A"),
        ("7", "4|202401|D", "__RECORD_STATUS__", "MISSING", "PRESENT"),
    }
    manifest = spark.read.json(f"{tmp_path}/out/runs/7/manifest").first()
    assert (manifest.primary_keys, manifest.delimiter, len(manifest.files)) == (["entity_id", "period", "code"], ";", 3)
    with pytest.raises(ValueError, match="extra.*side B"):
        migration.mapping_sheet_diff(spark, str(tmp_path), keys=["entity_id", "extra"], delimiter=";", out_dir=f"{tmp_path}/out2")


SKEW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_a_hot_account_is_split_over_tasks(spark):
    hot = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, cast(id as string), 'hot') pers_no", "'f' file_name", "id line_no", "'n' emp_name", "'p' pay_area", "'202401' for_period", "'d' pay_date",
        "'A' wage_type", "'a' wage_type_text", "uuid() number", "'1' amount",
    )
    id_map = hot.groupBy(F.col("pers_no").alias("legacy_pers_no")).agg(F.max("line_no").alias("row_no")).withColumn("new_pers_no", F.col("legacy_pers_no"))
    catalog = spark.createDataFrame([("A", "a", "Earnings")], "wage_type string, long_text string, category string")
    old = {name: spark.conf.get(name, None) for name in SKEW}
    for name, value in SKEW.items():
        spark.conf.set(name, value)
    try:
        for df in (T.map_ids(hot, id_map), V.keep_mapped(hot, hot, id_map), V.stack_systems(V.stacked_lines(hot, hot, id_map, catalog))):
            rows = df.collect()
            assert len(rows) in (60_000, 120_000)
            assert "SortMergeJoin(skew=true)" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in old.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
