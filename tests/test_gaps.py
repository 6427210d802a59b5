"""Causes and course of the gaps, missing months, doubtful mappings and shareable lines, against plain-Python readings."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.payroll import amount, clean, pay, table, winners
from twinledger.operators import gaps
from twinledger.operators import migration as checks
from twinledger.operators import totals as T
from twinledger.plans import migration, pseudonymize
from twinledger.plans.ingest import RAW_LABELS
from twinledger.sources import exports, lookups
from twinledger.sources.tables import read_table


@pytest.fixture(params=["tiny", "odd_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def sums_per_period(lines) -> dict[tuple, list[Decimal]]:
    sums = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for system, _, _, *key, v in lines:
        sums[tuple(key)][system == "ECP"] += v
    return sums


def test_gap_causes(spark, tables):
    lines = pay(tables)
    sums, once = sums_per_period(lines), sums_per_period(set(lines))
    sides = defaultdict(set)
    for system, _, _, *key, _ in lines:
        sides[tuple(key)].add(system)
        sides[key[0]].add(system)
    gap = {key: new - old for key, (old, new) in sums.items() if new != old}
    opposite = {(person, period, difference) for (person, _, period), difference in gap.items()}
    over_periods = Counter()
    for (person, code, _), difference in gap.items():
        over_periods[person, code] += difference
    found = migration.gap_causes(spark, tables).collect()
    assert {(r.ecp_id, r.wage_type, r.period): r.difference for r in found} == gap and len(found) == len(gap)
    for r in found:
        key = (r.ecp_id, r.wage_type, r.period)
        assert [r.ecc_amount, r.ecp_amount] == sums[key]
        assert r.difference_type == {"ECC": "MISSING_IN_TARGET", "ECP": "MISSING_IN_SOURCE"}.get("".join(sides[key]), "VALUE_MISMATCH")
        causes = [
            once[key][0] == once[key][1],
            r.ecp_amount == -r.ecc_amount,
            abs(r.difference) <= Decimal("0.01"),
            over_periods[r.ecp_id, r.wage_type] == 0,
            (r.ecp_id, r.period, -r.difference) in opposite,
            len(sides[r.ecp_id]) == 1,
        ]
        assert [r[c] for c in gaps.CAUSES] == causes
        assert r.unexplained == (not any(causes))


LINES = "pers_no string, emp_name string, for_period string, wage_type string, amount string, file_name string, line_no bigint"
MAP = "legacy_pers_no string, new_pers_no string"


def lines_of(spark, rows):
    """Lines from (number, period, wage type, amount), with names and places that are made up for the test."""
    return spark.createDataFrame([(n, f"Name {n[-1:]}" if n else None, p, w, a, "f", i) for i, (n, p, w, a) in enumerate(rows)], LINES)


def test_each_cause_by_hand(spark):
    legacy = [("1", "01", "A", "5"), ("1", "01", "B", "7"), ("1", "02", "C", "3"), ("1", "01", "D", "1.00"), ("1", "01", "E", "4"), ("2", "01", "A", "9"), ("1", "03", "G", "2")]
    new = [("n1", "01", "A", "5-"), ("n1", "01", "X", "7"), ("n1", "03", "C", "3"), ("n1", "01", "D", "1.01"), ("n1", "01", "E", "4"), ("n1", "03", "G", "2.5")]
    old = lines_of(spark, legacy)
    old = old.unionByName(old.where("wage_type = 'E'"))
    rows = gaps.gap_causes(old, lines_of(spark, new), spark.createDataFrame([("1", "n1"), ("2", "n2")], MAP)).collect()
    assert {(r.ecp_id, r.wage_type, r.period): [c for c in [*gaps.CAUSES, "unexplained"] if r[c]] for r in rows} == {
        ("n1", "A", "01"): ["reversed_sign"],
        ("n1", "B", "01"): ["other_code"],
        ("n1", "X", "01"): ["other_code"],
        ("n1", "C", "02"): ["other_period"],
        ("n1", "C", "03"): ["other_period"],
        ("n1", "D", "01"): ["within_tolerance"],
        ("n1", "E", "01"): ["repeated_rows"],
        ("n2", "A", "01"): ["person_missing"],
        ("n1", "G", "03"): ["unexplained"],
    }


def test_missing_months(spark, tables):
    persons, months = set(winners(tables).values()), defaultdict(lambda: [None, None])
    for system, _, _, person, _, period, v in pay(tables):
        if person in persons and len(period) == 6 and period.isascii() and period.isdigit() and 1 <= int(period[4:]) <= 12:
            side = months[person, int(period[:4]) * 12 + int(period[4:]) - 1]
            side[system == "ECP"] = (side[system == "ECP"] or 0) + v
    expected, last = [], None
    for (person, month), (old, new) in sorted(months.items()):
        missing = "ECC" if old is None else "ECP" if new is None else None
        if missing and last == (person, month - 1, missing):
            expected[-1][3] = month
            expected[-1][4] += 1
            expected[-1][5] += new if old is None else old
        elif missing:
            expected.append([person, missing, month, month, 1, new if old is None else old])
        last = (person, month, missing)
    named = lambda month: f"{month // 12:04}{month % 12 + 1:02}"
    found = migration.missing_months(spark, tables).collect()
    assert Counter(map(tuple, found)) == Counter((p, m, named(a), named(b), n, v) for p, m, a, b, n, v in expected)


def test_runs_of_months_end_at_gaps_and_cross_years(spark):
    legacy = lines_of(spark, [("1", p, "A", "1") for p in ("202411", "202412", "202501", "202503", "202504", "202413", "x")])
    new = lines_of(spark, [("n1", p, "A", "0") for p in ("202504", "202505")] + [("n9", "202501", "A", "1")])
    found = gaps.missing_months(legacy, new, spark.createDataFrame([("1", "n1")], MAP)).collect()
    assert sorted(map(tuple, found)) == [("n1", "ECC", "202505", "202505", 1, 0), ("n1", "ECP", "202411", "202501", 3, 3), ("n1", "ECP", "202503", "202503", 1, 1)]


def doubts(old: dict, new: dict, ids: dict) -> set[tuple]:
    found = set()
    for number, facts in old.items():
        if number in ids:
            mapped = len(facts & new.get(ids[number], set()))
            best = min(((-len(facts & theirs), other) for other, theirs in new.items()), default=(0, ""))
            if -best[0] > mapped:
                found.add((number, ids[number], mapped, best[1], -best[0], len(facts)))
    return found


def test_doubtful_mappings(spark, tables):
    sides, names = [], []
    for name in ("legacy_lines", "new_lines"):
        facts, called = defaultdict(set), defaultdict(set)
        for r in table(tables, name):
            if clean(r["pers_no"]):
                called[clean(r["pers_no"])].add(" ".join((r["emp_name"] or "").lower().split()))
                if v := amount(r["amount"]):
                    facts[clean(r["pers_no"])].add((clean(r["for_period"]), clean(r["wage_type"]), v))
        sides.append(facts)
        names.append(called)
    found = migration.doubtful_mappings(spark, tables).collect()
    assert {tuple(r)[:-1] for r in found} == doubts(*sides, winners(tables)) and len(found) == len({r.legacy_pers_no for r in found})
    for r in found:
        assert r.same_name == bool((names[0][r.legacy_pers_no] & names[1][r.best_pers_no]) - {""})


def test_doubtful_mappings_with_common_pay(spark):
    """Many persons share some pay, so the search by rare lines has to find the same as a comparison of all."""
    import random

    draw = random.Random(5)
    people = lambda prefix: {f"{prefix}{i}": {("01", draw.choice("AABC"), Decimal(draw.choice([1, 1, 1, 2, 3]) * (1 if draw.random() < 0.7 else i + 1))) for _ in range(draw.randint(1, 9))} for i in range(60)}
    old, new = people("o"), people("n")
    ids = {f"o{i}": f"n{draw.choice([i, i, 59 - i])}" for i in range(0, 60)} | {"o3": "gone"}
    frame = lambda side: lines_of(spark, [(n, p, w, str(v)) for n, facts in side.items() for p, w, v in facts])
    found = checks.doubtful_mappings(frame(old), frame(new), spark.createDataFrame(list(ids.items()), MAP)).collect()
    assert {tuple(r)[:-1] for r in found} == doubts(old, new, ids) and found


def test_doubtful_mappings_rank_only_pay_that_another_number_has(spark, monkeypatch):
    ranked, rank = [], checks.group_row_number
    monkeypatch.setattr(checks, "group_row_number", lambda df, *a: ranked.extend(df.collect()) or rank(df, *a))
    # o1 has pay of n3 and pay that nobody else has; what o2 does not share with n2, nobody has.
    old = lines_of(spark, [("o1", "01", "A", "1"), ("o1", "01", "B", "2"), ("o1", "01", "C", "7"), ("o2", "01", "A", "5"), ("o2", "01", "B", "6")])
    new = lines_of(spark, [("n3", "01", "A", "1"), ("n3", "01", "B", "2"), ("n1", "01", "A", "1"), ("n2", "01", "A", "5")])
    found = checks.doubtful_mappings(old, new, spark.createDataFrame([("o1", "n1"), ("o2", "n2")], MAP)).collect()
    assert [tuple(r)[:-1] for r in found] == [("o1", "n1", 1, "n3", 2, 3)]
    assert sorted((r.legacy_pers_no, r.wage_type) for r in ranked) == [("o1", "A"), ("o1", "B")]


def test_gap_history(spark, tiny):
    deliveries = exports.text_files(read_table(spark, tiny, "export_files")).where("source_system in ('legacy', 'new')")
    files = exports.first_deliveries(deliveries)
    lines = exports.scan_by_labels(files, RAW_LABELS, extra=["source_system"]).persist()
    id_map = lookups.clean_id_map(read_table(spark, tiny, "pers_map"))
    catalog = lookups.clean_code_catalog(read_table(spark, tiny, "wage_types"))
    found = migration.gap_history(spark, tiny).orderBy("step").collect()
    order = [r.file_name for r in files.select("file_name", "received_at").orderBy("received_at", "file_name").collect()]
    assert [(r.step, r.file_name) for r in found] == list(enumerate(order, 1))
    for step in {1, len(order) // 2, len(order)}:
        known = lines.where(F.col("file_name").isin(order[:step]))
        rows = T.reconcile_totals(known.where("source_system = 'legacy'"), known.where("source_system = 'new'"), id_map, catalog)
        want = T.reconcile_summary(rows).first()
        r = found[step - 1]
        for c in ("total_rows", "total_difference", "matched_count", "ecc_only_count", "ecp_only_count"):
            assert r[c] == want[c], (step, c)
        more = rows.agg(F.sum((F.col("difference") == 0).cast("bigint")), F.sum(F.abs("difference"))).first()
        assert (r.agreeing_rows, r.open_amount) == (more[0] or 0, more[1] or 0)
    lines.unpersist()


def test_history_of_deliveries_without_lines(spark):
    at = datetime(2025, 1, 1)
    files = spark.createDataFrame([("a", "legacy", at), ("b", "new", at), ("c", "new", at)], "file_name string, source_system string, received_at timestamp")
    lines = spark.createDataFrame([("b", "new", "n1", "A", "5")], "file_name string, source_system string, pers_no string, wage_type string, amount string")
    found = gaps.gap_history(files, lines, spark.createDataFrame([("1", "n1")], MAP)).orderBy("step").collect()
    assert [(r.total_rows, r.ecp_only_count, r.open_amount) for r in found] == [(0, 0, 0), (1, 1, 5), (1, 1, 5)]


def test_shareable_lines(spark, tables):
    ids, numbers, expected = winners(tables), {}, Counter()
    for system, name in (("ECC", "legacy_lines"), ("ECP", "new_lines")):
        for r in sorted(table(tables, name), key=lambda r: (r["file_name"], r["line_no"])):
            number = clean(r["pers_no"])
            person = (number not in ids, ids.get(number, number)) if system == "ECC" else (False, number)
            token = f"EMP_{numbers.setdefault(person, len(numbers) + 1):05}" if number else ""
            expected[system, r["file_name"], r["line_no"], token, clean(r["for_period"]), clean(r["wage_type"]), amount(r["amount"])] += 1
    assert Counter(map(tuple, pseudonymize.shareable_lines(spark, tables).collect())) == expected
