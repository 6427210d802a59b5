"""Validation, per-person stacks, side-by-side reports and the person index."""

import pytest
from twinledger.operators import validation as V
from twinledger.plans import extraction


def test_person_report_side_outputs_agree(spark, tiny, tmp_path):
    lines = extraction.extract_person_reports(spark, tiny, out_dir=str(tmp_path))
    counts = spark.read.parquet(str(tmp_path / "validity_counts"))
    invalid = lines.where("NOT is_valid").count()
    assert counts.agg({"invalid": "sum"}).first()[0] == invalid
    assert spark.read.parquet(str(tmp_path / "discrepancies")).count() == invalid


def test_stored_lines_are_in_order_by_person(spark, tiny, tmp_path):
    extraction.extract_person_reports(spark, tiny, out_dir=str(tmp_path))
    for file in (tmp_path / "lines").glob("*.parquet"):
        places = [tuple(r) for r in spark.read.parquet(str(file)).select("new_id", "system", "line_order").collect()]
        assert places == sorted(places)


CANON = "system string, file_name string, line_no bigint, entity_id string, code string, code_text string"
CATALOG = "wage_type string, long_text string, category string"


def test_validation_worked_cases(spark):
    lines = spark.createDataFrame([("ECC", "f", 1, "1", "A", "pay"), ("ECC", "f", 2, "1", "Z", "x")], CANON)
    catalog = spark.createDataFrame([("A", "Pay", "Earnings")], CATALOG)
    rows = {r.code: r for r in V.validate(lines, catalog, False).collect()}
    assert (rows["A"].is_valid, rows["A"].category) == (False, "Earnings")
    assert (rows["Z"].is_valid, rows["Z"].category, rows["Z"].expected_text) == (False, "UNKNOWN", V.NOT_IN_CATALOG)
    empty = {r.code: r for r in V.validate(lines, catalog.limit(0), True).collect()}
    assert empty["Z"].is_valid and empty["Z"].category is None


def test_unknown_category_sorts_last(spark):
    rows = [("1", "UNKNOWN", "A", "f", 1), ("1", "Taxes", "B", "f", 2), ("1", "benefits", "C", "f", 3)]
    df = spark.createDataFrame(rows, "entity_id string, category string, code string, file_name string, line_no bigint")
    ordered = V.category_order(df, ["entity_id"]).orderBy("line_order").collect()
    assert [r.category for r in ordered] == ["Taxes", "benefits", "UNKNOWN"]
    assert [r.line_order for r in ordered] == [1, 2, 3]


STACK = (
    "new_id string, legacy_id string, system string, sys_order int, file_name string, line_no bigint, name string, "
    "pay_area string, period string, pay_date string, code string, code_text string, number string, amount string, "
    "category string"
)
