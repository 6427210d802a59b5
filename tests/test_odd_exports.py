"""Exports with unusual headers, delimiters and contents, and columns that only one side or sheet has."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F
from twinledger.plans import ingest, reconcile

FILES = "file_name string, source_system string, received_at timestamp, content binary"


def tables_with(spark, path, files: dict[str, str], system: str = "legacy") -> str:
    rows = [(name, system, datetime(2024, 5, i + 1), bytearray(text.encode())) for i, (name, text) in enumerate(files.items())]
    spark.createDataFrame(rows, FILES).write.parquet(f"{path}/export_files.parquet")
    return str(path)


def test_every_file_of_a_batch_has_columns_and_types_of_its_own(spark, tmp_path):
    files = {
        "repeated.txt": "Amount\tAmount\t\t\tRate\n1\t2\tx\ty\t0.5\n3\t4\tz\t\t2\n",
        "names.txt": "A\tA\tA#2\n1\t2\t3\n",
        "plain.txt": "WT\tHours\n007\t1,200\n008\t3\n009\tn/a\n010\t4\n011\t5\n012\t6\n",
        "header.txt": "A\tB",
        "blank.txt": " \nx\n",
    }
    tables = tables_with(spark, tmp_path, files)
    found = {r.file_name: (r.status, r.rows) for r in ingest.batch_parse_exports(spark, tables, out_dir=f"{tmp_path}/out").collect()}
    assert found == {"repeated.txt": ("success", 2), "names.txt": ("success", 1), "plain.txt": ("success", 6), "header.txt": ("success", 0), "blank.txt": ("failed", None)}
    stored = spark.read.parquet(f"{tmp_path}/out/datasets").select("file_name", "row_in_file", F.explode("record").alias("label", "value"))
    cells = stored.select("file_name", "row_in_file", "label", F.expr("schema_of_variant(value)").alias("type"), F.expr("cast(value as string)").alias("text"))
    rows = {(r.file_name, r.row_in_file, r.label): (r.type, r.text) for r in cells.collect()}
    assert rows["repeated.txt", 1, "Amount"] == ("STRING", "1")
    assert rows["repeated.txt", 1, "Amount#2"] == ("STRING", "2")
    assert rows["repeated.txt", 1, "#3"] == ("STRING", "x")
    assert rows["repeated.txt", 2, "Rate"] == ("DOUBLE", "2.0")
    assert {label for name, _, label in rows if name == "names.txt"} == {"#1", "#2", "#3"}
    assert rows["plain.txt", 1, "WT"] == ("STRING", "007") and rows["plain.txt", 1, "Hours"] == ("BIGINT", "1200")
    assert rows["plain.txt", 3, "Hours"] == (None, None)


def test_profiles_and_datasets_of_repeated_labels(spark, tmp_path):
    tables = tables_with(spark, tmp_path, {"a.txt": "Pers.No.\tX\tX\n1\t2\t3\n"})
    profile = ingest.dataset_profile(spark, tables).first()
    assert profile.columns == ["Pers.No.", "X", "X"] and set(profile.column_types) == {"Pers.No.", "X", "X#3"}
    assert ingest.parse_export_dataset(spark, tables, out_dir=f"{tmp_path}/out").count() == 1


def test_files_without_lines_are_counted(spark, tmp_path, odd_dir):
    tables = tables_with(spark, tmp_path, {"a.txt": "Pers.No.\tWT\tAmount\n1\tA\t3\n", "none.txt": "Pers.No.\tWT\tAmount\n"})
    for name in ("pers_map", "wage_types"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    ingest.raw_exports_to_totals(spark, tables, out_dir=f"{tmp_path}/out")
    counted = spark.read.parquet(f"{tmp_path}/out/default/file_rows").collect()
    assert {(r.file_name, r.rows) for r in counted} == {("a.txt", 1), ("none.txt", 0)}


def test_derived_columns_keep_their_type(spark, tiny, tmp_path):
    for name in ("legacy_lines", "new_lines", "pers_map", "wage_types"):
        spark.read.parquet(f"{tiny}/{name}.parquet").limit(50).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = [("", None, "higher", None, "amount_B > amount_A", 1), ("", None, "double_gap", None, "2 * (amount_B - amount_A)", 2)]
    sheet = "side string, source_column string, canonical_column string, dtype string, derived_expr string, row_no bigint"
    spark.createDataFrame(rows, sheet).write.parquet(f"{tmp_path}/mapping_sheet.parquet")
    found = reconcile.derived_columns(spark, str(tmp_path))
    assert dict(found.dtypes)["higher"] == "boolean" and dict(found.dtypes)["double_gap"].startswith("decimal")
    for r in found.collect():
        assert r.higher == (r.amount_B > r.amount_A) and r.double_gap == Decimal(2) * (r.amount_B - r.amount_A)
