"""Delivered files read from a folder, and splittable line numbering of large text files."""

import pytest
from pyspark.sql import functions as F

from twinledger.sources import exports as X
from twinledger.sources.files import export_files_from_folder, numbered_lines, scan_csv

HEADER = "Pers.No.\tLast name First name\tPY\tFor-pe\tPmt date\tWT\tWage Type Long Text\tNumber\tAmount"


def test_folder_files_feed_the_scanners(spark, tmp_path):
    # Names and amounts are made up for the test.
    text = HEADER + "\r\n1\tAnn\tX\t202401\t2024-01-25\tA\tPay\t\t(1.00)\r\n\r\n2\tBo\tX\t202401\n"
    (tmp_path / "a.txt").write_bytes(b"\xff\xfe" + text.encode("utf-16-le"))
    (tmp_path / "b.txt").write_bytes(text.encode("utf-8"))
    (tmp_path / "skip.csv").write_bytes(b"x")
    files = export_files_from_folder(spark, str(tmp_path), "new", "*.txt")
    assert sorted(r.file_name for r in files.collect()) == ["a.txt", "b.txt"]
    a = X.scan_utf16(files).drop("file_name").collect()
    b = X.scan_delimited(files).drop("file_name").collect()
    assert sorted(a) == sorted(b) and len(a) == 2
    assert {r.line_no for r in a} == {2, 4}


@pytest.mark.parametrize("split_bytes", [64, 100000])
def test_line_numbers_survive_file_splits(spark, tmp_path, split_bytes):
    lines = [f"line {i}\tvalue {i * 7}" if i % 5 else "" for i in range(1, 400)]
    (tmp_path / "big.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (tmp_path / "small.txt").write_text("a\r\nb\r\n\r\nc", encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        got = numbered_lines(spark, str(tmp_path)).collect()
        blocks = spark.read.text(str(tmp_path / "big.txt")).select(F.col("_metadata.file_block_start")).distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    by_file = {}
    for r in got:
        by_file.setdefault(r.file_name, {})[r.line_no] = r.line
    assert by_file["big.txt"] == {i + 1: line for i, line in enumerate(lines)}
    assert by_file["small.txt"] == {1: "a", 2: "b", 3: "", 4: "c"}
    if split_bytes == 64:
        assert blocks > 1


def test_splittable_scan_matches_the_file_table_scan(spark, tmp_path):
    rows = [HEADER] + [f"{i}\tN{i}\tX\t2024{i % 12 + 1:02d}\td\tW{i % 7}\tText\t\t{i}.00" for i in range(300)]
    rows[50] = ""
    rows[120] = "too\tmany\tfields\tin\tthis\tline\tfor\tthe\theader\tof\tnine"
    rows[200] = "short\tline"
    (tmp_path / "new_1.txt").write_text("\r\n".join(rows), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        splittable = X.scan_headed_lines(numbered_lines(spark, str(tmp_path)), X.NEW_COLUMNS).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    whole = X.scan_delimited(export_files_from_folder(spark, str(tmp_path), "new", "*.txt")).collect()
    assert sorted(splittable) == sorted(whole) and len(whole) == 298


@pytest.mark.parametrize("delimiter", [",", "|", "\\"])
def test_quoted_fields_of_any_delimiter(spark, tmp_path, delimiter):
    odd = ["", "NA", " a ", 'q"x', '"', '""', "end\\", f"a{delimiter}b", "a\nb", "a\r\nb", "\r", "#c", "ü€", f'"{delimiter}"', "null"]
    quoted = lambda f: '"' + f.replace('"', '""') + '"' if set(f) & {delimiter, '"', "\n", "\r"} else f
    rows = [(a, b, "z") for a in odd for b in odd]
    for part in range(3):
        lines = [delimiter.join(map(quoted, row)) for row in [("x", "y.1", "z"), *rows[part::3]]]
        (tmp_path / f"{part}.csv").write_bytes("\n".join(lines).encode())
    found = scan_csv(spark, str(tmp_path), delimiter)
    assert found.columns == ["x", "y.1", "z"]
    assert sorted(map(tuple, found.collect())) == sorted(rows)


def test_uneven_rows_and_missing_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b,c\n1,2\n1,2,3,4\n1,2,3,\n"a,b","c,"\n"x,y",2,3,"4,"\nlast')
    assert scan_csv(spark, str(tmp_path / "a.csv")).count() == 3
    found = scan_csv(spark, str(tmp_path / "a.csv")).collect()
    assert sorted(map(tuple, found)) == [("1", "2", ""), ("a,b", "c,", ""), ("last", "", "")]
    with pytest.raises(Exception, match="gone.csv"):
        scan_csv(spark, [str(tmp_path / "a.csv"), str(tmp_path / "gone.csv")])
    with pytest.raises(ValueError, match="delimiter"):
        scan_csv(spark, str(tmp_path), '"')
