"""Raw-file ingest, linked person groups and streaming jobs, against plain-Python readings or SQL."""

import hashlib
import re
from collections import Counter

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import rawfiles as raw
from tests.helpers import assert_matches_sql, norm
from twinledger.plans import groups, ingest, reference_sql
from twinledger.sources import exports as X
from twinledger.streaming import totals as streaming
from twinledger.streaming import ingest as streaming_ingest

DATASETS = ["tiny", "odd_dir", "sf01"]


@pytest.fixture(scope="session")
def sf01(data_root):
    return f"{data_root}/sf0.1"


def same_rows(df, expected):
    got = Counter(norm(tuple(r)) for r in df.collect())
    want = Counter(norm(tuple(r)) for r in expected)
    assert got == want, f"{sum(got.values())} rows vs {sum(want.values())}; e.g. {list((got - want).items())[:3]} / {list((want - got).items())[:3]}"


@pytest.mark.parametrize("which", DATASETS)
def test_scanners_match_plain_python(spark, request, which):
    tables = request.getfixturevalue(which)
    fs = raw.files(tables)
    new_txt = [f for f in fs if raw.is_txt(f) and f["source_system"] == "new"]
    utf8 = [r for f in new_txt if f["content"][:2] != b"\xff\xfe" for r in raw.headed_rows(f, 9)]
    utf16 = [r for f in new_txt if f["content"][:2] == b"\xff\xfe" for r in raw.headed_rows(f, 9)]
    same_rows(ingest.scan_delimited(spark, tables), utf8)
    same_rows(ingest.scan_utf16(spark, tables), utf16)
    legacy = [r for f in fs if raw.is_txt(f) and f["source_system"] == "legacy" for r in raw.positional_rows(f, 11)]
    same_rows(ingest.scan_positional(spark, tables), legacy)
    docs = [r for f in fs if f["source_system"] == "dataset" for r in raw.json_rows(f)]
    same_rows(ingest.scan_json_dataset(spark, tables), docs)


@pytest.mark.parametrize("which", DATASETS)
def test_file_inventory_matches_plain_python(spark, request, which):
    tables = request.getfixturevalue(which)
    fs = raw.files(tables)
    expected = []
    for f in fs:
        h = hashlib.sha256(f["content"]).hexdigest()
        others = sorted(
            (g["received_at"], g["file_name"]) for g in fs
            if g["file_name"] != f["file_name"] and hashlib.sha256(g["content"]).hexdigest() == h
        )
        nul = f["content"][:4096]
        enc = "utf-16le" if f["content"][:2] == b"\xff\xfe" or any(nul[i] == 0 for i in range(len(nul))) else "utf-8"
        expected.append((f["file_name"], len(f["content"]), h, enc, others[0][1] if others else None))
    same_rows(ingest.file_inventory(spark, tables), expected)


def test_utf16_file_reads_like_its_utf8_twin(spark):
    # Names and amounts are made up for the test.
    text = "Pers.No.\tLast name First name\tPY\tFor-pe\tPmt date\tWT\tWage Type Long Text\tNumber\tAmount\r\n" \
           "1\tAnn\tX\t202401\t2024-01-25\tA\tPay\t\t(1.00)\r\n\r\n2\tBo\tX\t202401\n"
    rows = [("a.txt", "new", b"\xff\xfe" + text.encode("utf-16-le")), ("b.txt", "new", text.encode("utf-8"))]
    files = spark.createDataFrame(rows, "file_name string, source_system string, content binary")
    a = X.scan_utf16(files).drop("file_name")
    b = X.scan_delimited(files).drop("file_name")
    assert sorted(a.collect()) == sorted(b.collect())
    assert X.scan_utf16(files).columns[2] == "pers_no"
    assert len(a.collect()) == 2


@pytest.mark.parametrize("which", DATASETS)
def test_parse_and_profile_match_plain_python(spark, request, tmp_path, which):
    tables = request.getfixturevalue(which)
    legacy = [f for f in raw.files(tables) if raw.is_txt(f) and f["source_system"] == "legacy"]
    expected = []
    for f in legacy:
        lines = raw.lines_of(f["content"])
        n = len(lines[0].split("\t"))
        kept = [ln for ln in lines[1:] if ln.strip() and len(ln.split("\t")) <= n]
        for i, ln in enumerate(kept, start=1):
            cells = [c.strip() for c in ln.split("\t")] + [None] * 11
            expected.append((f["file_name"], i, *cells[:11]))
    dataset = ingest.parse_export_dataset(spark, tables, out_dir=str(tmp_path))
    assert dataset.columns[2:] == raw.LEGACY_COLUMNS
    typed = dict(dataset.dtypes)
    assert typed["for_period"] == "bigint" and typed["pers_area"] == "bigint" and typed["amount"] == "string"
    as_text = dataset.select("file_name", "row_in_file", *[F.col(c).cast("string").alias(c) for c in dataset.columns[2:]])

    def reshape(row):
        out = list(row)
        for idx in (5, 7):
            v = out[idx]
            v = None if v is None else re.sub(r'[",]', "", v)
            out[idx] = str(int(float(v))) if v and re.fullmatch(r"[+-]?\d+\.?\d*", v) else None
        return tuple(out)

    same_rows(as_text, [reshape(r) for r in expected])
    profile = {r.file_name: r for r in ingest.dataset_profile(spark, tables).collect()}
    for f in legacy:
        p = profile[f["file_name"]]
        assert p.size_bytes == len(f["content"]) and p.sha256 == hashlib.sha256(f["content"]).hexdigest()
        assert p.columns == [h.strip() for h in raw.lines_of(f["content"])[0].split("\t")]
        assert p.column_types["For-period"] == "bigint" and p.column_types["Amount"] == "string"


def test_batch_parse_counts_and_rerun_skips_successes(spark, sf01, tmp_path):
    out = str(tmp_path / "batch")
    first = {r.file_name: r for r in ingest.batch_parse_exports(spark, sf01, out_dir=out).collect()}
    for f in raw.files(sf01):
        if raw.is_txt(f):
            lines = raw.lines_of(f["content"])
            n = len(lines[0].split("\t"))
            kept = [ln for ln in lines[1:] if ln.strip() and len(ln.split("\t")) <= n]
            assert (first[f["file_name"]].status, first[f["file_name"]].rows) == ("success", len(kept))
    again = ingest.batch_parse_exports(spark, sf01, out_dir=out).collect()
    assert sorted(again) == sorted(first.values())
    stored = spark.read.parquet(out + "/outcomes")
    assert stored.count() == len(first)


def test_combine_export_files(spark, sf01, tmp_path):
    per_file = ingest.combine_export_files(spark, sf01, out_dir=str(tmp_path))
    legacy = sorted((f for f in raw.files(sf01) if raw.is_txt(f) and f["source_system"] == "legacy"), key=lambda f: f["file_name"])
    expected, master = [], []
    for rank, f in enumerate(legacy, start=1):
        lines = raw.lines_of(f["content"])
        body = [ln for ln in lines[1:] if ln.strip()]
        expected.append((f["file_name"], rank, len(body)))
        if rank == 1:
            master.append(lines[0])
        master.extend(body)
    same_rows(per_file, expected)
    written = sorted(p for p in (tmp_path / "master").iterdir() if p.name.startswith("part-"))
    text = "".join(p.read_bytes().decode("utf-16-le") for p in written)
    assert text.split("\r\n")[:-1] == master


def _raw_totals_expected(tables):
    fs = raw.first_deliveries([f for f in raw.files(tables) if raw.is_txt(f) and f["source_system"] in ("legacy", "new")])
    legacy, new = [], []
    for f in fs:
        for r in raw.label_rows(f, ["Pers.No.", "WT", "Amount"], drop_header_lines=True):
            (legacy if f["source_system"] == "legacy" else new).append(r)
    con = duckdb.connect()
    cols = ["file_name", "line_no", "pers_no", "wage_type", "amount"]
    con.register("legacy_lines", pd.DataFrame(legacy, columns=cols))
    con.register("new_lines", pd.DataFrame(new, columns=cols))
    for t in ("pers_map", "wage_types"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con.execute(reference_sql.text("reconcile_totals")).fetchall()


def test_run_manifest(spark, tiny, tmp_path):
    row = ingest.run_manifest(spark, tiny, out_dir=str(tmp_path), job_id="j7").first()
    fs = sorted(raw.files(tiny), key=lambda f: f["file_name"])
    assert row.job_id == "j7" and row.delimiter == "\t" and row.mapping_rows == 22
    assert [(f.name, f.size, f.sha256, f.role) for f in row.files] == [
        (f["file_name"], len(f["content"]), hashlib.sha256(f["content"]).hexdigest(), f["source_system"]) for f in fs
    ]


@pytest.mark.parametrize("which", DATASETS)
def test_apply_mapping_matches_plain_python(spark, request, which):
    tables = request.getfixturevalue(which)
    labels = ["Pers.No.", "Last name First name", "PY", "For-pe", "Pmt date", "WT", "Wage Type Long Text", "Number", "Amount"]

    def whole(v):
        v = None if v is None else v.strip()
        return int(v) if v and re.fullmatch(r"[+-]?\d+", v) else None

    def dec(v):
        v = None if v is None else v.replace(",", "").strip()
        return float(v) if v and re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", v) else None

    expected = []
    for f in raw.files(tables):
        if raw.is_txt(f) and f["source_system"] == "new":
            for r in raw.label_rows(f, labels, drop_header_lines=False):
                fn, ln, e, n, pa, per, pd_, c, ct, num, amt = r
                expected.append((fn, ln, e, n, pa, whole(per), pd_, c, ct, dec(num), dec(amt)))
    same_rows(ingest.apply_mapping(spark, tables), expected)


@pytest.mark.parametrize("name,job", [("merged_person_groups", groups.merged_person_groups), ("group_totals", groups.group_totals)])
@pytest.mark.parametrize("which", ["tiny", "odd_dir"])
def test_groups_match_reference_sql(spark, request, which, name, job):
    tables = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables), tables, name)


def test_chain_of_links_is_one_group(spark):
    from twinledger.operators import groups as G

    pm = spark.createDataFrame(
        [("1", "A", 1), ("2", "A", 2), ("2", "B", 3), ("3", "C", 4), (" 4", "", 5)],
        "legacy_pers_no string, new_pers_no string, row_no bigint",
    )
    got = {(r.side, r.pers_no): (r.group_id, r.group_size) for r in G.merged_person_groups(pm).collect()}
    assert got[("legacy", "1")] == ("legacy:1", 4) and got[("new", "B")] == ("legacy:1", 4)
    assert got[("new", "C")] == ("legacy:3", 2)
    assert got[("legacy", "4")] == ("legacy:4", 1)


def _split_table(spark, src, table, dst, parts):
    df = spark.read.parquet(f"{src}/{table}.parquet")
    for i in range(parts):
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1).write.parquet(f"{dst}/{table}_part{i}.parquet")


def test_incremental_export_ingest(spark, sf01, tmp_path):
    landing = str(tmp_path / "landing")
    files = spark.read.parquet(f"{sf01}/export_files.parquet")
    # Deliver the later copy of a file first, in its own batch, to check that arrival order does not matter.
    ordered = files.orderBy(F.col("received_at").desc()).collect()
    for i, row in enumerate(ordered):
        spark.createDataFrame([row], files.schema).write.parquet(f"{landing}/export_files_{i:03d}.parquet")
    out = str(tmp_path / "out")
    got = streaming_ingest.incremental_export_ingest(spark, sf01, out_dir=out, files_dir=landing, max_files_per_trigger=1)
    firsts = raw.first_deliveries([f for f in raw.files(sf01) if raw.is_txt(f) and f["source_system"] in ("legacy", "new")])
    expected = []
    for f in firsts:
        if f["source_system"] == "legacy":
            expected += [(f["source_system"], *r) for r in raw.positional_rows(f, 11)]
        else:
            for r in raw.positional_rows(f, 9):
                fn, ln, e, n, pa, per, pd_, c, ct, num, amt = r
                expected.append((f["source_system"], fn, ln, e, n, "", "", pa, per, pd_, c, ct, num, amt))
    same_rows(got, expected)
    again = streaming_ingest.incremental_export_ingest(spark, sf01, out_dir=out, files_dir=landing, max_files_per_trigger=1)
    same_rows(again, expected)
