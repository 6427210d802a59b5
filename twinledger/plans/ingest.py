"""Ingest jobs over the delivered export files (``export_files``: one row per file with its bytes)."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from twinledger.operators import mapping as M
from twinledger.operators import totals as T
from twinledger.plans.reconcile import read_stored_totals, store_reconciliation
from twinledger.sources import exports as X
from twinledger.sources import ingest as I
from twinledger.sources import lookups
from twinledger.sources.tables import (
    EXPORT_FILES,
    MAPPING_SHEET,
    PERS_MAP,
    WAGE_TYPES,
    fresh_output_dir,
    read_table,
)

DEFAULT_RUN = {
    "job_id": "default",
    "dataset": "payroll",
    "created_at": datetime(2025, 1, 1),
    "primary_keys": ["pers_no", "for_period", "wage_type"],
    "value_columns": ["wage_type_text", "amount"],
    "mapping_version": "1",
    "delimiter": X.TAB,
}


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EXPORT_FILES)


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, size, SHA-256, detected encoding and earlier delivery of every file."""
    return I.file_inventory(_files(spark, tables_dir))


def scan_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New-system UTF-8 export files as all-text rows with file and line position."""
    return X.scan_delimited(_files(spark, tables_dir))


def scan_utf16(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New-system UTF-16LE export files (byte-order mark, CRLF) as all-text rows."""
    return X.scan_utf16(_files(spark, tables_dir))


def scan_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy export files by field position into the canonical fields."""
    return X.scan_positional_legacy(_files(spark, tables_dir))


def scan_json_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed JSON dataset documents as a table in document order."""
    return X.scan_json_dataset(_files(spark, tables_dir))


def check_readable(files: DataFrame) -> None:
    """Raise naming the files that have no content."""
    bad = [r[0] for r in files.where(F.col("content").isNull()).select("file_name").collect()]
    if bad:
        raise ValueError(f"unreadable export files: {', '.join(bad)}")


def parse_export_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Legacy text files as one cleaned, typed dataset table with its metadata profile beside it.

    One aggregation over the parsed rows gives every file's row count and
    inference counts; the overall column types and the per-file profile both
    come from it, and the typed write is the only other pass over the files.
    """
    files = _files(spark, tables_dir)
    legacy = X.text_files(files, "legacy")
    check_readable(legacy)
    stats = I.inference_stats(I.parsed_rows(legacy), I.LEGACY_COLUMNS).persist()
    try:
        rows, types = I.parse_export_dataset(files, stats)
        out_dir = out_dir or fresh_output_dir(spark, "parse_export_dataset")
        rows.write.mode("errorifexists").parquet(f"{out_dir}/dataset")
        parsed_at = datetime.now(timezone.utc).isoformat()
        profile = I.dataset_profile(files, stats).select(
            F.col("file_name").alias("source_file"),
            "delimiter",
            "encoding",
            "rows",
            "columns",
            "column_types",
            F.lit(parsed_at).alias("parsed_at"),
            F.col("size_bytes").alias("file_size_bytes"),
            "sha256",
            F.lit(json.dumps(types)).alias("table_column_types"),
        )
        profile.coalesce(1).write.mode("errorifexists").json(f"{out_dir}/metadata")
    finally:
        stats.unpersist()
    return spark.read.parquet(f"{out_dir}/dataset")


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parsed legacy file: rows, columns, inferred types, read options and provenance."""
    return I.dataset_profile(_files(spark, tables_dir))


def batch_parse_exports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every text file in one job; one outcome row per file, failures isolated.

    Successful files' rows go to a dataset table partitioned by file; outcomes
    are appended to an outcome table.  A rerun over the same ``out_dir`` skips
    files whose recorded outcome is already success.
    """
    out_dir = out_dir or fresh_output_dir(spark, "batch_parse_exports")
    outcomes_path = f"{out_dir}/outcomes"
    files = _files(spark, tables_dir)
    try:
        done = spark.read.schema(I.BATCH_OUTCOME_SCHEMA).parquet(outcomes_path).where(F.col("status") == "success")
        todo = files.join(done.select("file_name"), "file_name", "left_anti")
    except AnalysisException:
        done = None
        todo = files
    records, outcomes = I.batch_parse(todo)
    (
        records.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .parquet(f"{out_dir}/datasets")
    )
    outcomes.write.mode("append").parquet(outcomes_path)
    stored = spark.read.schema(I.BATCH_OUTCOME_SCHEMA).parquet(outcomes_path)
    # The latest outcome per file: a success is never repeated, a failure may be retried.
    latest = stored.groupBy("file_name").agg(
        F.max_by(F.struct("status", "rows", "error"), F.col("status") == "success").alias("o")
    )
    return latest.select("file_name", "o.status", "o.rows", "o.error")


def combine_export_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Concatenate legacy text files in name order into one UTF-16LE master export; lines per file."""
    master, per_file = I.combine_files(_files(spark, tables_dir))
    out_dir = out_dir or fresh_output_dir(spark, "combine_export_files")
    (
        master.orderBy("file_rank", "line_no")
        .select("line")
        .write.mode("errorifexists")
        .option("encoding", "UTF-16LE")
        .option("sep", "\u0001")
        .option("quote", "\u0000")
        .option("escapeQuotes", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("lineSep", "\r\n")
        .csv(f"{out_dir}/master")
    )
    return per_file


RAW_LABELS = {"Pers.No.": "pers_no", "WT": "wage_type", "Amount": "amount"}


def raw_files(files: DataFrame) -> DataFrame:
    """Text files of both systems, each content once."""
    return X.first_deliveries(X.text_files(files).where(F.col("source_system").isin("legacy", "new")))


def raw_lines(files: DataFrame) -> DataFrame:
    """Key fields of every line of first-delivered legacy and new text files, by header label."""
    return X.scan_by_labels(raw_files(files), RAW_LABELS, extra=["source_system"])


def raw_exports_to_totals(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_id: str = "default"
) -> DataFrame:
    """End to end from delivered files to the stored reconciliation result.

    Files with identical bytes count once; per-file line counts are recorded
    beside the result, which is stored partitioned by status.
    """
    files = _files(spark, tables_dir)
    lines = raw_lines(files).persist()
    try:
        out_dir = out_dir or fresh_output_dir(spark, "raw_exports_to_totals")
        counted = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
        counted = raw_files(files).select("source_system", "file_name").join(counted, "file_name", "left")
        counted = counted.select("source_system", "file_name", F.coalesce("rows", F.lit(0)).alias("rows"))
        counted.write.mode("errorifexists").parquet(f"{out_dir}/{run_id}/file_rows")
        legacy = lines.where(F.col("source_system") == "legacy")
        new = lines.where(F.col("source_system") == "new")
        id_map = lookups.clean_id_map(read_table(spark, tables_dir, PERS_MAP))
        catalog = lookups.clean_code_catalog(read_table(spark, tables_dir, WAGE_TYPES))
        run_root = store_reconciliation(T.reconcile_totals(legacy, new, id_map, catalog), out_dir, run_id)
    finally:
        lines.unpersist()
    return read_stored_totals(spark, run_root)


MANIFEST_SCHEMA = (
    "job_id string, dataset string, created_at timestamp, primary_keys array<string>, "
    "value_columns array<string>, delimiter string, mapping_version string, mapping_rows bigint, "
    "files array<struct<name:string,size:bigint,sha256:string,role:string>>"
)


def run_manifest(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **run) -> DataFrame:
    """One manifest row linking a run to its input files, keys and mapping version; written as JSON."""
    settings = {**DEFAULT_RUN, **run}
    files = _files(spark, tables_dir).select(
        F.struct(
            F.col("file_name").alias("name"),
            F.length("content").cast("bigint").alias("size"),
            F.sha2(F.col("content"), 256).alias("sha256"),
            F.col("source_system").alias("role"),
        ).alias("f")
    )
    listed = files.agg(F.array_sort(F.collect_list("f")).alias("files"))
    mapping_rows = read_table(spark, tables_dir, MAPPING_SHEET).count()
    manifest = listed.select(
        F.lit(settings["job_id"]).alias("job_id"),
        F.lit(settings["dataset"]).alias("dataset"),
        F.lit(settings["created_at"]).cast("timestamp").alias("created_at"),
        F.array(*[F.lit(k) for k in settings["primary_keys"]]).cast("array<string>").alias("primary_keys"),
        F.array(*[F.lit(v) for v in settings["value_columns"]]).cast("array<string>").alias("value_columns"),
        F.lit(settings["delimiter"]).alias("delimiter"),
        F.lit(settings["mapping_version"]).alias("mapping_version"),
        F.lit(mapping_rows).cast("bigint").alias("mapping_rows"),
        "files",
    )
    out_dir = out_dir or fresh_output_dir(spark, "run_manifest")
    manifest.coalesce(1).write.mode("errorifexists").json(f"{out_dir}/manifest")
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{out_dir}/manifest")


def new_system_rows(files: DataFrame, labels: list[str]) -> DataFrame:
    """New-system text files (UTF-8 and UTF-16LE) read by header label; mid-file headers stay rows."""
    return X.scan_by_labels(X.text_files(files, "new"), {lab: lab for lab in labels}, drop_header_lines=False)


def apply_mapping(spark: SparkSession, tables_dir: str, side: str = "B") -> DataFrame:
    """New-system export renamed to canonical columns with the sheet's type overrides."""
    rules = M.side_rules(read_table(spark, tables_dir, MAPPING_SHEET), side)
    rows = new_system_rows(_files(spark, tables_dir), [r.source for r in rules])
    return M.apply_mapping(rows, rules, ["file_name", "line_no"])
