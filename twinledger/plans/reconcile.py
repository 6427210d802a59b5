"""Reconciliation jobs: totals per new personnel number and wage type, and what is built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.functions.amounts import AMOUNT_TYPE, amount_value, format_amount
from twinledger.functions.text import null_to_empty, trim_edges
from twinledger.operators import results as result_ops
from twinledger.operators.mapping import add_derived_columns, derived_specs
from twinledger.operators import totals as T
from twinledger.sources import lookups
from twinledger.sources.sinks import publish_table, read_published, write_json_lines
from twinledger.sources.tables import (
    LEGACY_LINES,
    MAPPING_SHEET,
    NEW_LINES,
    PERS_MAP,
    WAGE_TYPES,
    fresh_output_dir,
    read_table,
)

RESULT_SCHEMA = (
    "ecp_id string, wage_type string, wage_category string, ecc_amount decimal(18,2), "
    "ecp_amount decimal(18,2), difference decimal(18,2), status string"
)


def inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Legacy lines, new lines, cleaned id map and cleaned catalogue."""
    return (
        read_table(spark, tables_dir, LEGACY_LINES),
        read_table(spark, tables_dir, NEW_LINES),
        lookups.clean_id_map(read_table(spark, tables_dir, PERS_MAP)),
        lookups.clean_code_catalog(read_table(spark, tables_dir, WAGE_TYPES)),
    )


def compute_totals(spark: SparkSession, tables_dir: str, status_rule: str = "sign") -> DataFrame:
    """The reconciliation result, lazily."""
    legacy, new, id_map, catalog = inputs(spark, tables_dir)
    return T.reconcile_totals(legacy, new, id_map, catalog, status_rule)


def store_reconciliation(totals: DataFrame, out_dir: str, run_id: str = "default") -> str:
    """Store the result partitioned by status and its summary row beside it; returns the run folder.

    A rerun with the same ``run_id`` publishes a new version that replaces the
    previous one for readers.
    """
    run_root = f"{out_dir.rstrip('/')}/{run_id}"
    publish_table(totals, f"{run_root}/totals", partition_by=["status"], sort_within=["ecp_id", "wage_type"])
    # The summary is computed from the stored rows, not by running the plan again.
    stored = read_published(totals.sparkSession, f"{run_root}/totals", RESULT_SCHEMA)
    publish_table(T.reconcile_summary(stored).coalesce(1), f"{run_root}/summary")
    return run_root


def read_stored_totals(spark: SparkSession, run_root: str) -> DataFrame:
    stored = read_published(spark, f"{run_root}/totals", RESULT_SCHEMA)
    return stored.select(*T.RESULT_COLUMNS)


def reconcile_totals(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_id: str = "default"
) -> DataFrame:
    """Flagship: per new personnel number and wage type, both systems' totals, difference,
    category and status.  The full result is stored partitioned by status, with its
    summary row beside it, and the stored rows are returned."""
    out_dir = out_dir or fresh_output_dir(spark, "reconcile_totals")
    run_root = store_reconciliation(compute_totals(spark, tables_dir), out_dir, run_id)
    return read_stored_totals(spark, run_root)


def reconcile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of counts and totals over the reconciliation result."""
    return T.reconcile_summary(compute_totals(spark, tables_dir))


def top_differences(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` result rows where the systems disagree most, ranked."""
    return T.top_differences(compute_totals(spark, tables_dir), k)


def category_status_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll-up of the result per category and status with category and grand subtotals."""
    return T.category_status_totals(compute_totals(spark, tables_dir))


def filter_results(
    spark: SparkSession, tables_dir: str, status: str = T.MATCHED, results_dir: str | None = None
) -> DataFrame:
    """Result rows with one status and their count; reads a stored run when ``results_dir`` is given."""
    source = read_stored_totals(spark, results_dir) if results_dir else compute_totals(spark, tables_dir)
    return result_ops.filter_results(source, status)


def sort_results(spark: SparkSession, tables_dir: str, sort: list[tuple[str, str]] | None = None) -> DataFrame:
    """The whole result in the caller's order, numbered by ``sort_pos``."""
    totals = compute_totals(spark, tables_dir)
    result_ops.sort_columns(totals.columns, sort)
    return result_ops.sort_results(totals, sort)


def result_page(
    spark: SparkSession,
    tables_dir: str,
    status: str | None = None,
    sort: list[tuple[str, str]] | None = None,
    page: int = 1,
    page_size: int = 100,
    results_dir: str | None = None,
) -> DataFrame:
    """One page of the result, optionally filtered by status, with paging figures."""
    source = read_stored_totals(spark, results_dir) if results_dir else compute_totals(spark, tables_dir)
    return result_ops.result_page(source, status, sort, page, page_size)


def write_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the result partitioned by status (rows sorted by ``ecp_id``) and read it back."""
    out_dir = out_dir or fresh_output_dir(spark, "write_results")
    root = f"{out_dir}/totals"
    publish_table(
        compute_totals(spark, tables_dir), root, partition_by=["status"], sort_within=["ecp_id", "wage_type"]
    )
    return read_published(spark, root, RESULT_SCHEMA).select(*T.RESULT_COLUMNS)


def write_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the result as JSON lines (nulls kept) with the summary beside it; returns the rows read back."""
    out_dir = out_dir or fresh_output_dir(spark, "write_json")
    write_json_lines(compute_totals(spark, tables_dir), f"{out_dir}/totals.jsonl")
    stored = spark.read.schema(RESULT_SCHEMA).json(f"{out_dir}/totals.jsonl")
    write_json_lines(T.reconcile_summary(stored).coalesce(1), f"{out_dir}/summary.jsonl")
    return stored


def amount_delta_status(spark: SparkSession, tables_dir: str, status_rule: str = "sign") -> DataFrame:
    """Side totals per key with presence flags, delta and the chosen status rule."""
    legacy, new, id_map, _ = inputs(spark, tables_dir)
    return T.amount_delta_status(T.side_totals(legacy, new, id_map), status_rule)


def sum_by_key(spark: SparkSession, tables_dir: str, table: str = NEW_LINES) -> DataFrame:
    """Total amount and line count per trimmed personnel number and wage type of one export."""
    return T.sum_by_key(read_table(spark, tables_dir, table))


def map_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy lines translated to new personnel numbers; unmapped lines dropped."""
    legacy = read_table(spark, tables_dir, LEGACY_LINES)
    id_map = lookups.clean_id_map(read_table(spark, tables_dir, PERS_MAP))
    return T.map_ids(legacy, id_map)


def categorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category of each new-system line's wage type, 'Uncategorized' when unknown."""
    new = read_table(spark, tables_dir, NEW_LINES)
    catalog = lookups.clean_code_catalog(read_table(spark, tables_dir, WAGE_TYPES))
    return T.categorize(new, catalog)


def normalize_amounts(
    spark: SparkSession, tables_dir: str, negatives: str = "both", default: str | None = "0.00"
) -> DataFrame:
    """Exact decimal value of every legacy line's amount text."""
    legacy = read_table(spark, tables_dir, LEGACY_LINES)
    return legacy.select("file_name", "line_no", amount_value("amount", negatives, default).alias("amount_value"))


def format_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report text of every new line's amount value (grouped, trailing minus, '' for zero)."""
    new = read_table(spark, tables_dir, NEW_LINES)
    valued = new.select("file_name", "line_no", amount_value("amount").alias("amount_value"))
    return valued.withColumn("amount_text", format_amount("amount_value"))


def comparison_key(spark: SparkSession, tables_dir: str, separator: str = "|") -> DataFrame:
    """Display key per new line: trimmed personnel number, period and wage type joined."""
    new = read_table(spark, tables_dir, NEW_LINES)
    parts = [null_to_empty(trim_edges(c)) for c in ("pers_no", "for_period", "wage_type")]
    return new.select("file_name", "line_no", F.concat_ws(separator, *parts).alias("comparison_key"))


def load_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned id map: one row per legacy number, the last listed mapping winning."""
    return lookups.load_lookup(read_table(spark, tables_dir, PERS_MAP))


def load_code_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned wage type catalogue: one row per code, the last listed entry winning."""
    return lookups.load_code_catalog(read_table(spark, tables_dir, WAGE_TYPES))


def derived_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result with the mapping sheet's derived columns evaluated over both sides' amounts."""
    totals = compute_totals(spark, tables_dir)
    base = totals.select(
        "ecp_id",
        "wage_type",
        F.col("ecc_amount").alias("amount_A"),
        F.col("ecp_amount").alias("amount_B"),
    )
    specs = derived_specs(read_table(spark, tables_dir, MAPPING_SHEET))
    out = add_derived_columns(base, specs)
    casts = {"amount_gap": AMOUNT_TYPE, "amount_ratio": "double"}
    return out.select(
        "ecp_id",
        "wage_type",
        "amount_A",
        "amount_B",
        *[F.col(name).cast(casts[name]) if name in casts else F.col(name) for name, _ in specs],
    )
