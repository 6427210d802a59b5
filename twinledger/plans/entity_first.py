"""Entity-first comparison jobs: matched persons' totals and unmatched persons' samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.functions.text import not_blank, trim_edges
from twinledger.operators import entity_first as E
from twinledger.sources import lookups
from twinledger.sources.sinks import write_json_lines
from twinledger.sources.tables import LEGACY_LINES, NEW_LINES, PERS_MAP, WAGE_TYPES, fresh_output_dir, read_table


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, LEGACY_LINES),
        read_table(spark, tables_dir, NEW_LINES),
        lookups.clean_id_map(read_table(spark, tables_dir, PERS_MAP)),
        lookups.clean_code_catalog(read_table(spark, tables_dir, WAGE_TYPES)),
    )


def matched_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per wage type for persons present in both systems, with counts and first lines."""
    return E.matched_totals(*_inputs(spark, tables_dir))


def unmatched_persons(spark: SparkSession, tables_dir: str, n: int = E.SAMPLE_LINES) -> DataFrame:
    """Persons without a counterpart, why, their group count and first lines."""
    return E.unmatched_persons(*_inputs(spark, tables_dir), n=n)


def mapped_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of the entity-first comparison."""
    legacy, new, id_map, catalog = _inputs(spark, tables_dir)
    values = E.mapped_summary_values(
        legacy, new, id_map, catalog,
        E.matched_totals(legacy, new, id_map, catalog),
        E.unmatched_persons(legacy, new, id_map, catalog),
    )
    return spark.createDataFrame([tuple(values.values())], E.MAPPED_SUMMARY_SCHEMA)


def mapped_comparison(spark: SparkSession, tables_dir: str, cap: int = 1000, out_dir: str | None = None) -> DataFrame:
    """Whole entity-first job: capped result rows exported as JSON, summary on uncapped data."""
    legacy, new, id_map, catalog = _inputs(spark, tables_dir)
    matched = E.matched_totals(legacy, new, id_map, catalog).persist()
    unmatched = E.unmatched_persons(legacy, new, id_map, catalog).persist()
    try:
        out_dir = out_dir or fresh_output_dir(spark, "mapped_comparison")
        values = E.mapped_summary_values(legacy, new, id_map, catalog, matched, unmatched)
        summary = spark.createDataFrame([tuple(values.values())], E.MAPPED_SUMMARY_SCHEMA)
        summary.coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/summary")
        rows = E.mapped_comparison_rows(matched, unmatched, cap)
        write_json_lines(rows, f"{out_dir}/result.jsonl")
    finally:
        matched.unpersist()
        unmatched.unpersist()
    return spark.read.schema(
        "row_pos int, status string, ecc_id string, ecp_id string, wage_type string, wage_category string, "
        "ecc_amount decimal(18,2), ecp_amount decimal(18,2), difference decimal(18,2)"
    ).json(f"{out_dir}/result.jsonl")


def sample_per_person(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` new-system lines of each person in file order."""
    return E.sample_per_person(read_table(spark, tables_dir, NEW_LINES), n)


def default_name(lines: DataFrame) -> str | None:
    """The first non-blank trimmed name in file order (used when no name is given)."""
    named = lines.select(trim_edges("emp_name").alias("n"), "file_name", "line_no").where(not_blank("n"))
    row = named.agg(F.min_by("n", F.struct("file_name", "line_no"))).first()
    return row[0] if row else None


def person_pair_counts(spark: SparkSession, tables_dir: str, name: str | None = None, n: int = 10) -> DataFrame:
    """For one employee name: line counts and first lines in both exports."""
    legacy = read_table(spark, tables_dir, LEGACY_LINES)
    new = read_table(spark, tables_dir, NEW_LINES)
    if name is None:
        name = default_name(legacy) or ""
    return E.person_pair_counts(legacy, new, name, n)


def group_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New-system lines nested by personnel number and wage type."""
    return E.group_records(read_table(spark, tables_dir, NEW_LINES))


def lookup_profile(spark: SparkSession, tables_dir: str, first: int = 10) -> DataFrame:
    """Sizes, categories and first keys of the cleaned id map and catalogue."""
    id_map = lookups.clean_id_map(read_table(spark, tables_dir, PERS_MAP))
    catalog = lookups.clean_code_catalog(read_table(spark, tables_dir, WAGE_TYPES))
    rows = []
    for name, df, key in (("id_map", id_map, "legacy_pers_no"), ("code_catalog", catalog, "wage_type")):
        entries = df.count()
        firsts = [r[0] for r in df.orderBy("row_no", key).limit(first).select(key).collect()]
        if name == "code_catalog":
            cats = df.where(F.col("category").isNotNull() & (F.col("category") != "")).select("category").distinct()
            categories = sorted(r[0] for r in cats.collect())
        else:
            categories = []
        rows.append((name, entries, categories, len(categories), firsts))
    return spark.createDataFrame(
        rows, "lookup string, entries bigint, categories array<string>, n_categories int, first_keys array<string>"
    )
