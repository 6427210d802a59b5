"""Per-person extraction: validated, stacked lines of both systems for every mapped person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinledger.operators import validation as V
from twinledger.sources import lookups
from twinledger.sources.tables import (
    LEGACY_LINES,
    LEGACY_SYSTEM,
    NEW_LINES,
    PERS_MAP,
    WAGE_TYPES,
    fresh_output_dir,
    read_table,
)


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.clean_code_catalog(read_table(spark, tables_dir, WAGE_TYPES))


def _id_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.clean_id_map(read_table(spark, tables_dir, PERS_MAP))


def stacked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.stacked_lines(
        read_table(spark, tables_dir, LEGACY_LINES),
        read_table(spark, tables_dir, NEW_LINES),
        _id_map(spark, tables_dir),
        _catalog(spark, tables_dir),
    )


def align_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both systems' lines on the nine canonical fields under a system tag."""
    return V.align_layouts(read_table(spark, tables_dir, LEGACY_LINES), read_table(spark, tables_dir, NEW_LINES))


def validate_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's wage type and text checked against the catalogue."""
    catalog = _catalog(spark, tables_dir)
    lines = V.align_layouts(read_table(spark, tables_dir, LEGACY_LINES), read_table(spark, tables_dir, NEW_LINES))
    checked = V.validate(lines, catalog, V.is_empty(catalog))
    return checked.select("system", "file_name", "line_no", "code", "code_text", "category", "expected_text", "is_valid")


def keep_mapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of persons covered by the id map, each system on its own side of the map."""
    return V.keep_mapped(
        read_table(spark, tables_dir, LEGACY_LINES), read_table(spark, tables_dir, NEW_LINES), _id_map(spark, tables_dir)
    )


def stack_systems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated lines of both systems under each mapped id pair, legacy first."""
    return V.stack_systems(stacked(spark, tables_dir))


def code_discrepancies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Invalid lines of mapped persons with the issue; written as one report table clustered by new_id."""
    found = V.code_discrepancies(stacked(spark, tables_dir))
    out_dir = out_dir or fresh_output_dir(spark, "code_discrepancies")
    found.repartition("new_id").sortWithinPartitions("new_id", "system", "file_name", "line_no").write.mode(
        "errorifexists"
    ).parquet(f"{out_dir}/discrepancies")
    return spark.read.parquet(f"{out_dir}/discrepancies")


def validity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mapped person and system: total, valid and invalid lines."""
    return V.validity_counts(stacked(spark, tables_dir))


def extraction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of the extraction run."""
    return V.extraction_summary(_id_map(spark, tables_dir), V.validity_counts(stacked(spark, tables_dir)))


def category_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy lines per person ordered by category (UNKNOWN last), wage type, then file position."""
    catalog = _catalog(spark, tables_dir)
    lines = V.canonical_lines(read_table(spark, tables_dir, LEGACY_LINES), LEGACY_SYSTEM)
    checked = V.validate(lines, catalog, V.is_empty(catalog))
    ordered = V.category_order(checked, ["entity_id"])
    return ordered.select("entity_id", "line_order", "file_name", "line_no", "category", "code")


def extract_person_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole extraction job: stacked lines in category order plus discrepancies, counts and summary.

    The stacked lines are written once; every side output is derived from
    that stored table, so all of them agree with the returned rows.
    """
    out_dir = out_dir or fresh_output_dir(spark, "extract_person_reports")
    ordered = V.category_order(stacked(spark, tables_dir), ["new_id", "system"])
    columns = [
        "new_id", "legacy_id", "system", "line_order", "file_name", "line_no",
        *V.CANONICAL_FIELDS, "category", "is_valid", "expected_text",
    ]
    # The numbered lines are in order by person already; a person with very many lines spans several files.
    ordered.select(*columns).write.mode("errorifexists").parquet(f"{out_dir}/lines")
    lines = spark.read.parquet(f"{out_dir}/lines")
    V.code_discrepancies(lines).write.mode("errorifexists").parquet(f"{out_dir}/discrepancies")
    counts = V.validity_counts(lines)
    counts.write.mode("errorifexists").parquet(f"{out_dir}/validity_counts")
    summary = V.extraction_summary(_id_map(spark, tables_dir), spark.read.parquet(f"{out_dir}/validity_counts"))
    summary.coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/summary")
    return lines.drop("expected_text")

