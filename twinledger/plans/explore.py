"""Exploration jobs over one export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinledger.operators import explore as X
from twinledger.sources.tables import LEGACY_LINES, NEW_LINES, read_table


def filter_records(
    spark: SparkSession,
    tables_dir: str,
    pers_no: str | None = None,
    name: str | None = None,
    skip: int = 0,
    limit: int = 100,
) -> DataFrame:
    """Legacy lines by personnel number and/or name: match count and one slice in file order."""
    return X.filter_records(read_table(spark, tables_dir, LEGACY_LINES), pers_no, name, skip, limit)


def search_records(
    spark: SparkSession,
    tables_dir: str,
    wage_type: str | None = None,
    period: str | None = None,
    min_amount: float | str | None = None,
    max_amount: float | str | None = None,
    limit: int = 100,
) -> DataFrame:
    """New-system lines by wage type, period and amount range: match count and first rows."""
    return X.search_records(read_table(spark, tables_dir, NEW_LINES), wage_type, period, min_amount, max_amount, limit)


def dataset_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline statistics of the legacy export, with the exact upper median."""
    return X.dataset_stats(read_table(spark, tables_dir, LEGACY_LINES))


def person_summary(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Per legacy employee name: lines, total amount and wage types."""
    return X.person_summary(read_table(spark, tables_dir, LEGACY_LINES), name)


def approx_amount_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fast approximate per-wage-type profile of the new-system export."""
    return X.approx_amount_profile(read_table(spark, tables_dir, NEW_LINES))
