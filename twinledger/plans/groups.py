"""Jobs over linked person groups (merges and splits between the systems)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinledger.operators import groups as G
from twinledger.sources import lookups
from twinledger.sources.tables import LEGACY_LINES, NEW_LINES, PERS_MAP, WAGE_TYPES, read_table


def merged_person_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every map number with its linked group (connected component) and group size."""
    return G.merged_person_groups(read_table(spark, tables_dir, PERS_MAP))


def group_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciliation totals per linked person group and wage type."""
    groups = merged_person_groups(spark, tables_dir)
    catalog = lookups.clean_code_catalog(read_table(spark, tables_dir, WAGE_TYPES))
    return G.group_totals(
        read_table(spark, tables_dir, LEGACY_LINES), read_table(spark, tables_dir, NEW_LINES), groups, catalog
    )
