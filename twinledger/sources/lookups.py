"""Lookups: the personnel id map and the wage type catalogue.

Both are files where a later row supersedes an earlier one for the same key.
Cleaning keeps, per trimmed key, the row with the highest ``row_no`` via
``max_by`` -- a plain aggregate that combines map-side, so a key repeated
many times never lands in one task as a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinledger.functions.text import not_blank, trim_edges


def clean_id_map(pers_map: DataFrame) -> DataFrame:
    """One row per trimmed legacy number: ``legacy_pers_no, new_pers_no, row_no, first_row_no``.

    Rows with a blank or null number on either side are ignored; the highest
    ``row_no`` wins; ``first_row_no`` is where the number was first listed.
    Keys keep case and leading zeros.
    """
    trimmed = pers_map.select(
        trim_edges("legacy_pers_no").alias("legacy_pers_no"),
        trim_edges("new_pers_no").alias("new_pers_no"),
        F.col("row_no"),
    ).where(not_blank("legacy_pers_no") & not_blank("new_pers_no"))
    return trimmed.groupBy("legacy_pers_no").agg(
        F.max_by("new_pers_no", "row_no").alias("new_pers_no"),
        F.max("row_no").alias("row_no"),
        F.min("row_no").alias("first_row_no"),
    )


def clean_code_catalog(wage_types: DataFrame) -> DataFrame:
    """One row per trimmed code: ``wage_type, long_text, category, row_no``; highest ``row_no`` wins."""
    trimmed = wage_types.select(
        trim_edges("wage_type").alias("wage_type"),
        trim_edges("long_text").alias("long_text"),
        trim_edges("category").alias("category"),
        F.col("row_no"),
    ).where(not_blank("wage_type"))
    winner = F.max_by(F.struct("long_text", "category"), "row_no")
    return (
        trimmed.groupBy("wage_type")
        .agg(winner.alias("w"), F.max("row_no").alias("row_no"))
        .select("wage_type", "w.long_text", "w.category", "row_no")
    )


def load_lookup(pers_map: DataFrame) -> DataFrame:
    """Cleaned id map with the result columns ``legacy_pers_no, new_pers_no``."""
    return clean_id_map(pers_map).select("legacy_pers_no", "new_pers_no")


def load_code_catalog(wage_types: DataFrame) -> DataFrame:
    """Cleaned catalogue with the result columns ``wage_type, long_text, category``."""
    return clean_code_catalog(wage_types).select("wage_type", "long_text", "category")
