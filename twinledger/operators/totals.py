"""Reconciliation of totals per person and wage type between the two systems.

The plan is aggregate-then-join: legacy lines are summed per (legacy number,
wage type) before the id map join, so a hot account collapses to one row per
wage type before any shuffle by person; both sides are then folded into one
tagged union and grouped once by (new number, wage type).  Every sum is a
partial aggregate, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinledger.functions.amounts import AMOUNT_TYPE, amount_value
from twinledger.functions.text import blank, trim_edges

MATCHED = "Matched"
LEGACY_ONLY = "ECC Only"
NEW_ONLY = "ECP Only"
UNCATEGORIZED = "Uncategorized"
STATUS_RULES = ("sign", "presence")
TOTAL_TYPE = "decimal(28,2)"

RESULT_COLUMNS = ["ecp_id", "wage_type", "wage_category", "ecc_amount", "ecp_amount", "difference", "status"]


def sum_by_key(lines: DataFrame) -> DataFrame:
    """``pers_no, wage_type, amount, n_lines``: every line of one export summed per trimmed key."""
    keyed = lines.select(
        trim_edges("pers_no").alias("pers_no"),
        trim_edges("wage_type").alias("wage_type"),
        amount_value("amount").alias("v"),
    )
    return keyed.groupBy("pers_no", "wage_type").agg(
        F.sum("v").cast(TOTAL_TYPE).alias("amount"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def same_number(lines_key: Column, map_key: Column) -> Column:
    """Join condition on a personnel number that lets Spark split a number with very many lines.

    The id map is grouped by its number, and Spark only splits joins whose sides
    are both shuffled for the join itself.  The second key, which is equal
    whenever the first is, makes it shuffle the small map once more.
    """
    return (lines_key == map_key) & (F.length(lines_key) == F.length(map_key))


def map_ids(legacy_lines: DataFrame, id_map: DataFrame) -> DataFrame:
    """Legacy lines whose trimmed number is mapped, with ``new_pers_no`` added; others dropped."""
    keys = id_map.select(F.col("legacy_pers_no").alias("_key"), "new_pers_no")
    return legacy_lines.join(keys, same_number(trim_edges(legacy_lines["pers_no"]), keys["_key"]), "inner").drop("_key")


def category_of(catalog: DataFrame, default: str = UNCATEGORIZED) -> DataFrame:
    """``wage_type, wage_category``: catalogue category, ``default`` when null or blank."""
    return catalog.select(
        "wage_type",
        F.when(blank("category"), F.lit(default)).otherwise(F.col("category")).alias("wage_category"),
    )


def categorize(lines: DataFrame, catalog: DataFrame, default: str = UNCATEGORIZED) -> DataFrame:
    """``file_name, line_no, wage_type, category`` per line, the category looked up case-sensitively."""
    keyed = lines.select("file_name", "line_no", trim_edges("wage_type").alias("wage_type"))
    joined = keyed.join(category_of(catalog, default), "wage_type", "left")
    return joined.select(
        "file_name",
        "line_no",
        "wage_type",
        F.coalesce("wage_category", F.lit(default)).alias("category"),
    )


def status_column(ecc: Column, ecp: Column, has_ecc: Column, has_ecp: Column, rule: str = "sign") -> Column:
    """'Matched' / 'ECC Only' / 'ECP Only' by the sign of the totals or by which side has lines."""
    if rule == "sign":
        return (
            F.when((ecc > 0) & (ecp > 0), F.lit(MATCHED))
            .when(ecc > 0, F.lit(LEGACY_ONLY))
            .otherwise(F.lit(NEW_ONLY))
        )
    if rule == "presence":
        return (
            F.when(has_ecc & has_ecp, F.lit(MATCHED))
            .when(has_ecc, F.lit(LEGACY_ONLY))
            .otherwise(F.lit(NEW_ONLY))
        )
    raise ValueError(f"status_rule must be one of {STATUS_RULES}, got {rule!r}")


def side_totals(legacy_lines: DataFrame, new_lines: DataFrame, id_map: DataFrame) -> DataFrame:
    """``ecp_id, wage_type, has_ecc, has_ecp, ecc_amount, ecp_amount`` (exact sums, 0 when absent)."""
    legacy_sums = (
        legacy_lines.select(
            trim_edges("pers_no").alias("legacy_pers_no"),
            trim_edges("wage_type").alias("wage_type"),
            amount_value("amount").alias("v"),
        )
        .groupBy("legacy_pers_no", "wage_type")
        .agg(F.sum("v").alias("v"))
    )
    mapped = legacy_sums.join(id_map.select("legacy_pers_no", "new_pers_no"), "legacy_pers_no", "inner")
    legacy_part = mapped.select(
        F.col("new_pers_no").alias("ecp_id"),
        "wage_type",
        F.col("v").alias("ecc_v"),
        F.lit(None).cast(AMOUNT_TYPE).alias("ecp_v"),
    )
    new_part = new_lines.select(
        trim_edges("pers_no").alias("ecp_id"),
        trim_edges("wage_type").alias("wage_type"),
        F.lit(None).cast(TOTAL_TYPE).alias("ecc_v"),
        amount_value("amount").alias("ecp_v"),
    )
    both = legacy_part.unionByName(new_part)
    sums = both.groupBy("ecp_id", "wage_type").agg(
        (F.count("ecc_v") > 0).alias("has_ecc"),
        (F.count("ecp_v") > 0).alias("has_ecp"),
        F.sum("ecc_v").alias("ecc_sum"),
        F.sum("ecp_v").alias("ecp_sum"),
    )
    return sums.select(
        "ecp_id",
        "wage_type",
        "has_ecc",
        "has_ecp",
        F.coalesce("ecc_sum", F.lit(0)).cast(AMOUNT_TYPE).alias("ecc_amount"),
        F.coalesce("ecp_sum", F.lit(0)).cast(AMOUNT_TYPE).alias("ecp_amount"),
    )


def amount_delta_status(totals: DataFrame, status_rule: str = "sign") -> DataFrame:
    """Adds ``difference = ecp - ecc`` and ``status`` to side totals."""
    status = status_column(F.col("ecc_amount"), F.col("ecp_amount"), F.col("has_ecc"), F.col("has_ecp"), status_rule)
    return totals.select(
        "ecp_id",
        "wage_type",
        "has_ecc",
        "has_ecp",
        "ecc_amount",
        "ecp_amount",
        (F.col("ecp_amount") - F.col("ecc_amount")).cast(AMOUNT_TYPE).alias("difference"),
        status.alias("status"),
    )


def reconcile_totals(
    legacy_lines: DataFrame,
    new_lines: DataFrame,
    id_map: DataFrame,
    catalog: DataFrame,
    status_rule: str = "sign",
    default_category: str = UNCATEGORIZED,
) -> DataFrame:
    """Per new number and wage type: both systems' totals, difference, category and status.

    ``id_map`` is a cleaned map (``legacy_pers_no, new_pers_no``), ``catalog`` a
    cleaned catalogue.  The catalogue is small and fixed, so the planner
    broadcasts it once its size estimate is under the broadcast threshold;
    the id map grows with the data and is left to the planner and AQE.
    """
    delta = amount_delta_status(side_totals(legacy_lines, new_lines, id_map), status_rule)
    categorized = delta.join(category_of(catalog, default_category), "wage_type", "left")
    return categorized.select(
        "ecp_id",
        "wage_type",
        F.coalesce("wage_category", F.lit(default_category)).alias("wage_category"),
        "ecc_amount",
        "ecp_amount",
        "difference",
        "status",
    )


def reconcile_summary(totals: DataFrame) -> DataFrame:
    """One row: counts, totals and a count per status; zeros for an empty result."""
    zero = F.lit(0).cast(TOTAL_TYPE)
    return totals.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.coalesce(F.sum("ecc_amount").cast(TOTAL_TYPE), zero).alias("total_ecc_amount"),
        F.coalesce(F.sum("ecp_amount").cast(TOTAL_TYPE), zero).alias("total_ecp_amount"),
        F.coalesce(F.sum("difference").cast(TOTAL_TYPE), zero).alias("total_difference"),
        F.count_if(F.col("status") == MATCHED).alias("matched_count"),
        F.count_if(F.col("status") == LEGACY_ONLY).alias("ecc_only_count"),
        F.count_if(F.col("status") == NEW_ONLY).alias("ecp_only_count"),
    )


def top_differences(totals: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` rows with the largest absolute difference; ties by ``ecp_id``, ``wage_type``."""
    if k < 0:
        raise ValueError("k must not be negative")
    order = [F.abs("difference").desc(), F.col("ecp_id").asc_nulls_first(), F.col("wage_type").asc_nulls_first()]
    top = totals.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *RESULT_COLUMNS)


def category_status_totals(totals: DataFrame) -> DataFrame:
    """Rows and amounts per (category, status), per category, and overall, in one rollup."""
    return totals.rollup("wage_category", "status").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("ecc_amount").cast(TOTAL_TYPE).alias("ecc_amount"),
        F.sum("ecp_amount").cast(TOTAL_TYPE).alias("ecp_amount"),
        F.sum("difference").cast(TOTAL_TYPE).alias("difference"),
        F.sum(F.abs("difference")).cast(TOTAL_TYPE).alias("abs_difference"),
    )
