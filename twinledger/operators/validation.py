"""Canonical lines, validation of wage types against the catalogue and per-person stacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.functions.text import clean_text, trim_edges
from twinledger.operators.ranking import group_row_number
from twinledger.operators.totals import same_number
from twinledger.sources.tables import LEGACY_SYSTEM, NEW_SYSTEM

UNKNOWN_CATEGORY = "UNKNOWN"
NOT_IN_CATALOG = "WT_NOT_FOUND_IN_CLASSIFICATION"
ISSUE_UNKNOWN = "WT not in classification"
ISSUE_TEXT = "Long text mismatch"

CANONICAL_FIELDS = ["entity_id", "name", "pay_area", "period", "pay_date", "code", "code_text", "number", "amount"]
# Source column of each canonical field (shared by both layouts).
CANONICAL_SOURCES = {
    "entity_id": "pers_no",
    "name": "emp_name",
    "pay_area": "pay_area",
    "period": "for_period",
    "pay_date": "pay_date",
    "code": "wage_type",
    "code_text": "wage_type_text",
    "number": "number",
    "amount": "amount",
}


def canonical_lines(lines: DataFrame, system: str) -> DataFrame:
    """``system, file_name, line_no`` and the nine canonical fields, trimmed, null as ''."""
    return lines.select(
        F.lit(system).alias("system"),
        "file_name",
        "line_no",
        *[clean_text(src).alias(dst) for dst, src in CANONICAL_SOURCES.items()],
    )


def align_layouts(legacy_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Both systems' lines on the canonical fields under a system tag."""
    return canonical_lines(legacy_lines, LEGACY_SYSTEM).unionByName(canonical_lines(new_lines, NEW_SYSTEM))


def validate(lines: DataFrame, catalog: DataFrame, catalog_empty: bool) -> DataFrame:
    """Adds ``category``, ``expected_text`` and ``is_valid`` to canonical lines.

    A known code is valid when its text equals the catalogue's long text
    exactly; an unknown code gets 'UNKNOWN' and a sentinel text.  With an empty
    catalogue nothing can be checked: category and text are null, every line valid.
    """
    if catalog_empty:
        return lines.select(
            "*",
            F.lit(None).cast("string").alias("category"),
            F.lit(None).cast("string").alias("expected_text"),
            F.lit(True).alias("is_valid"),
        )
    cat = catalog.select(
        F.col("wage_type").alias("_code"),
        F.col("category").alias("_category"),
        F.col("long_text").alias("_long_text"),
        F.lit(True).alias("_known"),
    )
    joined = lines.join(cat, lines["code"] == cat["_code"], "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    return joined.select(
        *lines.columns,
        F.when(known, F.col("_category")).otherwise(F.lit(UNKNOWN_CATEGORY)).alias("category"),
        F.when(known, F.col("_long_text")).otherwise(F.lit(NOT_IN_CATALOG)).alias("expected_text"),
        (known & F.coalesce(F.col("code_text") == F.col("_long_text"), F.lit(False))).alias("is_valid"),
    )


def is_empty(df: DataFrame) -> bool:
    return len(df.take(1)) == 0


def id_pairs(id_map: DataFrame) -> DataFrame:
    """One (new_id, legacy_id) pair per new number: the map row with the highest row_no wins."""
    return id_map.groupBy(F.col("new_pers_no").alias("new_id")).agg(
        F.max_by("legacy_pers_no", "row_no").alias("legacy_id")
    )


def keep_mapped(legacy_lines: DataFrame, new_lines: DataFrame, id_map: DataFrame) -> DataFrame:
    """Lines of persons on their own side of the cleaned map (semi joins; lines never multiply)."""
    legacy_keys = id_map.select(F.col("legacy_pers_no").alias("_key")).distinct()
    new_keys = id_map.select(F.col("new_pers_no").alias("_key")).distinct()

    def side(lines: DataFrame, keys: DataFrame, system: str) -> DataFrame:
        trimmed = lines.select(F.lit(system).alias("system"), "file_name", "line_no", trim_edges("pers_no").alias("pers_no"))
        return trimmed.join(keys, same_number(trimmed["pers_no"], keys["_key"]), "left_semi").select("system", "file_name", "line_no", "pers_no")

    return side(legacy_lines, legacy_keys, LEGACY_SYSTEM).unionByName(side(new_lines, new_keys, NEW_SYSTEM))


def stacked_lines(
    legacy_lines: DataFrame, new_lines: DataFrame, id_map: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Validated canonical lines of each mapped pair, both systems, with ``expected_text`` kept."""
    pairs = id_pairs(id_map)
    empty = is_empty(catalog)
    legacy = canonical_lines(legacy_lines, LEGACY_SYSTEM).join(
        pairs, same_number(F.col("entity_id"), F.col("legacy_id")), "inner"
    ).withColumn("sys_order", F.lit(1))
    new = canonical_lines(new_lines, NEW_SYSTEM).join(
        pairs, same_number(F.col("entity_id"), F.col("new_id")), "inner"
    ).withColumn("sys_order", F.lit(2))
    both = legacy.unionByName(new)
    return validate(both, catalog, empty)


STACK_COLUMNS = [
    "new_id", "legacy_id", "system", "sys_order", "file_name", "line_no",
    *CANONICAL_FIELDS, "category", "is_valid",
]


def stack_systems(stacked: DataFrame) -> DataFrame:
    return stacked.select(*STACK_COLUMNS)


def code_discrepancies(stacked: DataFrame) -> DataFrame:
    """Invalid lines of mapped persons with the issue."""
    issue = F.when(F.col("expected_text") == F.lit(NOT_IN_CATALOG), F.lit(ISSUE_UNKNOWN)).otherwise(F.lit(ISSUE_TEXT))
    return stacked.where(~F.col("is_valid")).select(
        "new_id", "legacy_id", "system", "file_name", "line_no", *CANONICAL_FIELDS,
        "category", "expected_text", issue.alias("issue"),
    )


def validity_counts(stacked: DataFrame) -> DataFrame:
    """Per pair and system: total, valid and invalid lines."""
    return stacked.groupBy("new_id", "legacy_id", "system").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_valid")).alias("valid"),
        F.count_if(~F.col("is_valid")).alias("invalid"),
    )


def extraction_summary(id_map: DataFrame, counts: DataFrame) -> DataFrame:
    """One row over the cleaned map and the validity counts, computed in a single aggregation."""
    tagged = id_map.select(
        F.lit(True).alias("is_map"),
        F.lit(None).cast("string").alias("new_id"),
        F.lit(None).cast("string").alias("legacy_id"),
        F.lit(None).cast("string").alias("system"),
        F.lit(None).cast("bigint").alias("invalid"),
    ).unionByName(counts.select(F.lit(False).alias("is_map"), "new_id", "legacy_id", "system", "invalid"))
    pair = F.struct("new_id", "legacy_id")
    on_counts = ~F.col("is_map")
    agg = tagged.agg(
        F.count_if(F.col("is_map")).alias("mappings"),
        F.count_distinct(F.when(on_counts, pair)).alias("with_data"),
        F.count_distinct(F.when(on_counts & (F.col("invalid") > 0), pair)).alias("with_discrepancies"),
        F.count_distinct(F.when(F.col("system") == LEGACY_SYSTEM, F.col("legacy_id"))).alias("ecc_persons"),
        F.count_distinct(F.when(F.col("system") == NEW_SYSTEM, F.col("new_id"))).alias("ecp_persons"),
        F.coalesce(F.sum(F.when(F.col("system") == LEGACY_SYSTEM, F.col("invalid"))), F.lit(0)).cast("bigint").alias("ecc_discrepancies"),
        F.coalesce(F.sum(F.when(F.col("system") == NEW_SYSTEM, F.col("invalid"))), F.lit(0)).cast("bigint").alias("ecp_discrepancies"),
    )
    return agg.select(
        "mappings",
        "with_data",
        (F.col("mappings") - F.col("with_data")).alias("without_data"),
        "with_discrepancies",
        "ecc_persons",
        "ecp_persons",
        "ecc_discrepancies",
        "ecp_discrepancies",
    )


def category_sort_key(category: Column | str = "category") -> list[Column]:
    """Category with 'UNKNOWN' always last, then the category itself (binary order)."""
    c = F.col(category) if isinstance(category, str) else category
    return [F.coalesce(c == F.lit(UNKNOWN_CATEGORY), F.lit(False)).asc(), c.asc_nulls_first()]


def category_order(validated: DataFrame, groups: list[str], name: str = "line_order") -> DataFrame:
    """1-based ``name`` within each group: UNKNOWN last, category, code, then file position."""
    order = category_sort_key() + [F.col("code").asc_nulls_first(), F.col("file_name").asc(), F.col("line_no").asc()]
    return group_row_number(validated, groups, order, name)

