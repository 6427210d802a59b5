"""Entity-first comparison: persons present in both systems first, then the rest.

Line keys are used exactly as stored (untrimmed, case-sensitive).  Each side
is summed per (person, wage type) before any join, so joins work on grouped
rows, never on raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinledger.functions.amounts import AMOUNT_TYPE, amount_value
from twinledger.functions.text import blank, not_blank, trim_edges
from twinledger.operators.totals import LEGACY_ONLY, MATCHED, NEW_ONLY, TOTAL_TYPE

UNKNOWN = "Unknown"
NOT_MAPPED = "Not Mapped"
SAMPLE_LINES = 5


def usable_lines(lines: DataFrame) -> DataFrame:
    """Lines with a non-blank personnel number and wage type, with their amount value."""
    return lines.where(not_blank("pers_no") & not_blank("wage_type")).select(
        "pers_no", "wage_type", "file_name", "line_no", amount_value("amount").alias("value")
    )


def per_key(lines: DataFrame) -> DataFrame:
    """Per (pers_no, wage_type): sum, line count and first line position."""
    return lines.groupBy("pers_no", "wage_type").agg(
        F.sum("value").alias("amount"),
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("file_name", "line_no")).alias("first"),
    )


def categories(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.col("wage_type").alias("_code"), F.col("category").alias("_category"))


def with_category(df: DataFrame, catalog: DataFrame) -> DataFrame:
    cat = categories(catalog)
    joined = df.join(cat, df["wage_type"] == cat["_code"], "left")
    return joined.withColumn(
        "wage_category", F.when(F.col("_code").isNull(), F.lit(UNKNOWN)).otherwise(F.col("_category"))
    ).drop("_code", "_category")


def matched_totals(legacy: DataFrame, new: DataFrame, id_map: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per mapped legacy person whose new number has lines, and wage type on both sides."""
    a = per_key(usable_lines(legacy)).alias("a")
    b = per_key(usable_lines(new)).alias("b")
    m = id_map.select(F.col("legacy_pers_no"), F.col("new_pers_no"))
    mapped = a.join(m, F.col("a.pers_no") == F.col("legacy_pers_no"))
    both = mapped.join(
        b, (F.col("new_pers_no") == F.col("b.pers_no")) & (F.col("a.wage_type") == F.col("b.wage_type"))
    )
    rows = both.select(
        F.col("a.pers_no").alias("ecc_id"),
        F.col("new_pers_no").alias("ecp_id"),
        F.col("a.wage_type").alias("wage_type"),
        F.col("a.amount").cast(AMOUNT_TYPE).alias("ecc_amount"),
        F.col("b.amount").cast(AMOUNT_TYPE).alias("ecp_amount"),
        (F.col("b.amount") - F.col("a.amount")).cast(AMOUNT_TYPE).alias("difference"),
        F.col("a.n").alias("ecc_lines"),
        F.col("b.n").alias("ecp_lines"),
        F.col("a.first.file_name").alias("ecc_first_file"),
        F.col("a.first.line_no").alias("ecc_first_line_no"),
        F.col("b.first.file_name").alias("ecp_first_file"),
        F.col("b.first.line_no").alias("ecp_first_line_no"),
    )
    out = with_category(rows, catalog)
    return out.select(
        "ecc_id", "ecp_id", "wage_type", "wage_category", "ecc_amount", "ecp_amount", "difference",
        "ecc_lines", "ecp_lines", "ecc_first_file", "ecc_first_line_no", "ecp_first_file", "ecp_first_line_no",
    )


def first_lines(lines: DataFrame, person: str, n: int) -> DataFrame:
    """First ``n`` lines of each person by file position (a per-group limit applied before the shuffle)."""
    w = Window.partitionBy(person).orderBy(F.col("file_name").asc(), F.col("line_no").asc())
    return lines.withColumn("line_rank", F.row_number().over(w)).where(F.col("line_rank") <= n)


def unmatched_persons(
    legacy: DataFrame, new: DataFrame, id_map: DataFrame, catalog: DataFrame, n: int = SAMPLE_LINES
) -> DataFrame:
    """Persons without a counterpart, why, their wage-type group count and first ``n`` lines."""
    a_lines = usable_lines(legacy)
    b_lines = usable_lines(new)
    a_persons = a_lines.groupBy("pers_no").agg(F.count_distinct("wage_type").alias("groups"))
    b_persons = b_lines.groupBy("pers_no").agg(F.count_distinct("wage_type").alias("groups"))

    m = id_map.select("legacy_pers_no", "new_pers_no")
    a_status = (
        a_persons.join(m, F.col("pers_no") == F.col("legacy_pers_no"), "left")
        .join(b_persons.select(F.col("pers_no").alias("_b")), F.col("new_pers_no") == F.col("_b"), "left")
        .where(F.col("_b").isNull())
        .select(
            F.lit(LEGACY_ONLY).alias("status"),
            F.col("pers_no").alias("ecc_id"),
            F.coalesce(F.col("new_pers_no"), F.lit(NOT_MAPPED)).alias("ecp_id"),
            "groups",
            F.col("pers_no").alias("_person"),
        )
    )
    # Reverse lookup: per new number, the map entry whose legacy number was listed first.
    reverse = id_map.groupBy("new_pers_no").agg(F.min_by("legacy_pers_no", "first_row_no").alias("_legacy"))
    b_status = (
        b_persons.join(reverse, F.col("pers_no") == F.col("new_pers_no"), "left")
        .join(a_persons.select(F.col("pers_no").alias("_a")), F.col("_legacy") == F.col("_a"), "left")
        .where(F.col("_a").isNull())
        .select(
            F.lit(NEW_ONLY).alias("status"),
            F.coalesce(F.col("_legacy"), F.lit(NOT_MAPPED)).alias("ecc_id"),
            F.col("pers_no").alias("ecp_id"),
            "groups",
            F.col("pers_no").alias("_person"),
        )
    )
    a_first = first_lines(a_lines, "pers_no", n).withColumn("_side", F.lit(LEGACY_ONLY))
    b_first = first_lines(b_lines, "pers_no", n).withColumn("_side", F.lit(NEW_ONLY))
    samples = a_first.unionByName(b_first)
    persons = a_status.unionByName(b_status)
    joined = persons.join(
        samples, (F.col("_person") == F.col("pers_no")) & (F.col("status") == F.col("_side"))
    )
    signed = F.when(F.col("status") == LEGACY_ONLY, F.col("value")).otherwise(-F.col("value"))
    out = joined.select(
        "status", "ecc_id", "ecp_id", "groups",
        F.col("line_rank").cast("int").alias("line_rank"),
        "file_name", "line_no", "wage_type",
        F.col("value").cast(AMOUNT_TYPE).alias("amount"),
        signed.cast(AMOUNT_TYPE).alias("difference"),
    )
    out = with_category(out, catalog)
    return out.select(
        "status", "ecc_id", "ecp_id", "groups", "line_rank", "file_name", "line_no", "wage_type",
        "wage_category", "amount", "difference",
    )


def mapped_summary_values(
    legacy: DataFrame, new: DataFrame, id_map: DataFrame, catalog: DataFrame, matched: DataFrame, unmatched: DataFrame
) -> dict:
    """The summary's figures, each from one small aggregate (a handful of scalars)."""
    zero = F.lit(0).cast(TOTAL_TYPE)
    sums = matched.agg(
        F.count(F.lit(1)).alias("matched_records"),
        F.coalesce(F.sum("ecc_amount").cast(TOTAL_TYPE), zero).alias("total_ecc_amount"),
        F.coalesce(F.sum("ecp_amount").cast(TOTAL_TYPE), zero).alias("total_ecp_amount"),
        F.coalesce(F.sum("difference").cast(TOTAL_TYPE), zero).alias("total_difference"),
    ).first()
    persons = unmatched.select("status", "ecc_id", "ecp_id", "groups").distinct()
    groups = persons.agg(
        F.coalesce(F.sum(F.when(F.col("status") == LEGACY_ONLY, F.col("groups"))), F.lit(0)).alias("ecc"),
        F.coalesce(F.sum(F.when(F.col("status") == NEW_ONLY, F.col("groups"))), F.lit(0)).alias("ecp"),
    ).first()
    return {
        "total_ecc_records": legacy.count(),
        "total_ecp_records": new.count(),
        "mapped_persons": id_map.count(),
        "wage_type_categories": catalog.agg(F.count_distinct("category")).first()[0],
        "matched_records": sums["matched_records"],
        "unmatched_ecc": int(groups["ecc"]),
        "unmatched_ecp": int(groups["ecp"]),
        "total_ecc_amount": sums["total_ecc_amount"],
        "total_ecp_amount": sums["total_ecp_amount"],
        "total_difference": sums["total_difference"],
    }


MAPPED_SUMMARY_SCHEMA = (
    "total_ecc_records bigint, total_ecp_records bigint, mapped_persons bigint, wage_type_categories bigint, "
    "matched_records bigint, unmatched_ecc bigint, unmatched_ecp bigint, total_ecc_amount decimal(28,2), "
    "total_ecp_amount decimal(28,2), total_difference decimal(28,2)"
)


def mapped_comparison_rows(matched: DataFrame, unmatched: DataFrame, cap: int = 1000) -> DataFrame:
    """Matched rows then unmatched samples, positioned, the first ``cap`` kept (a top-k)."""
    zero = F.lit(0).cast(AMOUNT_TYPE)
    m = matched.select(
        F.lit(0).alias("_part"),
        F.lit(MATCHED).alias("status"),
        "ecc_id", "ecp_id", "wage_type", "wage_category", "ecc_amount", "ecp_amount", "difference",
        F.lit(None).cast("int").alias("line_rank"),
    )
    u = unmatched.select(
        F.lit(1).alias("_part"),
        "status", "ecc_id", "ecp_id", "wage_type", "wage_category",
        F.when(F.col("status") == LEGACY_ONLY, F.col("amount")).otherwise(zero).alias("ecc_amount"),
        F.when(F.col("status") == NEW_ONLY, F.col("amount")).otherwise(zero).alias("ecp_amount"),
        "difference",
        "line_rank",
    )
    # Matched rows by (ecc_id, wage_type); unmatched by (status, ecc_id, ecp_id, line_rank).
    order = [
        F.col("_part"), F.col("status"), F.col("ecc_id").asc_nulls_first(), F.col("ecp_id").asc_nulls_first(),
        F.col("line_rank").asc_nulls_first(), F.col("wage_type").asc_nulls_first(),
    ]
    top = m.unionByName(u).orderBy(*order).limit(cap)
    ranked = top.withColumn("row_pos", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        "row_pos", "status", "ecc_id", "ecp_id", "wage_type", "wage_category", "ecc_amount", "ecp_amount", "difference"
    )


def sample_per_person(lines: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` lines of each person (``pers_no`` as stored) in file order."""
    kept = first_lines(lines, "pers_no", n)
    return kept.select(
        "pers_no", F.col("line_rank").cast("int").alias("line_rank"), "file_name", "line_no", "wage_type", "amount"
    )


def person_pair_counts(a: DataFrame, b: DataFrame, name: str, n: int = 10) -> DataFrame:
    """For one trimmed name: per dataset the match count and first ``n`` lines (a null row when none)."""
    spark = a.sparkSession
    schema = "dataset string, count bigint, line_rank int, file_name string, line_no bigint, wage_type string, amount string"
    parts = []
    for label, df in (("a", a), ("b", b)):
        hits = df.where(trim_edges("emp_name") == F.lit(name)).select("file_name", "line_no", "wage_type", "amount")
        total = hits.count()
        if total == 0:
            parts.append(spark.createDataFrame([(label, 0, None, None, None, None, None)], schema))
            continue
        top = hits.orderBy("file_name", "line_no").limit(n)
        ranked = top.withColumn("line_rank", F.row_number().over(Window.orderBy("file_name", "line_no")).cast("int"))
        parts.append(
            ranked.select(
                F.lit(label).alias("dataset"), F.lit(total).cast("bigint").alias("count"),
                "line_rank", "file_name", "line_no", "wage_type", "amount",
            )
        )
    return parts[0].unionByName(parts[1])


def group_records(lines: DataFrame) -> DataFrame:
    """Lines nested per trimmed (pers_no, wage_type), ordered by file position; blank keys skipped."""
    keyed = lines.select(
        trim_edges("pers_no").alias("pers_no"),
        trim_edges("wage_type").alias("wage_type"),
        F.struct("file_name", "line_no", "for_period", "amount").alias("line"),
    ).where(~blank("pers_no") & ~blank("wage_type"))
    grouped = keyed.groupBy("pers_no", "wage_type").agg(
        F.count(F.lit(1)).alias("n_lines"), F.array_sort(F.collect_list("line")).alias("lines")
    )
    return grouped.select(
        "pers_no",
        "wage_type",
        "n_lines",
        F.col("lines").cast("array<struct<file_name:string,line_no:bigint,for_period:string,amount:string>>").alias("lines"),
    )


def group_records_by_name(lines: DataFrame) -> DataFrame:
    """Lines nested per trimmed employee name (blank names skipped), ordered by file position."""
    keyed = lines.select(
        trim_edges("emp_name").alias("name"),
        F.struct("file_name", "line_no", "pers_no", "wage_type", "amount").alias("line"),
    ).where(~blank("name"))
    grouped = keyed.groupBy("name").agg(F.count(F.lit(1)).alias("n_lines"), F.array_sort(F.collect_list("line")).alias("lines"))
    return grouped.select("name", "n_lines", "lines")
