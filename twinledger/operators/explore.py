"""Exploration of one export: lookups by person or name, search, statistics and profiles."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinledger.functions.amounts import AMOUNT_TYPE, amount_value
from twinledger.functions.text import not_blank, trim_edges
from twinledger.operators.ranking import take_positions
from twinledger.operators.totals import TOTAL_TYPE

def file_order() -> list:
    """File order of export lines."""
    return [F.col("file_name").asc(), F.col("line_no").asc()]


def filter_records(
    lines: DataFrame, pers_no: str | None = None, name: str | None = None, skip: int = 0, limit: int = 100
) -> DataFrame:
    """Lines matching a trimmed personnel number and/or an exact name; one slice in file order."""
    if not 1 <= limit <= 1000:
        raise ValueError("limit must be between 1 and 1000")
    if skip < 0:
        raise ValueError("skip must not be negative")
    cond = F.lit(True)
    if pers_no is not None:
        cond = cond & (trim_edges("pers_no") == F.lit(pers_no))
    if name is not None:
        cond = cond & (F.col("emp_name") == F.lit(name))
    hits = lines.where(cond).select("file_name", "line_no", "pers_no", "emp_name", "for_period", "wage_type", "amount")
    total = hits.count()
    page = take_positions(hits, file_order(), skip + 1, limit, "row_pos")
    return page.select(
        "row_pos", "file_name", "line_no", "pers_no", "emp_name", "for_period", "wage_type", "amount",
        F.lit(total).cast("bigint").alias("total_matches"),
    )


def search_records(
    lines: DataFrame,
    wage_type: str | None = None,
    period: str | None = None,
    min_amount: float | str | None = None,
    max_amount: float | str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Lines by wage type, period and an inclusive amount range (junk counts 0); the first ``limit``."""
    valued = lines.select(
        "file_name", "line_no", "pers_no", "for_period", "wage_type", "amount", amount_value("amount").alias("amount_value")
    )
    cond = F.lit(True)
    if wage_type is not None:
        cond = cond & (trim_edges("wage_type") == F.lit(wage_type))
    if period is not None:
        cond = cond & (trim_edges("for_period") == F.lit(period))
    if min_amount is not None:
        cond = cond & (F.col("amount_value") >= F.lit(Decimal(str(min_amount))))
    if max_amount is not None:
        cond = cond & (F.col("amount_value") <= F.lit(Decimal(str(max_amount))))
    hits = valued.where(cond)
    total = hits.count()
    page = take_positions(hits, file_order(), 1, limit, "row_pos")
    return page.select(
        "row_pos", "file_name", "line_no", "pers_no", "for_period", "wage_type", "amount", "amount_value",
        F.lit(total).cast("bigint").alias("total_matches"),
    )


def kth_in_cents(cents: DataFrame, lo: int, hi: int, k: int, buckets: int = 1 << 16) -> int | None:
    """0-based ``k``-th smallest of the bigint column ``c`` (all values within ``lo .. hi``).

    Histogram narrowing: each pass counts rows per equal-width bucket of the
    remaining range (one aggregate, at most ``buckets`` rows back), keeps the
    bucket that holds position ``k`` and repeats; once the range is no wider
    than ``buckets`` the distinct values are counted directly.  Only bucket
    counts reach the driver and every pass is a map-side combined aggregate,
    so a value shared by a third of the rows costs nothing extra.
    """
    rank = k
    while True:
        window = cents.where((F.col("c") >= lo) & (F.col("c") <= hi))
        span = hi - lo + 1
        if span <= buckets:
            for row in window.groupBy("c").count().orderBy("c").collect():
                if rank < row["count"]:
                    return row["c"]
                rank -= row["count"]
            return None
        width = -(-span // buckets)
        bucket = F.expr(f"(c - ({lo})) div {width}")
        for row in window.groupBy(bucket.alias("b")).count().orderBy("b").collect():
            if rank < row["count"]:
                lo, hi = lo + row["b"] * width, min(hi, lo + (row["b"] + 1) * width - 1)
                break
            rank -= row["count"]
        else:
            return None


def exact_kth_value(values: DataFrame, column: str, k: int, buckets: int = 1 << 16) -> Decimal | None:
    """The value at 0-based position ``k`` of a two-decimal ``column`` sorted ascending, exactly."""
    cents = values.select((F.col(column).cast("decimal(38,2)") * 100).cast("bigint").alias("c")).where(
        F.col("c").isNotNull()
    )
    bounds = cents.agg(F.min("c").alias("lo"), F.max("c").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if bounds["n"] == 0 or k < 0 or k >= bounds["n"]:
        return None
    found = kth_in_cents(cents, bounds["lo"], bounds["hi"], k, buckets)
    return None if found is None else Decimal(found) / 100


DATASET_STATS_SCHEMA = (
    "unique_employees bigint, unique_wage_types bigint, count bigint, sum decimal(28,2), mean decimal(28,2), "
    "min decimal(18,2), max decimal(18,2), median decimal(18,2)"
)


def dataset_stats(lines: DataFrame) -> DataFrame:
    """Distinct names and codes; count, sum, mean, min, max and the exact upper median of amounts."""
    spark = lines.sparkSession
    valued = lines.select(
        trim_edges("emp_name").alias("name"), trim_edges("wage_type").alias("code"), amount_value("amount").alias("v")
    )
    row = valued.agg(
        F.count_distinct(F.when(F.col("name") != "", F.col("name"))).alias("unique_employees"),
        F.count_distinct(F.when(F.col("code") != "", F.col("code"))).alias("unique_wage_types"),
        F.count(F.lit(1)).alias("count"),
        F.sum("v").alias("sum"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    ).first()
    n = row["count"]
    if n == 0:
        zero = Decimal("0.00")
        return spark.createDataFrame([(0, 0, 0, zero, zero, zero, zero, zero)], DATASET_STATS_SCHEMA)
    # The median passes re-read one small column: write it once (cutting the
    # lineage back to the scan and parse) instead of re-parsing every pass.
    cents = valued.select((F.col("v") * 100).cast("bigint").alias("c")).checkpoint(eager=True)
    found = kth_in_cents(cents, int(row["min"] * 100), int(row["max"] * 100), n // 2)
    median = Decimal(found) / 100
    # Rounded once, from the exact sum, half away from zero.
    with localcontext(prec=60):
        mean = (row["sum"] / n).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return spark.createDataFrame(
        [(row["unique_employees"], row["unique_wage_types"], n, row["sum"], mean, row["min"], row["max"], median)],
        DATASET_STATS_SCHEMA,
    )


def person_summary(lines: DataFrame, name: str | None = None) -> DataFrame:
    """Per name as stored (blank skipped): lines, total amount, distinct wage types and the first ten."""
    kept = lines.where(not_blank("emp_name"))
    if name is not None:
        kept = kept.where(F.col("emp_name") == F.lit(name))
    code = F.col("wage_type")
    grouped = kept.groupBy("emp_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(amount_value("amount")).cast(TOTAL_TYPE).alias("total_amount"),
        # Distinct codes per name are bounded by the catalogue, so the set stays small.
        F.collect_set(F.when(not_blank(code), code)).alias("codes"),
    )
    return grouped.select(
        "emp_name",
        "n_lines",
        "total_amount",
        F.size("codes").cast("bigint").alias("n_wage_types"),
        F.slice(F.array_sort("codes"), 1, 10).alias("wage_types"),
    )


def approx_amount_profile(lines: DataFrame, accuracy: int = 10000, rsd: float = 0.01) -> DataFrame:
    """Per trimmed wage type: exact line count, min and max; approximate distinct persons and quartiles.

    ``percentile_approx`` with ``accuracy`` 10000 keeps each quartile's rank
    within 0.01% of the group size; ``approx_count_distinct`` with ``rsd`` 1%
    keeps the person estimate well inside 5%.  Both are mergeable sketches,
    combined map-side.
    """
    valued = lines.select(
        trim_edges("wage_type").alias("wage_type"),
        trim_edges("pers_no").alias("pers_no"),
        amount_value("amount").alias("v"),
    )
    grouped = valued.groupBy("wage_type").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("pers_no", rsd).alias("approx_persons"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("q"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    return grouped.select(
        "wage_type",
        "n_lines",
        F.col("approx_persons").cast("bigint").alias("approx_persons"),
        *[F.col("q")[i].cast(AMOUNT_TYPE).alias(name) for i, name in enumerate(["q25", "q50", "q75"])],
        F.col("min").cast(AMOUNT_TYPE).alias("min"),
        F.col("max").cast(AMOUNT_TYPE).alias("max"),
    )

