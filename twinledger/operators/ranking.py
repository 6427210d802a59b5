"""Positions over a whole table without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the table is range-sorted across all partitions instead, the sorted
result is checkpointed (so partition contents are fixed and survive executor
loss), and each row's position is its partition's offset -- the cumulative
row count of earlier partitions, one small row per partition -- plus its
index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PARTITION_SHIFT = 33  # monotonically_increasing_id() keeps the partition index above bit 33
_LOCAL_MASK = (1 << _PARTITION_SHIFT) - 1


def global_row_number(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """``df`` plus a 1-based ``name`` column numbering rows in ``order``.

    ``order`` must be a total order (end it with key columns) for the
    numbering to be reproducible.
    """
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), _PARTITION_SHIFT)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted table, so broadcasting it is bounded.
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    joined = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    position = F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK)) + F.lit(1)
    return joined.withColumn(name, position.cast("bigint")).drop("_mid", "_part", "_offset")


def page_bounds(page: int, size: int) -> tuple[int, int]:
    """First and last 1-based positions of a 1-based page."""
    if page < 1:
        raise ValueError("page is 1-based")
    if size < 1:
        raise ValueError("page size must be positive")
    first = (page - 1) * size + 1
    return first, first + size - 1


def take_positions(df: DataFrame, order: list[Column], first: int, count: int, name: str) -> DataFrame:
    """Rows at 1-based positions ``first .. first + count - 1`` of ``df`` in ``order``.

    Planned as a top-k (``TakeOrderedAndProject``), holding ``first + count``
    rows per task at most; the positions of the few returned rows are then
    numbered on that small result.
    """
    top = df.orderBy(*order).limit(first - 1 + count)
    numbered = top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.where(F.col(name) >= first)


def group_row_number(df: DataFrame, groups: list[str], order: list[Column], name: str) -> DataFrame:
    """1-based position of each row within its group, in ``order``, safe for huge groups.

    A window partitioned by the group would send a hot group (one person with
    a third of all lines) to one task.  Instead a range sort by (group, order)
    splits a hot group across partitions, and each partition numbers its part
    of a group.  Only a partition's first group can have begun in an earlier
    one, so the rows counted before are one small row per partition.

    The result keeps the partitions of the range sort and their order.
    """
    group_order = [F.col(g).asc_nulls_first() for g in groups]
    ordered = df.orderBy(*group_order, *order).checkpoint(eager=True)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _PARTITION_SHIFT).cast("int"))

    keys = {g: f"_g_{g}" for g in groups}
    sizes = tagged.groupBy(F.col("_part").alias("_in"), *[F.col(g).alias(k) for g, k in keys.items()]).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*keys.values()).orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    begun = sizes.withColumn("_before", F.sum("_rows").over(earlier)).where("_before IS NOT NULL").drop("_rows")

    # Every row stays in its partition, but now Spark knows that the window needs no other one.
    placed = tagged.repartitionById(max(1, ordered.rdd.getNumPartitions()), "_part")
    numbered = placed.withColumn("_n", F.row_number().over(Window.partitionBy("_part", *groups).orderBy("_mid")))
    continued = [F.col("_part") == F.col("_in"), *[F.col(g).eqNullSafe(F.col(k)) for g, k in keys.items()]]
    joined = numbered.join(F.broadcast(begun), continued, "left")
    return joined.withColumn(name, F.col("_n") + F.coalesce("_before", F.lit(0))).drop(
        "_mid", "_part", "_n", "_in", "_before", *keys.values()
    )
