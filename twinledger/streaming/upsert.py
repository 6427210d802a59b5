"""Key-bucketed result tables that support upserts with plain Parquet.

Rows are spread over ``BUCKETS`` partition folders by a hash of the key.  An
upsert rewrites only the buckets its keys fall in, with dynamic partition
overwrite, so repeating the same upsert (a retried micro-batch, a rerun)
gives the same table: it is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BUCKETS = 64
BUCKET = "key_bucket"


def with_bucket(df: DataFrame, keys: list[str], buckets: int = BUCKETS) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))


def read_bucketed(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(f"{schema}, {BUCKET} int").parquet(path)
    except AnalysisException:
        return None


def upsert(
    spark: SparkSession, path: str, changed: DataFrame, keys: list[str], schema: str, buckets: int = BUCKETS
) -> None:
    """Replace the rows of ``changed``'s keys in the table at ``path`` (others untouched).

    ``buckets`` must stay the same for the life of a table; choose it so a
    bucket stays a few hundred MB at the table's expected size.
    """
    fresh = with_bucket(changed, keys, buckets)
    existing = read_bucketed(spark, path, schema)
    if existing is None:
        merged = fresh
    else:
        touched = fresh.select(BUCKET).distinct()
        kept = key_join(existing.join(touched, BUCKET, "left_semi"), fresh, keys, "left_anti")
        # Materialize before overwriting folders that the plan reads from.
        merged = kept.unionByName(fresh.select(*kept.columns)).checkpoint(eager=True)
    (
        merged.repartition(BUCKET)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(path)
    )


def key_join(left: DataFrame, keys_df: DataFrame, keys: list[str], how: str) -> DataFrame:
    """``left`` semi- or anti-joined with the distinct keys of ``keys_df``, null-safely."""
    right = keys_df.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)
