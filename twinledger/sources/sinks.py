"""Writers: partitioned result tables, JSON lines and tab-separated text.

Result tables are published by version: each write goes to a new folder, then
a line naming it is appended to a small log whose newest entry is current.
Nothing is overwritten, so a rerun replaces what readers see in one step and a
rerun stopped at any point leaves the previous result in place.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CURRENT_POINTER = "_current"


def _version() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def publish_table(
    df: DataFrame,
    root: str,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
    fmt: str = "parquet",
) -> str:
    """Write ``df`` to a new version folder under ``root`` and log it in ``root/_current``."""
    spark = df.sparkSession
    version_dir = f"{root.rstrip('/')}/v={_version()}"
    out = df
    # No repartition by the partition columns: a low-cardinality column such as
    # a status would leave a handful of tasks writing everything.  Each task
    # sorts its rows by partition value and writes one file per value it holds.
    order = [*(partition_by or []), *(sort_within or [])]
    if order:
        out = out.sortWithinPartitions(*order)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(version_dir)
    pointer = spark.createDataFrame([(version_dir,)], "path string")
    pointer.coalesce(1).write.mode("append").text(f"{root.rstrip('/')}/{CURRENT_POINTER}")
    return version_dir


def current_version(spark: SparkSession, root: str) -> str:
    """Folder of the version that ``publish_table`` last published under ``root``."""
    # Version folders are named by time, so the newest one is the largest.
    newest = spark.read.text(f"{root.rstrip('/')}/{CURRENT_POINTER}").agg(F.max("value")).first()[0]
    if newest is None:
        raise RuntimeError(f"no published table under {root}")
    return newest


def read_published(spark: SparkSession, root: str, schema: str | None = None, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(current_version(spark, root))


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON lines with every column present, null written as null."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def write_delimited(
    df: DataFrame,
    path: str,
    encoding: str = "utf-8",
    cluster_by: list[str] | None = None,
    sep: str = "\t",
) -> None:
    """Tab-separated text with one header line per file; null as an empty field.

    Rows are clustered by ``cluster_by`` (one shuffle), never one file per key.
    """
    out = df.select([F.col(c).cast("string").alias(c) for c in df.columns])
    if cluster_by:
        out = out.repartition(*cluster_by).sortWithinPartitions(*cluster_by)
    (
        out.write.mode("errorifexists")
        .option("sep", sep)
        .option("header", "true")
        .option("encoding", encoding)
        .option("lineSep", "\n")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("quote", "\u0000")
        .option("escapeQuotes", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
