"""Streaming ingest of export files as they land, each delivered content once.

Every micro-batch parses its text files positionally and appends their lines
and a registry row per file (name, SHA-256, received time) under its batch
id, with dynamic partition overwrite, so a retried batch replaces its own
output.  A file is appended unless an already registered file has the same
bytes and was received earlier; the final lines table keeps, per content
hash, only the earliest delivery.  The result therefore does not depend on
batch boundaries, arrival order or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from twinledger.sources import exports as X
from twinledger.sources.tables import EXPORT_FILES, fresh_output_dir, read_table

LINE_COLUMNS = [
    "source_system", "file_name", "line_no", "entity_id", "name", "company", "area",
    "pay_area", "period", "pay_date", "code", "code_text", "number", "amount",
]
REGISTRY_SCHEMA = "file_name string, sha256 string, received_at timestamp, batch_id bigint"


def positional_lines(files: DataFrame) -> DataFrame:
    """Lines of legacy (11 fields) and new (9 fields; company and area '') text files."""
    legacy = X.scan_positional(X.text_files(files, "legacy"), X.LEGACY_POSITIONAL, ["source_system"])
    new = X.scan_positional(X.text_files(files, "new"), X.NEW_POSITIONAL, ["source_system"]).select(
        "*", F.lit("").alias("company"), F.lit("").alias("area")
    )
    return legacy.select(*LINE_COLUMNS).unionByName(new.select(*LINE_COLUMNS))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def earliest_per_hash(registry: DataFrame) -> DataFrame:
    """Per content hash, the earliest delivery (received time, then name)."""
    first = registry.groupBy("sha256").agg(F.min(F.struct("received_at", "file_name")).alias("f"))
    return first.select(F.col("f.file_name").alias("file_name"))


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    files = X.text_files(batch).where(F.col("source_system").isin("legacy", "new"))
    files = files.withColumn("sha256", F.sha2(F.col("content"), 256))
    # Within the batch, one file per content: the earliest delivery.
    firsts = files.groupBy("sha256").agg(F.min(F.struct("received_at", "file_name")).alias("f"))
    candidates = files.join(firsts, "sha256").where(F.col("file_name") == F.col("f.file_name")).drop("f")
    registry = _read(spark, f"{out_dir}/registry", REGISTRY_SCHEMA)
    if registry is not None:
        known = registry.where(F.col("batch_id") != batch_id).groupBy("sha256").agg(
            F.min(F.struct("received_at", "file_name")).alias("known_at")
        )
        candidates = candidates.join(known, "sha256", "left").where(
            F.col("known_at").isNull() | (F.struct("received_at", "file_name") < F.col("known_at"))
        ).drop("known_at")
    candidates = candidates.persist()
    try:
        lines = positional_lines(candidates).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (
            lines.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{out_dir}/lines")
        )
        entries = candidates.select(
            "file_name", "sha256", "received_at", F.lit(batch_id).cast("bigint").alias("batch_id")
        )
        (
            entries.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{out_dir}/registry")
        )
    finally:
        candidates.unpersist()


def ingested_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines table: every kept line of every first-delivered file."""
    registry = _read(spark, f"{out_dir}/registry", REGISTRY_SCHEMA)
    schema = ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in LINE_COLUMNS) + ", batch_id bigint"
    lines = _read(spark, f"{out_dir}/lines", schema)
    if registry is None or lines is None:
        return spark.createDataFrame([], ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in LINE_COLUMNS))
    winners = earliest_per_hash(registry)
    return lines.join(winners, "file_name", "left_semi").select(*LINE_COLUMNS)


def incremental_export_ingest(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest every landed export file (restartable stream) and return the lines table."""
    out_dir = out_dir or fresh_output_dir(spark, "incremental_export_ingest")
    source = files_dir or tables_dir
    schema = read_table(spark, tables_dir, EXPORT_FILES).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(f"{source.rstrip('/')}/{EXPORT_FILES}*.parquet")
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: ingest_batch(spark, batch, batch_id, out_dir))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return ingested_lines(spark, out_dir)
