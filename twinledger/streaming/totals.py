"""Reconciliation totals kept current while export lines arrive as a stream.

Both line tables are read as file streams; legacy lines are mapped through
the static id map (a stream-static join), both sides are folded into one
stateful aggregation per (new number, wage type), and every micro-batch
upserts the keys it changed into a bucketed result table.  The aggregation
emits full totals (update mode), so a retried batch rewrites the same values:
restarting from the checkpoint never double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.functions.amounts import AMOUNT_TYPE, amount_value
from twinledger.functions.text import trim_edges
from twinledger.operators import totals as T
from twinledger.sources import lookups
from twinledger.sources.tables import LEGACY_LINES, NEW_LINES, PERS_MAP, WAGE_TYPES, fresh_output_dir, read_table
from twinledger.streaming.upsert import read_bucketed, upsert

RESULT_SCHEMA = (
    "ecp_id string, wage_type string, wage_category string, ecc_amount decimal(18,2), "
    "ecp_amount decimal(18,2), difference decimal(18,2), status string"
)
KEYS = ["ecp_id", "wage_type"]


def line_stream(spark: SparkSession, folder: str, table: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream of one table landing as ``<table>*.parquet`` files under ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def streaming_sums(legacy: DataFrame, new: DataFrame, id_map: DataFrame) -> DataFrame:
    """Stateful per-key sums of both sides (streaming DataFrame)."""
    keys = id_map.select("legacy_pers_no", "new_pers_no")
    legacy_part = (
        legacy.select(
            trim_edges("pers_no").alias("legacy_pers_no"),
            trim_edges("wage_type").alias("wage_type"),
            amount_value("amount").alias("ecc_v"),
        )
        .join(keys, "legacy_pers_no")
        .select(F.col("new_pers_no").alias("ecp_id"), "wage_type", "ecc_v", F.lit(None).cast(AMOUNT_TYPE).alias("ecp_v"))
    )
    new_part = new.select(
        trim_edges("pers_no").alias("ecp_id"),
        trim_edges("wage_type").alias("wage_type"),
        F.lit(None).cast(AMOUNT_TYPE).alias("ecc_v"),
        amount_value("amount").alias("ecp_v"),
    )
    return legacy_part.unionByName(new_part).groupBy(*KEYS).agg(
        F.sum("ecc_v").alias("ecc_sum"), F.sum("ecp_v").alias("ecp_sum")
    )


def finish(changed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Totals of changed keys with difference, category and status."""
    ecc = F.coalesce(F.col("ecc_sum"), F.lit(0)).cast(AMOUNT_TYPE)
    ecp = F.coalesce(F.col("ecp_sum"), F.lit(0)).cast(AMOUNT_TYPE)
    base = changed.select(*KEYS, ecc.alias("ecc_amount"), ecp.alias("ecp_amount"))
    categorized = base.join(T.category_of(catalog), "wage_type", "left")
    return categorized.select(
        "ecp_id",
        "wage_type",
        F.coalesce("wage_category", F.lit(T.UNCATEGORIZED)).alias("wage_category"),
        "ecc_amount",
        "ecp_amount",
        (F.col("ecp_amount") - F.col("ecc_amount")).cast(AMOUNT_TYPE).alias("difference"),
        T.status_column(F.col("ecc_amount"), F.col("ecp_amount"), F.lit(True), F.lit(True)).alias("status"),
    )


def streaming_totals(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    lines_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Run the stream over everything available (restartable) and return the result table.

    ``lines_dir`` is where the ``legacy_lines*.parquet`` and ``new_lines*.parquet``
    files land (default: ``tables_dir``); the id map and catalogue are static.
    ``buckets`` sets how finely the result is split for upserts: a micro-batch
    rewrites only the buckets its changed keys fall in.
    """
    out_dir = out_dir or fresh_output_dir(spark, "streaming_totals")
    source = lines_dir or tables_dir
    id_map = lookups.clean_id_map(read_table(spark, tables_dir, PERS_MAP))
    catalog = lookups.clean_code_catalog(read_table(spark, tables_dir, WAGE_TYPES)).persist()
    sums = streaming_sums(
        line_stream(spark, source, LEGACY_LINES, read_table(spark, tables_dir, LEGACY_LINES).schema, max_files_per_trigger),
        line_stream(spark, source, NEW_LINES, read_table(spark, tables_dir, NEW_LINES).schema, max_files_per_trigger),
        id_map,
    )
    result_path = f"{out_dir}/result"

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        upsert(spark, result_path, finish(batch, catalog), KEYS, RESULT_SCHEMA, buckets)

    query = (
        sums.writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    catalog.unpersist()
    stored = read_bucketed(spark, result_path, RESULT_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return stored.select(*[c.split()[0] for c in RESULT_SCHEMA.split(", ")])
