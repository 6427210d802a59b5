"""Folding newly delivered export files into a stored reconciliation result.

State kept under ``state_dir``:

* ``file_sums`` -- per processed file, its sums per (side, number, wage type),
  partitioned by file, written with dynamic overwrite (idempotent);
* ``result`` -- the reconciliation, published by version;
* ``processed`` -- the registry of processed files and their hashes.

A run handles the files not yet registered whose bytes were not processed
before, writes their sums, recomputes only the keys they touch from all
stored sums, publishes the result with the other rows unchanged, and only
then registers the files.  A run stopped anywhere can be repeated: sums are
rewritten, never added twice, and the result is recomputed, not incremented.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from twinledger.functions.amounts import AMOUNT_TYPE, amount_value
from twinledger.functions.text import trim_edges
from twinledger.operators import totals as T
from twinledger.sources import exports as X
from twinledger.sources import lookups
from twinledger.sources.sinks import publish_table, read_published
from twinledger.sources.tables import EXPORT_FILES, PERS_MAP, WAGE_TYPES, fresh_output_dir, read_table
from twinledger.streaming.upsert import key_join

REGISTRY_SCHEMA = "file_name string, sha256 string, received_at timestamp"
SUMS_SCHEMA = "source_system string, pers_no string, wage_type string, amount decimal(38,2), file_name string"
RAW_LABELS = {"Pers.No.": "pers_no", "WT": "wage_type", "Amount": "amount"}
KEYS = ["ecp_id", "wage_type"]


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def file_sums(files: DataFrame) -> DataFrame:
    """Per file and trimmed (number, wage type): the sum of its lines' amount values."""
    lines = X.scan_by_labels(files, RAW_LABELS, extra=["source_system"])
    return (
        lines.select(
            "source_system",
            "file_name",
            trim_edges("pers_no").alias("pers_no"),
            trim_edges("wage_type").alias("wage_type"),
            amount_value("amount").alias("v"),
        )
        .groupBy("source_system", "file_name", "pers_no", "wage_type")
        .agg(F.sum("v").cast("decimal(38,2)").alias("amount"))
    )


def keyed_sums(sums: DataFrame, id_map: DataFrame) -> DataFrame:
    """``ecp_id, wage_type, ecc_v, ecp_v`` rows: legacy sums mapped to new numbers, new sums as they are."""
    legacy = (
        sums.where(F.col("source_system") == "legacy")
        .join(id_map.select(F.col("legacy_pers_no").alias("pers_no"), "new_pers_no"), "pers_no")
        .select(F.col("new_pers_no").alias("ecp_id"), "wage_type", F.col("amount").alias("ecc_v"), F.lit(None).cast("decimal(38,2)").alias("ecp_v"))
    )
    new = sums.where(F.col("source_system") == "new").select(
        F.col("pers_no").alias("ecp_id"), "wage_type", F.lit(None).cast("decimal(38,2)").alias("ecc_v"), F.col("amount").alias("ecp_v")
    )
    return legacy.unionByName(new)


def totals_of(keyed: DataFrame, catalog: DataFrame) -> DataFrame:
    sums = keyed.groupBy(*KEYS).agg(
        F.coalesce(F.sum("ecc_v"), F.lit(0)).cast(AMOUNT_TYPE).alias("ecc_amount"),
        F.coalesce(F.sum("ecp_v"), F.lit(0)).cast(AMOUNT_TYPE).alias("ecp_amount"),
    )
    categorized = sums.join(T.category_of(catalog), "wage_type", "left")
    return categorized.select(
        "ecp_id",
        "wage_type",
        F.coalesce("wage_category", F.lit(T.UNCATEGORIZED)).alias("wage_category"),
        "ecc_amount",
        "ecp_amount",
        (F.col("ecp_amount") - F.col("ecc_amount")).cast(AMOUNT_TYPE).alias("difference"),
        T.status_column(F.col("ecc_amount"), F.col("ecp_amount"), F.lit(True), F.lit(True)).alias("status"),
    )


def reconcile_run(spark: SparkSession, files: DataFrame, id_map: DataFrame, catalog: DataFrame, state_dir: str) -> bool:
    """Fold ``files`` into the stored result; returns whether anything changed."""
    txt = X.text_files(files).where(F.col("source_system").isin("legacy", "new"))
    txt = txt.withColumn("sha256", F.sha2(F.col("content"), 256))
    registry = _read(spark, f"{state_dir}/processed", REGISTRY_SCHEMA)
    if registry is not None:
        txt = txt.join(registry.select("file_name"), "file_name", "left_anti").join(
            registry.select("sha256"), "sha256", "left_anti"
        )
    firsts = txt.groupBy("sha256").agg(F.min(F.struct("received_at", "file_name")).alias("f"))
    fresh = txt.join(firsts, "sha256").where(F.col("file_name") == F.col("f.file_name")).drop("f").persist()
    try:
        if len(fresh.select("file_name").take(1)) == 0:
            return False
        fresh_names = fresh.select("file_name", "sha256", "received_at").persist()
        (
            file_sums(fresh)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_name")
            .parquet(f"{state_dir}/file_sums")
        )
        valid = fresh_names.select("file_name")
        if registry is not None:
            valid = valid.unionByName(registry.select("file_name"))
        all_sums = spark.read.schema(SUMS_SCHEMA).parquet(f"{state_dir}/file_sums").join(valid, "file_name", "left_semi")
        new_sums = all_sums.join(fresh_names.select("file_name"), "file_name", "left_semi")
        affected = keyed_sums(new_sums, id_map).select(*KEYS).distinct()
        recomputed = totals_of(key_join(keyed_sums(all_sums, id_map), affected, KEYS, "left_semi"), catalog)
        try:
            previous = read_published(spark, f"{state_dir}/result")
            kept = key_join(previous.select(*T.RESULT_COLUMNS), affected, KEYS, "left_anti")
            result = kept.unionByName(recomputed)
        except (AnalysisException, RuntimeError) as unreadable:
            if registry is not None:
                raise RuntimeError(f"files are registered under {state_dir}, but their result can't be read") from unreadable
            result = recomputed
        publish_table(result, f"{state_dir}/result", partition_by=["status"])
        fresh_names.write.mode("append").parquet(f"{state_dir}/processed")
        fresh_names.unpersist()
        return True
    finally:
        fresh.unpersist()


def incremental_reconcile(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, runs: int = 1
) -> DataFrame:
    """Process ``export_files`` in received order over ``runs`` runs; returns the stored result.

    With ``runs`` > 1 the files are split into that many slices by received
    time, each folded in by its own run.
    """
    state_dir = state_dir or fresh_output_dir(spark, "incremental_reconcile")
    files = read_table(spark, tables_dir, EXPORT_FILES)
    id_map = lookups.clean_id_map(read_table(spark, tables_dir, PERS_MAP)).persist()
    catalog = lookups.clean_code_catalog(read_table(spark, tables_dir, WAGE_TYPES)).persist()
    try:
        if runs <= 1:
            reconcile_run(spark, files, id_map, catalog, state_dir)
        else:
            cuts = files.select(F.percentile_approx("received_at", [i / runs for i in range(1, runs)], 10000)).first()[0]
            lower = None
            for cut in [*cuts, None]:
                part = files
                if lower is not None:
                    part = part.where(F.col("received_at") > F.lit(lower))
                if cut is not None:
                    part = part.where(F.col("received_at") <= F.lit(cut))
                reconcile_run(spark, part, id_map, catalog, state_dir)
                lower = cut
    finally:
        id_map.unpersist()
        catalog.unpersist()
    return stored_result(spark, state_dir)


def stored_result(spark: SparkSession, state_dir: str) -> DataFrame:
    try:
        return read_published(spark, f"{state_dir}/result").select(*T.RESULT_COLUMNS)
    except (AnalysisException, RuntimeError):
        return spark.createDataFrame(
            [],
            "ecp_id string, wage_type string, wage_category string, ecc_amount decimal(18,2), "
            "ecp_amount decimal(18,2), difference decimal(18,2), status string",
        )
