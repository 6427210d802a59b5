"""Reading the Parquet tables a job works on, and the shared folder jobs write to."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

LEGACY_LINES = "legacy_lines"
NEW_LINES = "new_lines"
PERS_MAP = "pers_map"
WAGE_TYPES = "wage_types"
EXPORT_FILES = "export_files"
MAPPING_SHEET = "mapping_sheet"

# Labels of the two systems as they appear in results.
LEGACY_SYSTEM = "ECC"
NEW_SYSTEM = "ECP"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir``, stored as ``<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate or result tables without an explicit output
    folder place them here, so every executor can reach them.  A session
    without a checkpoint folder must be given explicit output paths.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "no output folder given and spark.checkpoint.dir is unset; "
            "pass an output path or configure a shared checkpoint folder"
        )
    return configured.rstrip("/")


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder below the shared folder for one run of ``job``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/twinledger/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
