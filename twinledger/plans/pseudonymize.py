"""Pseudonymization jobs: hash tokens, sequential tokens, audits and shareable copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.operators import pseudonymize as P
from twinledger.plans.reconcile import inputs
from twinledger.sources.sinks import write_delimited as write_tsv
from twinledger.sources.tables import (
    LEGACY_LINES,
    LEGACY_SYSTEM,
    NEW_LINES,
    NEW_SYSTEM,
    fresh_output_dir,
    read_table,
)

FILE_ORDER = ["file_name", "line_no"]
LEGACY_TEXT_COLUMNS = [
    "file_name", "line_no", "pers_no", "emp_name", "co_code", "pers_area", "pay_area",
    "for_period", "pay_date", "wage_type", "wage_type_text", "number", "amount",
]


def pseudonymize_hash(spark: SparkSession, tables_dir: str, digits: int = 8) -> DataFrame:
    """Hash token of every legacy line's employee name."""
    legacy = read_table(spark, tables_dir, LEGACY_LINES)
    return legacy.select("file_name", "line_no", P.hash_names(F.col("emp_name"), digits).alias("name_token"))


def pseudonymize_sequential(spark: SparkSession, tables_dir: str, mode: str = "simple") -> DataFrame:
    """Sequential token of every legacy line's name, numbered by first appearance in file order."""
    legacy = read_table(spark, tables_dir, LEGACY_LINES)
    tokens = P.tokens_by_first_appearance(legacy, FILE_ORDER, mode)
    return P.apply_tokens(legacy, tokens).select("file_name", "line_no", "name_token")


def pseudonym_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Original name to hash token with counts; the table is written sorted, apart from shared data."""
    audit = P.pseudonym_audit(read_table(spark, tables_dir, LEGACY_LINES))
    out_dir = out_dir or fresh_output_dir(spark, "pseudonym_audit")
    # The name-to-token table identifies people: it goes to its own restricted folder.
    audit.orderBy("original").write.mode("errorifexists").parquet(f"{out_dir}/restricted/name_tokens")
    return spark.read.parquet(f"{out_dir}/restricted/name_tokens")


def _both_systems(spark: SparkSession, tables_dir: str) -> DataFrame:
    legacy = read_table(spark, tables_dir, LEGACY_LINES)
    new = read_table(spark, tables_dir, NEW_LINES)
    cols = ["file_name", "line_no", "emp_name"]
    return legacy.select(F.lit(LEGACY_SYSTEM).alias("system"), F.lit(1).alias("sys_order"), *cols).unionByName(
        new.select(F.lit(NEW_SYSTEM).alias("system"), F.lit(2).alias("sys_order"), *cols)
    )


def pseudonymize_exports(
    spark: SparkSession,
    tables_dir: str,
    mode: str = "simple",
    out_dir: str | None = None,
    saved_map_dir: str | None = None,
) -> DataFrame:
    """One shared sequential numbering over both systems (legacy first, then file order).

    Writes pseudonymized copies of both exports (other fields unchanged) and
    the name-to-token map; with ``saved_map_dir`` the saved tokens are reused
    and only new names get new numbers.
    """
    order = ["sys_order", "file_name", "line_no"]
    lines = _both_systems(spark, tables_dir)
    if saved_map_dir:
        token_map = P.extend_token_map(spark.read.parquet(saved_map_dir), lines, order, mode)
    else:
        numbers = P.first_appearance_numbers(lines, order)
        token_map = numbers.select("name", P.sequence_token(F.col("number"), mode).alias("token"), "number")
    out_dir = out_dir or fresh_output_dir(spark, "pseudonymize_exports")
    token_map.write.mode("errorifexists").parquet(f"{out_dir}/restricted/name_map")
    token_map = spark.read.parquet(f"{out_dir}/restricted/name_map")
    for table, system in ((LEGACY_LINES, "legacy"), (NEW_LINES, "new")):
        src = read_table(spark, tables_dir, table)
        copy = P.apply_tokens(src, token_map)
        copy.select(*[F.col("name_token").alias(c) if c == "emp_name" else F.col(c) for c in src.columns]).write.mode(
            "errorifexists"
        ).parquet(f"{out_dir}/{system}_lines")
    tokened = P.apply_tokens(lines, token_map)
    return tokened.select("system", "file_name", "line_no", "name_token")


def shareable_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both systems' pay lines for analysts: no names or numbers, one token per person across both systems.

    The key from number to token is written apart from the lines.
    """
    legacy, new, id_map, _ = inputs(spark, tables_dir)
    out_dir = out_dir or fresh_output_dir(spark, "shareable_lines")
    P.person_tokens(legacy, new, id_map).write.mode("errorifexists").parquet(f"{out_dir}/restricted/person_tokens")
    tokens = spark.read.parquet(f"{out_dir}/restricted/person_tokens")
    P.shareable_lines(legacy, new, tokens).write.mode("errorifexists").parquet(f"{out_dir}/lines")
    return spark.read.parquet(f"{out_dir}/lines")


def write_delimited(
    spark: SparkSession, tables_dir: str, encoding: str = "utf-8", out_dir: str | None = None
) -> DataFrame:
    """Legacy lines with hashed names as tab-separated text with a header; returns the text read back."""
    if encoding.lower() not in ("utf-8", "utf-16le"):
        raise ValueError("encoding must be 'utf-8' or 'utf-16le'")
    legacy = read_table(spark, tables_dir, LEGACY_LINES)
    shared = legacy.withColumn("emp_name", P.hash_names(F.col("emp_name")))
    out_dir = out_dir or fresh_output_dir(spark, "write_delimited")
    path = f"{out_dir}/legacy_lines_tsv"
    charset = "UTF-8" if encoding.lower() == "utf-8" else "UTF-16LE"
    write_tsv(shared.select(*LEGACY_TEXT_COLUMNS), path, encoding=charset, cluster_by=["pers_no"])
    back = (
        spark.read.option("sep", "\t")
        .option("header", "true")
        .option("encoding", charset)
        .option("lineSep", "\n")
        .option("quote", "\u0000")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .schema(", ".join(f"`{c}` string" for c in LEGACY_TEXT_COLUMNS))
        .csv(path)
    )
    return back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in LEGACY_TEXT_COLUMNS])
