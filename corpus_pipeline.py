"""From raw documents to token ids: the stages of a training corpus, each on what its predecessor kept.

``run(spark, tables_dir)`` applies ``STAGES`` in order.  Every stage takes
``(spark, docs, tables_dir)`` and returns documents; its result is written to
the shared folder and read back, so a later failure doesn't repeat it.  The
first stage gives every document a ``row`` of its own, by which the next ones
choose: ids may be null or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.llm import benchmark_leaks, byte_bpe, near_duplicates, quality_rules, secret_scan
from twinledger.llm.storage import stored
from twinledger.sources.tables import read_table


def _by_row(docs: DataFrame) -> DataFrame:
    """The documents with their row as id."""
    return docs.withColumn("doc_id", F.col("row")).drop("row")


def _chosen(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents whose row is among ``rows``."""
    return docs.join(rows, "row", "left_semi").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that the quality rules reject."""
    docs = stored(docs.withColumn("row", F.monotonically_increasing_id()), "documents")
    judged = quality_rules.with_quality_verdict(_by_row(docs))
    return _chosen(docs, judged.where("kept").select(F.col("doc_id").alias("row")))


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    groups = near_duplicates.near_duplicates(_by_row(docs)).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = docs.select("row", "doc_id").join(groups, "row").groupBy("component_id").agg(F.min_by("row", order).alias("row"))
    return _chosen(docs, first.select("row"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that contain a benchmark item."""
    return benchmark_leaks.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, their secrets replaced and ``n_chars`` counted anew."""
    redacted = secret_scan.redact_secrets(docs)
    return redacted.selectExpr(*[f"cast(char_length(text) as bigint) as {c}" if c == "n_chars" else c for c in docs.columns])


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, n_tokens, token_ids``: every document as packed token ids."""
    return byte_bpe.encode(docs.drop("row"), byte_bpe.read_ranks())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_first_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of the documents that all stages keep."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
