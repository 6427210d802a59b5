"""The corpus operators applied to a folder of tables: ``job(spark, tables_dir) -> DataFrame``.

Tables: ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url,
html), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality), each
stored as ``<name>.parquet``.  Every job works on whole tables and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.llm import (
    benchmark_leaks,
    byte_bpe,
    collocations,
    fingerprints,
    lexical_search,
    main_text,
    near_duplicates,
    quality_classifier,
    quality_rules,
    repeated_passages,
    secret_scan,
    url_filter,
)
from twinledger.sources.tables import read_table


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length in code points."""
    texts = main_text.extract_main_text(read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = quality_rules.with_quality_verdict(read_table(spark, tables_dir, "documents"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]
    return judged.select(*columns)


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmark_leaks.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, with a digest of those that fixed patterns find."""
    found = secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.encode("base_spans", "UTF-8"), 256).alias("base_sha256"), "spans", "n_novel"
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_filter.with_url_verdict(read_table(spark, tables_dir, "pages"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score for every document."""
    return quality_classifier.with_quality_score(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates, at least 85 % alike, that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), min_percent=85)


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document earlier ones have already, and a digest of the rest."""
    left = repeated_passages.without_repeated_passages(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks()
    decoded = byte_bpe.decode(byte_bpe.encode(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash, and the group of documents that nearly share it."""
    return fingerprints.fingerprint_groups(read_table(spark, tables_dir, "documents"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match the words of each benchmark item best."""
    return lexical_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
