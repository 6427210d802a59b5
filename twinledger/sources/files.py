"""Delivered files read straight from storage.

``export_files_from_folder`` gives the same one-row-per-file table as the
``export_files`` table (name, system, received time, bytes), so every reader
in :mod:`twinledger.sources.exports` and :mod:`twinledger.sources.ingest`
works on a landing folder too.  A file is one row there, which suits files up
to a few hundred MB.

``numbered_lines`` is for very large UTF-8 files: the text source splits each
file into blocks read by many tasks, and a line's physical number is rebuilt
exactly from per-block line counts -- one small row per block, summed into
offsets -- without any task holding a whole file.

``scan_csv`` reads files whose fields may be quoted, such as comma-separated
ones with commas in their amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PARTITION_SHIFT = 33


def export_files_from_folder(
    spark: SparkSession, folder: str, source_system: str, pattern: str = "*"
) -> DataFrame:
    """``file_name, source_system, received_at, content`` for the files under ``folder`` matching ``pattern``.

    Spark's file scans skip zero-length files, so an empty delivery does not
    appear here; list the folder separately if empty files must be reported.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select(
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.lit(source_system).alias("source_system"),
        F.col("modificationTime").alias("received_at"),
        F.col("content"),
    )


def numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``file_name, line_no, line`` of UTF-8 text files, read splittably, with 1-based physical line numbers.

    Lines split at LF, CRLF or CR; undecodable bytes are dropped.  Each row
    gets a position inside its read split; each (file, split) reports its line
    count and first position; the offsets of a file's splits are running sums
    over that file's splits, ordered by their byte offset.
    """
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("mid"),
        F.regexp_replace(F.make_valid_utf8(F.col("value")), "\\ufffd", "").alias("line"),
    )
    blocks = raw.groupBy("file_path", "block").agg(F.count(F.lit(1)).alias("n"), F.min("mid").alias("first_mid"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file_path", "block", "first_mid", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")
    )
    joined = raw.join(offsets, ["file_path", "block"])
    line_no = F.col("offset") + (F.col("mid") - F.col("first_mid")) + 1
    return joined.select("file_name", line_no.cast("bigint").alias("line_no"), "line")


def scan_csv(spark: SparkSession, paths: str | list[str], delimiter: str = ",") -> DataFrame:
    """Headed UTF-8 files with quoted fields as all-text rows; empty fields are ''.

    ``delimiter`` is one character, but no double quote or line break.  A field
    in double quotes may hold delimiters, line breaks and doubled quotes.  All
    files have the same header line.  Rows with more fields than it are
    skipped, missing fields at the end of a row are ''.  A missing file is an
    error that names it.

    Where a quoted line break ends can only be told from the start of a file,
    so each file is streamed through one task.
    """
    if len(delimiter) != 1 or delimiter in '"\r\n':
        raise ValueError("the delimiter must be a single character, and no double quote or line break")
    reader = spark.read.options(
        sep={"\\": "\\\\"}.get(delimiter, delimiter), header=True, multiLine=True, quote='"', escape='"', lineSep="\n", encoding="UTF-8", maxCharsPerColumn=-1,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="PERMISSIVE", columnNameOfCorruptRecord="_uneven",
    )
    names = reader.csv(paths).columns
    quoted = [f"`{name.replace('`', '``')}`" for name in names]
    rows = reader.schema(", ".join(f"{name} string" for name in [*quoted, "_uneven"])).csv(paths)
    # Rows with another number of fields come with their text; without its quoted parts each delimiter parts two fields.
    bare = F.regexp_replace("_uneven", '"[^"]*"', "")
    fields = F.length(bare) - F.length(F.replace(bare, F.lit(delimiter), F.lit(""))) + 1
    # Spark doesn't read that text alone, as for a count, so the condition names a field as well.
    named = F.length(F.coalesce(quoted[0], F.lit(""))) >= 0
    return rows.where((F.col("_uneven").isNull() | (fields <= len(names))) & named).select(*[F.coalesce(F.col(q), F.lit("")).alias(n) for q, n in zip(quoted, names)])
