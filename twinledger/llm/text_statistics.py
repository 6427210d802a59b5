"""Per-document text statistics as native column expressions.

A word is a run of characters other than ASCII white space.  A null text
counts as an empty one: no words, every count 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 3

COUNTS = ["n_words", "word_chars", "n_symbols", "n_upper", "n_digits", "n_marks", "n_lines", "n_dup_lines", "n_repeat_words"]


def _count(pattern: str) -> Column:
    return F.regexp_count(F.col("_marked"), F.lit(pattern)).cast("long")


def _covered(positions: str) -> Column:
    """Words covered by WINDOW-word windows that start at the sorted ``positions``."""
    steps = F.transform(
        F.col(positions),
        lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col(positions), j + 1) - p, F.lit(WINDOW).cast("long"))),
    )
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)


def with_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus the columns of ``COUNTS`` (all long).

    ``word_chars``: code points in words; ``n_symbols``: characters of
    ``SYMBOLS``; ``n_upper``, ``n_digits``: A-Z and 0-9; ``n_marks``: ``!`` and
    ``?``; ``n_lines``: lines with a word; ``n_dup_lines``: those equal to an
    earlier line; ``n_repeat_words``: words inside three-word windows that
    occur at least twice in the text, the first occurrence included.

    Everything happens inside the document's own row, so nothing is shuffled:
    windows are hashed, sorted with their positions, and equal neighbours are
    the repeated ones.
    """
    keep = [c for c in docs.columns if c not in {text, *COUNTS}]
    body = F.coalesce(F.col(text), F.lit(""))
    # Little is left of "_marked" without lower-case letters and spaces, so the counts below are cheap.
    split = docs.select(
        *keep,
        F.filter(F.split(body, WHITE_SPACE + "+"), lambda w: w != "").alias("_words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        F.regexp_replace(body, "[a-z ]+", "").alias("_marked"),
    ).withColumn("_n", F.size("_words"))
    # A window's hash gives up as many low bits as its position needs: sorting plain numbers is
    # several times faster than sorting pairs, and at least 64 - log2(words) hash bits remain.
    room = F.coalesce(F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin("_n"))), F.lit(1).cast("long"))
    hashed = split.select(
        *keep,
        F.col("_n").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _count("[#*$%&|<>]").alias("n_symbols"),
        _count("[A-Z]").alias("n_upper"),
        _count("[0-9]").alias("n_digits"),
        _count("[!?]").alias("n_marks"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        room.alias("_room"),
        F.transform(
            F.when(F.col("_n") >= WINDOW, F.slice("_words", F.lit(1), F.col("_n") - (WINDOW - 1))).otherwise(
                F.array().cast("array<string>")
            ),
            lambda word, i: F.xxhash64(word, *[F.get(F.col("_words"), i + k) for k in range(1, WINDOW)]),
        ).alias("_hashes"),
    )
    packed = hashed.withColumn(
        "_sorted",
        F.sort_array(F.transform("_hashes", lambda h, i: h.bitwiseAND(-F.col("_room")).bitwiseOR(i.cast("long")))),
    )
    # Sorted neighbours with equal hashes are one window at two places; both places are marked.
    twins = F.zip_with(
        F.col("_sorted"),
        F.slice("_sorted", 2, F.greatest(F.size("_sorted"), F.lit(1))),
        lambda a, b: F.when(a.bitwiseXOR(b) < F.col("_room"), F.when(a.bitwiseXOR(b) >= 0, F.array(a, b))),
    )
    repeated = packed.select(
        *keep,
        *COUNTS[:-1],
        F.sort_array(
            F.array_distinct(
                F.transform(
                    F.flatten(F.filter(twins, lambda pair: pair.isNotNull())),
                    lambda w: w.bitwiseAND(F.col("_room") - 1),
                )
            )
        ).alias("_positions"),
    )
    return repeated.select(*keep, *COUNTS[:-1], _covered("_positions").alias("n_repeat_words"))
