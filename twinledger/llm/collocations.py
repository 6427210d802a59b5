"""Collocations: phrases of two and three words that stand together more often than their words would by chance.

1. Texts are taken in blocks.  A block's phrases are numbered, sorted and
   counted before anything is shuffled, so a phrase that is in every text
   arrives once per block.  They travel packed, many to a row.
2. The blocks' counts are added up; only phrases that occur often enough stay.
3. Those counts form two sorted streams: one by how phrases begin, one by how
   they end.  Merge joins run along them and give each phrase the counts of its
   first words, of its last words, and of its longer neighbours.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinledger.llm.packing import Pieces, squeeze, unsqueeze
from twinledger.llm.shingles import rolling, slices
from twinledger.llm.storage import stored

MIN_COUNT = 10
MAX_WORDS = 3
# A phrase is left to a longer one that has at least this share of its occurrences.
CONTAINED_PERCENT = 50
TOP = 2000
# First rounds of ranking, each over a share of the phrases.
SHARES = 64
NO_LANGUAGE = "und"

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_ENDS_TO_LINES = bytes.maketrans(PIECE_ENDS, b"\n" * len(PIECE_ENDS))
# No UTF-8 text holds this byte.
BREAK = b"\xff"
# Words counted together.
BLOCK_WORDS = 2_000_000
# A bucket has the phrases of about this much text.
BUCKET_BYTES = 128_000_000

PACKED = "bucket int, langs array<string>, phrases array<binary>, counts array<binary>"


def words(text: str | None) -> Iterator[list[bytes]]:
    """The text's words, A-Z lower-cased, in lists of bounded size; ``BREAK`` stands where a piece ends."""
    data = (text or "").encode().lower().translate(_ENDS_TO_LINES)
    for part in slices(data, b"\n"):
        yield part.replace(b"\n", b" \xff ").split()


def distinct(numbers: np.ndarray, sizes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every length up to ``sizes``: the distinct phrases (a row of word numbers each), sorted, and their counts.

    Word number 0 ends a piece; no phrase reaches across it.
    """
    at = np.flatnonzero(numbers)
    width = int(numbers.max(initial=0)) + 1
    rank, phrases = np.zeros(len(numbers), np.int64), np.zeros((1, 0), np.int64)
    for size in range(sizes):
        at = at[at + size < len(numbers)]
        at = at[numbers[at + size] != 0]
        # A phrase is its first words' place among the shorter phrases, and its last word.
        keys, inverse, counts = np.unique(rank[at] * width + numbers[at + size], return_inverse=True, return_counts=True)
        phrases = np.column_stack([phrases[keys // width], keys % width])
        rank[at] = inverse
        yield phrases, counts


def _packed(lang: str, numbers: np.ndarray, written: Pieces, hashes: np.ndarray, buckets: int, sizes: int) -> Iterator[tuple]:
    """One language's phrases, by length and bucket: ``bucket, lang, phrases, counts``."""
    yield 0, lang, zstandard.compress(b"\n"), squeeze(np.array([np.count_nonzero(numbers)]))
    for phrases, counts in distinct(numbers, sizes):
        place = np.zeros(len(phrases), np.uint64)
        for column in phrases.T:
            place = (place ^ hashes[column]) * np.uint64(0x9E3779B97F4A7C15)
            place ^= place >> np.uint64(29)
        place = (place % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(place, kind="stable")
        phrases, counts, place = phrases[order], counts[order], place[order]
        phrases[:, -1] += len(hashes) - 1
        edges = np.flatnonzero(np.diff(place, prepend=-1, append=-1))
        for start, end in zip(edges, edges[1:]):
            yield int(place[start]), lang, zstandard.compress(written.strung(phrases[start:end].ravel())), squeeze(counts[start:end])


def _pack(buckets: int, sizes: int):
    def rows_of(numbered: dict[bytes, int], found: dict[str, list[np.ndarray]]) -> Iterator[pd.DataFrame]:
        # Words are numbered anew in the order of their bytes, so that sorted numbers are sorted words.
        known = sorted(numbered.keys() - {BREAK})
        order = np.zeros(len(numbered), np.int64)
        order[[numbered[word] for word in known]] = np.arange(1, len(known) + 1)
        hashes = np.array([0, *map(zlib.crc32, known)], np.uint64)
        # Every word twice: with a space after it, and with a line break for the last word of a phrase.
        text = b" ".join([b"", *known, b""]) + b"\n".join([*known, b""])
        length = np.array([0, *map(len, known), *map(len, known)]) + 1
        written = Pieces(np.frombuffer(text, np.uint8), length)
        rows: dict[int, tuple] = defaultdict(lambda: ([], [], []))
        for lang, parts in found.items():
            for bucket, *packed in _packed(lang, order[np.concatenate(parts)], written, hashes, buckets, sizes):
                for values, value in zip(rows[bucket], packed):
                    values.append(value)
        yield pd.DataFrame([(bucket, *values) for bucket, values in rows.items()], columns=["bucket", "langs", "phrases", "counts"])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbered: dict[bytes, int] = defaultdict(count(1).__next__, {BREAK: 0})
        found: dict[str, list[np.ndarray]] = defaultdict(list)
        waiting = 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                for part in words(text):
                    found[lang] += [np.fromiter(map(numbered.__getitem__, part), np.int64, len(part)), np.zeros(1, np.int64)]
                    waiting += len(part)
                    if waiting >= BLOCK_WORDS:
                        yield from rows_of(numbered, found)
                        numbered = defaultdict(count(1).__next__, {BREAK: 0})
                        found.clear()
                        waiting = 0
        if found:
            yield from rows_of(numbered, found)

    return pack


def _add_up(min_count: int):
    """Adds up the counts of a bucket's phrases.

    Most phrases are rare.  Hashes tell which ones may be frequent, and only
    those are unpacked and counted by their words.
    """

    def hashed(lang: str, data: bytes) -> np.ndarray:
        sums, down = rolling(data)
        ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10)
        starts = np.append(0, ends[:-1] + 1)
        return (sums[ends] - sums[starts]) * down[starts] + np.uint64(zlib.crc32(lang.encode()))

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        langs, phrases, counts = (list(chain.from_iterable(group[name])) for name in ("langs", "phrases", "counts"))
        counts = [unsqueeze(data).astype(np.int64) for data in counts]
        keys = np.concatenate([hashed(lang, zstandard.decompress(data)) for lang, data in zip(langs, phrases)])
        order = np.argsort(keys)
        first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
        sums = np.add.reduceat(np.concatenate(counts)[order], first)
        open_rows = np.zeros(len(keys), bool)
        open_rows[order] = np.repeat(sums >= min_count, np.diff(np.append(first, len(keys))))
        total: Counter = Counter()
        for lang, data, n, own in zip(langs, phrases, counts, np.split(open_rows, np.cumsum(list(map(len, counts)))[:-1])):
            if own.any():
                lines = zstandard.decompress(data).split(b"\n")
                for i in np.flatnonzero(own):
                    total[lang, lines[i]] += int(n[i])
        rows = [(lang, phrase.decode(), n) for (lang, phrase), n in total.items() if n >= min_count]
        return pd.DataFrame(rows, columns=["lang", "phrase", "n"])

    return add_up


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """``lang, phrase, n`` for every phrase of one to ``max_words`` words with ``min_count`` occurrences.

    The empty phrase has the number of all words of a language.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").where("text is not null")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_BYTES)
    packed = texts.mapInPandas(_pack(buckets, max_words), PACKED)
    return packed.groupBy("bucket").applyInPandas(_add_up(min_count), "lang string, phrase string, n bigint")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of every language.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut where they
    are tied least, ``n`` all words.  ``score`` is a million times
    ``a * a / (l * r)``, rounded down; equal scores are ranked by ``a``, then by
    the phrase.  A phrase inside a longer one that has at least half of its
    occurrences is left out.

    Null texts have no words, a null language is ``und``, repeated rows count
    again, and a language without phrases gives no rows.
    """
    counts = stored(phrase_counts(docs, min_count), "phrase-counts")
    split = F.split("phrase", " ")
    size = F.size(split)
    part = lambda start, length: F.array_join(F.slice(split, start, length), " ")
    cuts = F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.struct(k.alias("k"), part(F.lit(1), k).alias("first"), part(k + 1, size - k).alias("rest")))
    candidates = counts.where(size > 1).select("lang", "phrase", F.col("n").alias("a"), F.inline(cuts))

    known = counts.hint("merge")
    by_start = candidates.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    by_end = by_start.join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    by_end = by_end.withColumn("above", 1000000 * wide("a") * wide("a")).withColumn("below", wide("l") * wide("r"))
    scored = by_end.select("lang", "phrase", "a", F.struct(F.expr("above div below").alias("score"), "k", "l", "r").alias("cut"))
    weakest = scored.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min("cut").alias("cut"))

    # A longer phrase's count is at most that of the phrases between, so one more word on either side tells all.
    inner = F.array(F.when(size > 2, part(F.lit(1), size - 1)), F.when(size > 2, part(F.lit(2), size - 1)))
    longer = counts.where(size > 2).select("lang", "n", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    own = weakest.join(longer.hint("merge"), ["lang", "phrase"], "left")
    own = own.where(F.col("longer").isNull() | (100 * F.col("longer") < CONTAINED_PERCENT * F.col("a")))

    # In two rounds, so that a language's last round gets rows from a bounded number of shares.
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))).orderBy(*order)
    best = own.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
