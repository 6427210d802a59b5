"""Benchmark items that occur in documents, word for word or with a few edits.

An item may differ from the text by one edit per ``CHARS_PER_EDIT``
characters.  If it is cut into one piece more than that, at least one piece is
untouched wherever the item occurs (the pigeonhole principle).  So all pieces
are searched for exactly in one pass over a document, and only the places they
point to are compared with the item, by Myers' bit-parallel edit distance.
Items too short for an edit must stand there exactly, as whole words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

CHARS_PER_EDIT = 24
# A place between two of these is inside a word; scripts written without spaces have no such places.
IN_WORD = re.compile(r"[^\W_\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\U00020000-\U0003ffff]{2}")
# Items are searched for in blocks of about this many characters, each sent to all executors.
BLOCK_CHARS = 8_000_000


def normal(text: str | None) -> str:
    """Lower case, with single spaces."""
    return " ".join((text or "").lower().split())


def pieces(item: str) -> list[tuple[int, str]]:
    """The item cut into one piece more than it may have edits, with their offsets."""
    n = len(item) // CHARS_PER_EDIT + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str, limit: int) -> tuple[int, int] | None:
    """``(edits, end)`` of the closest occurrence of ``item`` within ``text``, if it needs at most ``limit`` edits.

    Myers' algorithm: a column of the edit table is held as the bits of two
    numbers, which say where it steps up and down.
    """
    m = len(item)
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    ones, top = (1 << m) - 1, 1 << (m - 1)
    up, down, edits, best = ones, 0, m, None
    for end, c in enumerate(text, 1):
        equal = where.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up, right_down = down | (ones & ~(diagonal | up)), up & diagonal
        edits += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = right_up << 1 & ones, right_down << 1 & ones
        up, down = right_down | (ones & ~(diagonal | right_up)), right_up & diagonal
        if edits <= limit and (best is None or edits < best[0]):
            best = edits, end
    return best


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether neither end of the span is inside a word."""
    return not any(at and IN_WORD.match(text, at - 1) for at in (start, end))


class Finder:
    """Searches texts for one block of items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        self.pieces = ahocorasick.Automaton()
        starts: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item) in enumerate(items):
            for offset, piece in pieces(item):
                starts.setdefault(piece, []).append((number, offset))
        for piece, places in starts.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int, int]]:
        """Per item number found ``(edits, start, end)`` of its closest occurrence; ``start`` is exact to the edits."""
        found: dict[int, tuple[int, int, int]] = {}
        tried = set()
        for last, (length, places) in self.pieces.iter(text):
            for number, offset in places:
                item = self.items[number][1]
                start, limit = last + 1 - length - offset, len(item) // CHARS_PER_EDIT
                if (number, start) in tried or found.get(number, (1,))[0] == 0:
                    continue
                tried.add((number, start))
                if not limit and not whole_words(text, start, start + len(item)):
                    continue
                if start >= 0 and text.startswith(item, start):
                    found[number] = (0, start, start + len(item))
                    continue
                first = max(0, start - limit)
                match = best_match(item, text[first : max(0, start + len(item) + limit)], limit)
                if match and match[0] < found.get(number, (limit + 1,))[0]:
                    found[number] = (match[0], max(0, start), first + match[1])
        return found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items, normalised, in blocks of about ``BLOCK_CHARS`` characters: a benchmark of any size is searched for."""
    items = benchmark.where("text is not null").select("item_id", "text")
    blocks = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS) + 1
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        yield sorted({(r["item_id"], item) for r in rows if (item := normal(r["text"]))})


def _search(docs: DataFrame, block: list[tuple[int, str]]) -> DataFrame:
    items = docs.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = Finder(items.value)
        for batch in batches:
            rows = [
                (doc_id, items.value[number][0], *match)
                for doc_id, text in zip(batch["doc_id"], batch["text"])
                for number, match in finder.find(normal(text)).items()
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits", "start", "end"])

    # Ids travel as text: pandas would round whole numbers beside a null.
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    found = texts.mapInPandas(search, "doc_id string, item_id bigint, edits bigint, start bigint, end bigint")
    return found.withColumn("doc_id", F.col("doc_id").cast("bigint"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits, start, end`` for every item found in a document; clean documents have no row.

    Case and the amount of white space don't matter; positions refer to the
    text normalised that way.  Null and empty texts contain nothing.  Equal
    items are reported under each of their ids, the closest occurrence of each
    once per document.
    """
    return reduce(DataFrame.unionByName, [_search(docs, block) for block in _blocks(benchmark)])


def _is_clean(items: Broadcast):
    @F.pandas_udf(BooleanType())
    def is_clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = Finder(items.value)
        for texts in batches:
            yield pd.Series([not finder.find(normal(text)) for text in texts], dtype=bool)

    return is_clean


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; decided in the document's own row."""
    for block in _blocks(benchmark):
        items = docs.sparkSession.sparkContext.broadcast(block)

        docs = docs.where(_is_clean(items)("text"))
    return docs
