"""Ranked search of all documents for many queries at once.

Queries share words, and what they share is added up only once.  Pairs of terms
that stand together in several queries become nodes of a graph; so do pairs of
such nodes.  For a block of documents, every node's scores are the sum of two
others', and a query's scores the sum of the few nodes that are left of it.

Scores are whole numbers, so the order of adding doesn't matter.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinledger.llm.shingles import slices

TOP = 50
# Queries that are answered in one pass have about this much text; more queries take more passes.
QUERY_BYTES = 4_000_000
# Cells of a block's score table: documents times nodes.
CELLS = 4_000_000
# First rounds of ranking, each over a share of the tasks.
SHARES = 64

# A-Z in lower case; every ASCII character that isn't a letter or digit ends a term.
TERMS = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The text's terms, in lists of bounded size."""
    for part in slices((text or "").encode().translate(TERMS), b" "):
        yield part.split()


@dataclass(frozen=True)
class SharedSums:
    """Which sums answer a set of queries: nodes below ``n_terms`` are terms, node ``n_terms + i`` adds up ``pairs[i]``."""

    term_ids: dict[bytes, int]
    pairs: list[tuple[int, int]]
    queries: list[list[int]]

    @property
    def n_terms(self) -> int:
        return len(self.term_ids)


def share_sums(queries: list[set[bytes]]) -> SharedSums:
    """Joins the pair of nodes that most queries have in common, until no two queries share a pair."""
    ids = {term: i for i, term in enumerate(sorted(set().union(*queries)))}
    left = [{ids[term] for term in query} for query in queries]
    holders: dict[tuple[int, int], set[int]] = defaultdict(set)
    for q, nodes in enumerate(left):
        for pair in combinations(sorted(nodes), 2):
            holders[pair].add(q)
    waiting = [(-len(found), pair) for pair, found in holders.items() if len(found) > 1]
    heapq.heapify(waiting)
    pairs: list[tuple[int, int]] = []
    while waiting:
        count, pair = heapq.heappop(waiting)
        found = holders[pair]
        if len(found) != -count:
            if len(found) > 1:
                heapq.heappush(waiting, (-len(found), pair))
            continue
        node = len(ids) + len(pairs)
        pairs.append(pair)
        for q in sorted(found):
            left[q] -= set(pair)
            for other in left[q]:
                for end in pair:
                    holders[min(other, end), max(other, end)].discard(q)
                holders[other, node].add(q)
            left[q].add(node)
        del holders[pair]
        new = {(other, node) for q in found for other in left[q] if other != node}
        for both in new:
            if len(holders[both]) > 1:
                heapq.heappush(waiting, (-len(holders[both]), both))
    return SharedSums(ids, pairs, [sorted(nodes) for nodes in left])


def _count(ids: dict[bytes, int]):
    """Per task: how many documents hold a term (its number), have any (-1), and how many terms they have (-2)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding, having, total = np.zeros(len(ids) + 1, np.int64), 0, 0
        for batch in batches:
            for text in batch["text"]:
                found, n = set(), 0
                for part in terms(text):
                    n += len(part)
                    found.update(map(ids.get, part, repeat(len(ids))))
                holding[list(found)] += 1
                having += n > 0
                total += n
        some = np.flatnonzero(holding[:-1])
        yield pd.DataFrame({"term": np.append(some, [-1, -2]), "n": np.append(holding[some], [having, total])})

    return count


def scores(blocks: np.ndarray, shared: SharedSums) -> Iterator[np.ndarray]:
    """The scores of every query, given a table with a row for each term and a column for each document."""
    nodes = np.concatenate([blocks, np.zeros((len(shared.pairs), blocks.shape[1]), np.int64)])
    for node, (a, b) in enumerate(shared.pairs, len(blocks)):
        np.add(nodes[a], nodes[b], out=nodes[node])
    for query in shared.queries:
        yield nodes[query].sum(axis=0)


def _search(shared: SharedSums, weights: np.ndarray, n_docs: int, n_all: int, top: int):
    """Every task's best documents for each query."""
    rows = max(1, CELLS // (shared.n_terms + len(shared.pairs) + 1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        # Entries sort from best to worst: high scores first, then null ids, then small ids.
        best: list[list[tuple]] = [[] for _ in shared.queries]
        for batch in batches:
            for at in range(0, len(batch), rows):
                some = batch.slice(at, rows)
                doc_ids = some["doc_id"].to_pylist()
                table = np.zeros((shared.n_terms, len(doc_ids)), np.int64)
                for column, text in enumerate(some["text"]):
                    found: Counter = Counter()
                    n = 0
                    for part in terms(text.as_py()):
                        n += len(part)
                        found.update(map(shared.term_ids.get, part))
                    found.pop(None, None)
                    if found:
                        own, tf = np.array(list(found), np.int64), np.array(list(found.values()), np.int64)
                        m = 50 + 50 * n * n_docs // n_all
                        table[own, column] = weights[own] * (1_000_000_000 * tf // (1000 * tf + 20 * m))
                for query, score in enumerate(scores(table, shared)):
                    known = best[query]
                    least = max(1, -known[-1][0] if len(known) == top else 1)
                    if len(score) > top:
                        least = max(least, int(np.partition(score, -top)[-top]))
                    better = np.flatnonzero(score >= least).tolist()
                    if better:
                        new = [(-int(score[i]), doc_ids[i] is not None, doc_ids[i]) for i in better]
                        best[query] = heapq.nsmallest(top, known + new, key=lambda e: e[:2] + (e[2] or 0,))
        found_rows = [(query, task, doc_id, -score) for query, entries in enumerate(best) for score, _, doc_id in entries]
        columns = list(zip(*found_rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64())],
            names=["query", "task", "doc_id", "score"],
        )

    return search


def _answers(docs: DataFrame, queries: list[tuple], id_type: str, top: int) -> DataFrame:
    """The ranked documents for ``queries``: pairs of an id and its set of terms."""
    spark = docs.sparkSession
    shared = share_sums([found for _, found in queries])
    counted = docs.select("text").mapInPandas(_count(shared.term_ids), "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    counts = {row["term"]: row["n"] for row in counted.collect()}
    n_docs, n_all = counts.get(-1, 0), max(counts.get(-2, 0), 1)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts.get(i, 0) + 1))) for i in range(shared.n_terms)], np.int64)
    found = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _search(shared, weights, n_docs, n_all, top), "query int, task int, doc_id bigint, score bigint"
    )
    order = [F.desc("score"), F.asc("doc_id")]
    # In two rounds, so that a query's last round gets rows from a bounded number of shares.
    first = Window.partitionBy("query", F.pmod("task", F.lit(SHARES))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= top)
    ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(queries)], f"query int, item_id {id_type}")
    return found.join(ids, "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents with a positive score for every item.

    Terms are runs of letters and digits, A-Z lower-cased; other scripts' characters
    count as letters.  A rare term that is frequent in a short document scores
    high.  Equal scores are ranked by ``doc_id``, a null one first.

    Rows of ``items`` with the same id are one item with all their terms; items
    and documents with a null or empty text have none.  Repeated documents are
    ranked one after the other.
    """
    id_type = items.schema["item_id"].dataType.simpleString()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // QUERY_BYTES + 1
    found = None
    for one in range(passes):
        own: dict = defaultdict(set)
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == one).select("item_id", "text").collect():
            for part in terms(row["text"]):
                own[row["item_id"]].update(part)
        answers = _answers(docs, [(item_id, found_terms) for item_id, found_terms in own.items() if found_terms], id_type, top)
        found = answers if found is None else found.unionByName(answers)
    return found
