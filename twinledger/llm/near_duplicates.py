"""Near duplicates: documents whose five-word shingles mostly agree, directly or through others.

1. Documents with the same words in the same order are one class; only its
   first document goes on.
2. Circulant MinHash: two permutations give all coordinates of a signature,
   the second one shifted by one more place for each.  Equal bands of
   coordinates point to possible links; each document is tied to the first
   one of its band, never to all others.
3. Documents tied together form a cluster.  Within it the full shingle sets are
   compared and the real links kept.  Clusters that are too large for one task
   are cut into blocks, and every pair of blocks is compared in a task of its own.
4. Connected documents get the smallest id among them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinledger.llm.shingles import normal_words, shingles
from twinledger.llm.storage import shared_folder, stored

MIN_PERCENT = 80
# Two documents that are 80 % alike share no band with a probability of 2 in 10 million; at 85 %, of 5 in 10 billion.
BANDS = 29
ROWS = 4
# Shingles compared in one task.
BLOCK_SHINGLES = 4_000_000


def _permuted(x: np.ndarray, a: int, b: int) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(a)
    x ^= x >> np.uint32(13)
    x *= np.uint32(b)
    x ^= x >> np.uint32(16)
    return x


def signature(hashes: np.ndarray) -> np.ndarray:
    """Coordinate k is the smallest second permutation of the first one's value minus k, over all shingles."""
    first = _permuted((hashes >> np.uint64(32)).astype(np.uint32), 0x85EBCA6B, 0xC2B2AE35)
    shifts = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]
    lowest = np.full(BANDS * ROWS, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(first), 2048):
        np.minimum(lowest, _permuted(first[None, at : at + 2048] - shifts, 0x7FEB352D, 0x846CA68B).min(axis=1), out=lowest)
    return lowest


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different for equal coordinates of different bands."""
    rows = signature(hashes).reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in rows.T:
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            words = normal_words(text)
            hashes = shingles(words)
            rows.append((len(hashes), hashlib.md5(words).digest(), band_keys(hashes)) if len(hashes) else (0, None, None))
        yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()} | dict(zip(["n_shingles", "words_md5", "bands"], map(list, zip(*rows)) if rows else [[], [], []])))


def links(sets: list[np.ndarray], min_percent: int) -> list[int]:
    """For each sorted set the first one that it is connected with, by overlaps of at least ``min_percent``.

    Two such sets share one of their rarest elements, if each looks at as many
    as it may lack and one more.  Only sets that do, and aren't connected yet,
    are compared.
    """
    sizes = np.array([len(s) for s in sets])
    _, ids, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    edges = np.concatenate([[0], np.cumsum(sizes)])
    own = [ids[a:b] for a, b in zip(edges, edges[1:])]
    root = np.arange(len(sets))
    holders: dict[int, list[int]] = {}
    marked = np.zeros(len(counts), dtype=bool)
    for i, elements in enumerate(own):
        rare = elements[np.lexsort((elements, counts[elements]))][: len(elements) - -(-min_percent * len(elements) // 100) + 1]
        rare = rare[counts[rare] > 1].tolist()
        near = np.unique([j for e in rare for j in holders.get(e, ())]).astype(int)
        near = near[(100 * np.minimum(sizes[near], sizes[i]) >= min_percent * np.maximum(sizes[near], sizes[i]))]
        marked[elements] = True
        while len(near := near[root[near] != root[i]]):
            some, near = near[:64], near[64:]
            both = np.add.reduceat(marked[np.concatenate([own[j] for j in some])], np.cumsum([0, *sizes[some[:-1]]]), dtype=np.int64)
            for j in some[100 * both >= min_percent * (sizes[some] + sizes[i] - both)]:
                if root[j] != root[i]:
                    low, high = sorted((root[i], root[j]))
                    root[root == high] = low
        marked[elements] = False
        for e in rare:
            holders.setdefault(e, []).append(i)
    return root.tolist()


def _link(min_percent: int):
    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node")
        nodes = group["node"].to_numpy()
        first = links([shingles(normal_words(text)) for text in group["text"]], min_percent)
        return pd.DataFrame({"a": nodes, "b": nodes[first]})

    return link


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*").distinct()


def connected_labels(edges: DataFrame) -> DataFrame:
    """``node, label`` for every end of the edges ``a, b`` (given both ways): the smallest node that it is connected with.

    Each round joins every node with its lowest neighbour and keeps only edges
    between what is still apart.  Lowest is by id and by a new hash in turn:
    groups tied to their smallest id vanish in the first round, and long
    chains shrink by a constant share in every second one.
    """
    labels = edges.select(F.col("a").alias("node"), F.col("a").alias("at")).distinct()
    rounds = 0
    while not edges.isEmpty():
        rounds += 1
        order = lambda c: F.col(c) if rounds % 2 else F.xxhash64(c, F.lit(rounds))
        lowest = edges.groupBy("a").agg(F.min(F.struct(order("b").alias("h"), "b")).alias("m"))
        joined = lowest.select("a", F.when(F.col("m.h") < order("a"), F.col("m.b")).otherwise(F.col("a")).alias("to")).checkpoint()
        labels = labels.join(joined, labels["at"] == joined["a"], "left").select("node", F.coalesce("to", "at").alias("at")).checkpoint()
        ends = joined.select(F.col("a").alias("b"), F.col("to").alias("other"))
        edges = edges.join(joined, "a").join(ends, "b").where("to != other").select(F.col("to").alias("a"), F.col("other").alias("b"))
        edges = edges.distinct().checkpoint()
    return labels.join(labels.groupBy("at").agg(F.min("node").alias("label")), "at").select("node", "label")


def near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Two documents are linked if they share ``min_percent`` of their shingles or
    more (80 at least, which the number of bands is made for).

    ``component_id`` is the smallest id that can be reached by links, its own
    if there is none; ``kept`` marks the document that has it.  Null, empty and
    white texts have no shingles and no links.  Rows with the same id and
    different texts connect what they are linked with.
    """
    shared_folder(docs.sparkSession)
    # Ids travel as text: pandas would round whole numbers beside a null.
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    sketches = texts.mapInPandas(_sketch, "doc_id string, n_shingles bigint, words_md5 binary, bands array<bigint>")
    sketches = stored(sketches.withColumn("doc_id", F.col("doc_id").cast("bigint")), "sketches")
    classes = sketches.where("words_md5 is not null").groupBy("words_md5").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    )
    classes = stored(classes, "word-classes")
    keys = classes.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("_last")).where("b < _last").drop("_last").checkpoint()
    ties = _both_ways(keys.join(shared, "key").select(F.col("node").alias("a"), "b")).checkpoint()
    clusters = connected_labels(ties)

    sized = clusters.join(classes.select("node", "n_shingles"), "node")
    blocks = sized.groupBy("label").agg((F.floor(F.sum("n_shingles") / BLOCK_SHINGLES) + 1).cast("int").alias("blocks")).checkpoint()
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    spread = sized.join(blocks, "label").select("node", "label", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    members = spread.select("node", "label", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(members, "node")
    found = _both_ways(texts.groupBy("label", "i", "j").applyInPandas(_link(min_percent), "a bigint, b bigint")).checkpoint()
    connected = connected_labels(found)

    named = classes.select("words_md5", "node").join(connected, "node", "left")
    named = stored(named.select("words_md5", F.coalesce("label", "node").alias("first_id")), "named-classes")
    component = F.coalesce("first_id", "doc_id")
    return sketches.join(named, "words_md5", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )
