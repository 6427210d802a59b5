"""SimHash fingerprints, and documents whose fingerprints differ in a few bits.

A fingerprint's bits follow the majority of its text's three-word shingles.
Equal fingerprints are one point.  Points are looked up with vantage-point
trees: a node parts its points by their distance from one of them.  Two points
within ``MAX_BITS`` can lie on both sides of such a border only if the inner one
is within ``MAX_BITS`` of it, so those inner points belong to the outer side as
well, and no other branch has to be searched.

1. The upper levels of a tree, learned from a bounded sample, deal all points
   out to shards.
2. Every shard is parted further until few points are left, which are compared.
3. Points that are connected, in one shard or through several, are a component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinledger.llm.near_duplicates import connected_labels
from twinledger.llm.shingles import normal_words
from twinledger.llm.storage import stored

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 2

# A shard has about this many points, up to the largest number of levels; beyond that, shards grow.
SHARD_POINTS = 1 << 15
MAX_LEVELS = 14
# The tree's upper levels are learned from about this many points for every shard.
SAMPLE_POINTS = 64
# Points that are compared with each other, not parted further.
LEAF_POINTS = 1024
# Vantage points tried at a node.
TRIED = 8
# Shingles hashed at a time.
AT_ONCE = 1 << 16


def fingerprint(text: str | None) -> int:
    """The 64-bit SimHash of a text: a bit is 1 if more than half of the shingles' hashes have it."""
    words = normal_words(text)
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.append(gaps, len(words))
    n = max(1, len(starts) - SHINGLE_WORDS + 1)
    starts, ends = starts[:n], ends[len(ends) - n :]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, AT_ONCE):
        some = zip(starts[at : at + AT_ONCE].tolist(), ends[at : at + AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(words[a:b], SEED) for a, b in some], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(text.as_py()) for text in batch["text"]], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], names=["doc_id", "point"])


def border(points: np.ndarray, random: np.random.Generator) -> tuple[np.uint64, int]:
    """``vantage, radius`` of a node: of a few of its points the one whose larger side is smallest."""
    best = (len(points) + 1, np.uint64(0), -1)
    for vantage in points[random.integers(0, len(points), TRIED)] if len(points) else ():
        counts = np.bincount(np.bitwise_count(points ^ vantage), minlength=65)
        inner = np.cumsum(counts)
        near = inner - np.concatenate([np.zeros(MAX_BITS, np.int64), inner[:-MAX_BITS]])
        larger = np.maximum(inner, len(points) - inner + near)
        best = min(best, (int(larger.min()), vantage, int(larger.argmin())))
    return best[1:]


def sides(points: np.ndarray, vantage: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which points belong inside, and which outside, of their node's border."""
    distance = np.bitwise_count(points ^ vantage).astype(np.int64)
    return distance <= radius, distance > radius - MAX_BITS


def upper_levels(sample: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """``vantages, radii`` of a full binary tree, the children of node i being 2i + 1 and 2i + 2."""
    random = np.random.default_rng(len(sample))
    nodes = 2**levels - 1
    vantages, radii, held = np.zeros(nodes, np.uint64), np.zeros(nodes, np.int64), {0: sample}
    for node in range(nodes):
        points = held.pop(node)
        vantages[node], radii[node] = border(points, random)
        inside, outside = sides(points, vantages[node], radii[node])
        held[2 * node + 1], held[2 * node + 2] = points[inside], points[outside]
    return vantages, radii


def shards_of(points: np.ndarray, vantages: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``shard, point`` for every shard that a point belongs to."""
    node = np.zeros(len(points), np.int64)
    while len(node) and node[0] < len(vantages):
        inside, outside = sides(points, vantages[node], radii[node])
        node = np.concatenate([2 * node[inside] + 1, 2 * node[outside] + 2])
        points = np.concatenate([points[inside], points[outside]])
    return node, points


def components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that the edges ``a, b`` connect it with."""
    first = np.arange(n)
    while len(a):
        a, b = first[a], first[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(first, np.maximum(a, b), np.minimum(a, b))
        while (first != first[first]).any():
            first = first[first]
    return first


def linked(points: np.ndarray) -> np.ndarray:
    """For each distinct point the first one that links of up to ``MAX_BITS`` bits connect it with."""
    random = np.random.default_rng(0)
    waiting, edges = [np.arange(len(points))], [np.zeros((2, 0), np.int64)]
    while waiting:
        own = waiting.pop()
        if len(own) > LEAF_POINTS:
            inside, outside = sides(points[own], *border(points[own], random))
            # Points so close to each other that no border parts them are compared directly.
            if max(np.count_nonzero(inside), np.count_nonzero(outside)) < 0.95 * len(own):
                waiting += [own[inside], own[outside]]
                continue
        for at in range(0, len(own), LEAF_POINTS):
            some = own[at : at + LEAF_POINTS]
            near = np.bitwise_count(points[some][:, None] ^ points[own[at:]][None, :]) <= MAX_BITS
            a, b = np.nonzero(near)
            first = components(len(own) - at, a, b)
            edges.append(np.stack([own[at:], own[at:][first]])[:, first != np.arange(len(first))])
    return components(len(points), *np.concatenate(edges, axis=1))


def _link(group: pd.DataFrame) -> pd.DataFrame:
    points = group["point"].to_numpy()
    first = linked(points.view(np.uint64))
    apart = first != np.arange(len(first))
    a, b = points[apart], points[first[apart]]
    return pd.DataFrame({"a": np.concatenate([a, b]), "b": np.concatenate([b, a])})


def _deal(vantages: np.ndarray, radii: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shard, point = shards_of(batch["point"].to_numpy().view(np.uint64), vantages, radii)
            yield pd.DataFrame({"shard": shard, "point": point.view(np.int64)})

    return deal


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``fingerprint`` has 16 lower-case hexadecimal digits.  Documents are linked
    if their fingerprints differ in ``MAX_BITS`` bits or fewer;
    ``component_id`` is the smallest id that links lead to, the own one
    included.  Texts without words, null ones too, have the fingerprint zero
    and are linked like all others.  Null ids get their component's id, which
    is null only if all of its ids are.  Repeated rows are all returned.
    """
    marked = docs.select("doc_id", "text").mapInArrow(_fingerprints, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, point bigint")
    marked = stored(marked, "fingerprints")
    points = stored(marked.groupBy("point").agg(F.min("doc_id").alias("first_id")), "fingerprint-points")

    total = points.count()
    levels = min(MAX_LEVELS, max(0, (total // SHARD_POINTS).bit_length()))
    share = min(1.0, SAMPLE_POINTS * 2**levels / max(total, 1))
    sample = points.select("point").where(F.rand(7) < share).toPandas()["point"].to_numpy(np.int64) if levels else np.zeros(0, np.int64)
    dealt = points.select("point").mapInPandas(_deal(*upper_levels(sample.view(np.uint64), levels)), "shard bigint, point bigint")
    edges = dealt.groupBy("shard").applyInPandas(_link, "a bigint, b bigint").distinct().checkpoint()

    named = points.join(connected_labels(edges).withColumnRenamed("node", "point"), "point", "left")
    named = named.select("point", "first_id", F.coalesce("label", "point").alias("label")).checkpoint()
    # Only components of several points need their smallest id looked up.
    several = named.where("label != point").select("label").distinct()
    least = named.join(several, "label").groupBy("label").agg(F.min("first_id").alias("least"))
    found = stored(named.join(least, "label", "left").select("point", F.coalesce("least", "first_id").alias("component_id")), "named-fingerprints")
    digits = F.lower(F.lpad(F.hex("point"), 16, "0"))
    return marked.join(found, "point").select("doc_id", digits.alias("fingerprint"), "component_id")
