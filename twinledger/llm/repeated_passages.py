"""Passages of 50 bytes and more that an earlier document has already.

A window of ``WINDOW`` bytes is named by its anchor, the smallest hash of the
``ANCHOR``-byte strings in it, so equal windows have equal anchors wherever
they stand.  Neighbouring windows with one anchor form a segment.

1. Every segment's anchor and hash go to the anchor's bucket, packed in
   arrays.  Equal segments of one batch are settled before that, so a passage
   that very many documents share arrives once per batch.
2. In a bucket, a segment that an earlier document has as well is removed.
   Only anchors that stand in different segments need the bytes.
3. Those segments are put together by anchor, their suffixes sorted, and
   neighbours with a common prefix of ``WINDOW`` bytes compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinledger.llm.shingles import rolling
from twinledger.llm.storage import stored
from twinledger.llm.suffixes import WINDOW, repeated_windows

ANCHOR = 20
BUCKET_BYTES = 4_000_000
# Bytes whose suffixes are sorted together; the segments of one anchor stay together.
SORTED_BYTES = 2_000_000
SEGMENT = np.dtype([("anchor", "<u4"), ("hash", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("size", "<u4")])


def segments(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``anchors, hashes, starts, sizes`` of the segments; together they cover every window once."""
    if len(data) < WINDOW:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    sums, down = rolling(data)
    hashes = (sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(data) - ANCHOR + 1]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    lowest, width = hashes, 1
    while 2 * width <= WINDOW - ANCHOR + 1:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    rest = WINDOW - ANCHOR + 1 - width
    lowest = np.minimum(lowest[: len(lowest) - rest], lowest[rest:])
    starts = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    ends = np.append(starts[1:], len(lowest)) + WINDOW - 1
    return lowest[starts], (sums[ends] - sums[starts]) * down[starts], starts, ends - starts


def _by_bytes(rows: np.ndarray) -> bytes:
    """All first bytes, then all second ones, and so on: leading zeros then compress to nothing in the shuffle."""
    return np.ascontiguousarray(rows).view(np.uint8).reshape(len(rows), SEGMENT.itemsize).T.tobytes()


def _from_bytes(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(SEGMENT.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(SEGMENT).ravel()


def _settle(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``kept, removed``: of equal segments all that stand in the earliest document, and those in later documents."""
    rows = rows[np.lexsort((rows["doc"], rows["hash"], rows["anchor"]))]
    new = np.append(True, (rows["hash"][1:] != rows["hash"][:-1]) | (rows["anchor"][1:] != rows["anchor"][:-1]))[: len(rows)]
    earliest = np.repeat(rows["doc"][new], np.diff(np.append(np.flatnonzero(new), len(rows))))
    return rows[rows["doc"] == earliest], rows[rows["doc"] > earliest]


def _pack(buckets: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, places = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                anchors, hashes, starts, sizes = segments((text or "").encode())
                rows = np.empty(len(anchors), SEGMENT)
                rows["anchor"], rows["hash"], rows["doc"], rows["start"], rows["size"] = anchors >> np.uint64(32), hashes, doc_id, starts, sizes
                found.append(rows)
                places.append((anchors & np.uint64(0xFFFFFFFF)) % np.uint64(buckets))
            if not found:
                continue
            rows, place = np.concatenate(found), np.concatenate(places).astype(np.int64)
            order = np.argsort(place, kind="stable")
            edges = np.searchsorted(place[order], np.arange(buckets + 1))
            out = []
            for bucket in np.flatnonzero(np.diff(edges)):
                kept, removed = _settle(rows[order[edges[bucket] : edges[bucket + 1]]])
                out.append((bucket, _by_bytes(kept), removed[["doc", "start", "size"]].astype(PLACE).tobytes()))
            yield pd.DataFrame(out, columns=["bucket", "segments", "removed"])

    return pack


PLACE = np.dtype([("doc", "<i8"), ("start", "<i8"), ("size", "<i8")])


def _places(rows: np.ndarray, anchors: np.ndarray | None = None) -> pd.DataFrame:
    """One row per document with its places; ``anchors`` tell which are still to be compared."""
    if not len(rows):
        return pd.DataFrame(columns=["doc_id", "starts", "sizes", "anchors"], dtype=object)
    rows = rows[order := np.argsort(rows["doc"], kind="stable")]
    first = np.flatnonzero(np.append(True, rows["doc"][1:] != rows["doc"][:-1]))
    part = lambda values: np.split(values, first[1:])
    to_compare = part(anchors[order]) if anchors is not None else [None] * len(first)
    return pd.DataFrame(
        {"doc_id": rows["doc"][first], "starts": part(rows["start"].astype("int64")), "sizes": part(rows["size"].astype("int64")), "anchors": to_compare}
    )


def _compare_hashes(group: pd.DataFrame) -> pd.DataFrame:
    rows, removed = _settle(np.concatenate([_from_bytes(data) for data in group["segments"]]))
    gone = np.concatenate([np.frombuffer(b"".join(group["removed"]), PLACE), removed[["doc", "start", "size"]].astype(PLACE)])
    # What is left of an anchor are different segments; they matter if they lie in different documents.
    first = np.flatnonzero(np.append(True, rows["anchor"][1:] != rows["anchor"][:-1])[: len(rows)])
    counts = np.diff(np.append(first, len(rows)))
    apart = np.minimum.reduceat(rows["doc"], first) < np.maximum.reduceat(rows["doc"], first) if len(rows) else first
    open_rows = rows[np.repeat(apart, counts).astype(bool)]
    names = open_rows["anchor"].astype(np.int64) << 24 | int(group["bucket"].iloc[0])
    return pd.concat([_places(gone), _places(open_rows, names)]) if len(open_rows) else _places(gone)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        rows = []
        for doc_id, packed, places in zip(batch["doc_id"], batch["packed"], batch["places"]):
            data = unpack.decompress(packed)
            for place in places:
                for anchor, start, size in zip(place["anchors"], place["starts"], place["sizes"]):
                    rows.append((anchor, doc_id, start, data[start : start + size]))
        if rows:
            yield pd.DataFrame(rows, columns=["anchor", "doc_id", "start", "bytes"])


def _compare_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        part, start = repeated_windows(rows["bytes"].tolist(), rows["doc_id"].to_numpy())
        found = np.empty(len(part), PLACE)
        found["doc"], found["start"], found["size"] = rows["doc_id"].to_numpy()[part], rows["start"].to_numpy()[part] + start, WINDOW
        return _places(found).drop(columns="anchors")

    waiting: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        waiting.append(batch)
        size += batch["bytes"].str.len().sum()
        if size >= SORTED_BYTES:
            rows = pd.concat(waiting, ignore_index=True)
            last = rows["anchor"] == rows["anchor"].iloc[-1]
            if not last.all():
                yield compare(rows[~last])
            waiting = [rows[last]]
            size = waiting[0]["bytes"].str.len().sum()
    if waiting:
        yield compare(pd.concat(waiting, ignore_index=True))


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        rows = []
        for packed, places in zip(batch["packed"], batch["places"]):
            data = np.frombuffer(unpack.decompress(packed), np.uint8)
            steps = np.zeros(len(data) + 1, np.int64)
            for place in places if places is not None else ():
                np.add.at(steps, place["starts"], 1)
                np.add.at(steps, np.add(place["starts"], place["sizes"]), -1)
            gone = np.cumsum(steps)[:-1] > 0
            spans = int(np.count_nonzero(gone & ~np.append(False, gone[:-1])[: len(gone)]))
            rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"], index=batch.index).assign(doc_id=batch["doc_id"])


def _pack_text(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "packed": [pack((text or "").encode()) for text in batch["text"]]})


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document.

    ``kept`` is the text's UTF-8 without each byte that is covered by a
    ``WINDOW``-byte string which also starts in a document with a smaller id;
    it may end within a character.  Repetition inside one document stays, and
    so do texts below ``WINDOW`` bytes.  A null text counts as an empty one.
    Ids must be unique and not null.
    """
    docs = docs.select("doc_id", "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packed = docs.mapInPandas(_pack(int(total // BUCKET_BYTES) + 1), "bucket bigint, segments binary, removed binary")
    place = "starts array<bigint>, sizes array<bigint>, anchors array<bigint>"
    found = stored(packed.groupBy("bucket").applyInPandas(_compare_hashes, f"doc_id bigint, {place}"), "repeated-segments")

    texts = docs.mapInPandas(_pack_text, "doc_id bigint, packed binary")
    by_document = lambda rows, columns: rows.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("places"))
    unclear = by_document(found.where("anchors is not null"), ["anchors", "starts", "sizes"])
    parts = texts.join(unclear, "doc_id").mapInPandas(_cut, "anchor bigint, doc_id bigint, start bigint, bytes binary")
    parts = parts.repartition("anchor").sortWithinPartitions("anchor")
    more = parts.mapInPandas(_compare_suffixes, "doc_id bigint, starts array<bigint>, sizes array<bigint>")
    removed = found.where("anchors is null").select("doc_id", "starts", "sizes").unionByName(more)
    joined = texts.join(by_document(removed, ["starts", "sizes"]), "doc_id", "left")
    return joined.mapInPandas(_remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
