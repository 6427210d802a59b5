"""Byte-level BPE encoding over the distinct words of a corpus, and decoding.

Texts are cut before white space.  No match of the split pattern reaches across
such a cut, so a word (with the white space before and the punctuation after
it) has the same ids wherever it occurs.

1. Documents are taken in blocks.  A block is its distinct words and, for every
   position, the number of the word that stands there.
2. The distinct words of all blocks are shuffled by word, and each is encoded
   once.  A word that is in every text arrives once per block, not once per use.
3. The ids return to their blocks, where the positions put them in order.

Words, positions and ids travel packed, many to a row.  Positions are made only
for the second shuffle, by cutting the texts once more, so both shuffles
together are smaller than the texts.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinledger.llm.packing import Pieces, squeeze, unsqueeze

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the split pattern has it: Python's also counts four control characters.
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")

# A block ends with the document that reaches this many characters.
BLOCK_CHARS = 6_000_000
# Encoded words that a task remembers before it starts afresh.
KNOWN_WORDS = 100_000
# Texts decoded together.
DECODED_ROWS = 500

PACKED = "bucket int, block bigint, part int, numbers binary, data binary, doc_ids array<string>, n_words array<bigint>, n_distinct bigint"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file; by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, dtype="<u4").tobytes()


def _in_turns(lengths: list[int]) -> np.ndarray:
    """Places in lists put end to end, in the order of taking the next element of every list in turn."""
    lengths = np.array(lengths, dtype=np.int64)
    which = np.repeat(np.arange(len(lengths)), lengths)
    return np.lexsort([which, np.arange(len(which)) - np.repeat(np.cumsum(lengths) - lengths, lengths)])


def _blocks(batches: Iterator[pd.DataFrame], block_chars: int) -> Iterator[tuple[list[str | None], list[str]]]:
    doc_ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            doc_ids.append(doc_id)
            texts.append(text or "")
            size += len(texts[-1])
            if size >= block_chars:
                yield doc_ids, texts
                doc_ids, texts, size = [], [], 0
    if texts:
        yield doc_ids, texts


def _name(doc_ids: list[str | None], texts: list[str]) -> int:
    """A number that follows from the block's contents, so both readings of it agree."""
    name = hashlib.blake2b(json.dumps([doc_ids, list(map(len, texts))]).encode(), digest_size=8)
    for text in texts:
        name.update(text.encode())
    return int.from_bytes(name.digest(), "little", signed=True)


def _split(buckets: int, block_chars: int, positions: bool):
    """Of every block either the ``positions`` (one row, part -1), or its distinct words (a row per bucket, parts from 0)."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for doc_ids, texts in _blocks(batches, block_chars):
            block = _name(doc_ids, texts)
            seen: dict[str, int] = defaultdict(count().__next__)
            found = []
            for text in texts:
                numbers = map(seen.__getitem__, WORD.findall(text))
                found.append(np.fromiter(numbers, np.uint32) if positions else deque(numbers, 0))
            by_bucket: dict[int, list[str]] = defaultdict(list)
            for word in seen:
                by_bucket[zlib.crc32(word.encode()) % buckets].append(word)
            parts = sorted(by_bucket.items())
            if positions:
                # Numbers follow from the buckets' lists, and words that come early, mostly frequent ones, get small numbers.
                number = np.empty(len(seen), np.uint32)
                places = np.fromiter((seen[word] for _, words in parts for word in words), np.int64)
                number[places[_in_turns([len(words) for _, words in parts])]] = np.arange(len(seen))
                rows = [(0, block, -1, squeeze(number[np.concatenate(found)]), None, doc_ids, [len(f) for f in found], len(seen))]
            else:
                rows = [(bucket, block, bucket, None, zstandard.compress(json.dumps(words, ensure_ascii=False).encode()), None, None, None) for bucket, words in parts]
            yield pd.DataFrame(rows, columns=["bucket", "block", "part", "numbers", "data", "doc_ids", "n_words", "n_distinct"])

    return split


def _assemble(group: pd.DataFrame) -> pd.DataFrame:
    # Blocks with the same contents have one name.
    copies = np.count_nonzero(group["part"] == -1)
    group = group.sort_values("part").drop_duplicates("part")
    positions, words = group.iloc[0], group.iloc[1:]
    none, sizes = np.zeros(0, np.uint32), list(map(unsqueeze, words["numbers"]))
    ids = Pieces(np.concatenate([none, *map(unsqueeze, words["data"])]), np.concatenate([none, *sizes]))
    if positions["part"] != -1 or len(ids.sizes) != positions["n_distinct"]:
        raise RuntimeError("the documents came in another order when they were read again; store them first")
    order, ends = _in_turns(list(map(len, sizes))), np.cumsum(positions["n_words"])
    whole = [ids.strung(order[numbers]) for numbers in np.split(unsqueeze(positions["numbers"]), ends[:-1])]
    encoded = pd.DataFrame({"doc_id": positions["doc_ids"], "n_tokens": [len(w) // 4 for w in whole], "token_ids": whole})
    return pd.concat([encoded] * copies)


def encode(docs: DataFrame, ranks: dict[bytes, int], block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` for every document; ``token_ids`` holds packed ids.

    The ids equal those of encoding each text as a whole without special
    tokens.  Null and empty texts have none.  Repeated documents are encoded
    alike; extra columns of ``docs`` don't matter.  ``docs`` should come from
    storage: it is read twice, and must come in the same order each time.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)

    def encode_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, known = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={}), {}
        for batch in batches:
            for at in batch.index:
                words = json.loads(zstandard.decompress(batch.at[at, "data"]))
                if len(known) > KNOWN_WORDS:
                    known.clear()
                known.update((word, packed(encoder.encode_ordinary(word))) for word in words if word not in known)
                ids = [known[word] for word in words]
                batch.at[at, "numbers"] = squeeze(np.array([len(i) // 4 for i in ids]))
                batch.at[at, "data"] = squeeze(np.frombuffer(b"".join(ids), "<u4"))
            yield batch

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    words = texts.mapInPandas(_split(buckets, block_chars, positions=False), PACKED).repartition("bucket").mapInPandas(encode_words, PACKED)
    positions = texts.mapInPandas(_split(buckets, block_chars, positions=True), PACKED)
    encoded = words.unionByName(positions).groupBy("block").applyInPandas(_assemble, "doc_id string, n_tokens bigint, token_ids binary")
    return encoded.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that ``token_ids`` stand for, from the table of token bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [shared.value.get(rank, b"") for rank in range(max(shared.value) + 1)]
        table = Pieces(np.frombuffer(b"".join(tokens), np.uint8), np.array([len(token) for token in tokens]))
        for batch in batches:
            # In small parts: a batch may hold the ids of very many texts.
            for at in range(0, len(batch), DECODED_ROWS):
                part = batch.slice(at, DECODED_ROWS)
                decoded = [table.strung(np.frombuffer(ids.as_py(), "<u4")) for ids in part["token_ids"]]
                yield part.append_column("decoded", pa.array(decoded, pa.binary()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(look_up, f"{schema}, decoded binary")
