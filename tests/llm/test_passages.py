"""Repeated passages against a dictionary of all 50-byte strings."""

import hashlib
import random

import numpy as np
import pytest

from twinledger.llm import jobs, repeated_passages, suffixes
from twinledger.sources.tables import read_table


def brute_force(texts):
    first = {}
    for doc_id in sorted(texts):
        for i in range(len(texts[doc_id]) - 49):
            first.setdefault(texts[doc_id][i : i + 50], doc_id)
    out = {}
    for doc_id, data in texts.items():
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < doc_id:
                gone[i : i + 50] = b"\1" * 50
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("tables", ["tiny", "odd_dir"])
def test_whole_tables(spark, request, tables):
    tables = request.getfixturevalue(tables)
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in read_table(spark, tables, "documents").collect()}
    got = {r["doc_id"]: tuple(r)[1:] for r in jobs.repeated_document_passages(spark, tables).collect()}
    assert got == brute_force(texts)


def test_edges_of_passages(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SORTED_BYTES", 500)
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passage = letters(200)
    rows = [(i, letters(rng.randint(0, 60)) + passage[rng.randint(0, 90) : rng.randint(100, 200)] + letters(30)) for i in range(60)]
    rows += [(100, "a" * 300), (101, "b" + "a" * 120), (102, None), (103, ""), (104, rows[3][1]), (-5, "a" * 49)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    got = repeated_passages.without_repeated_passages(docs).collect()
    want = brute_force({i: (text or "").encode() for i, text in rows})
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in got} == want
    assert repeated_passages.without_repeated_passages(docs.limit(0)).count() == 0


def test_passages_that_a_later_document_has_twice(spark):
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = letters(400)
    # The first pair has the whole passage, the second one parts of it with other borders.
    early = [(1, letters(80) + passage + letters(80)), (2, passage[30:170] + letters(90))]
    late = [(8, passage + letters(70) + passage + letters(20)), (9, letters(60) + 3 * (passage[:200] + letters(40)))]
    parts = [spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1) for rows in (early[:1], early[1:], late[:1], late[1:])]
    for first, second in ((0, 2), (0, 3), (1, 2), (1, 3)):
        got = repeated_passages.without_repeated_passages(parts[first].union(parts[second])).collect()
        want = brute_force({i: text.encode() for i, text in (early[first], late[second - 2])})
        assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in got} == want


def test_suffixes_are_sorted():
    rng = random.Random(1)
    for n in range(150):
        text = bytes(rng.choice(b"ab\x00\xff") for _ in range(n))
        order, _ = suffixes.sorted_suffixes(np.frombuffer(text, np.uint8))
        starts = [text[i : i + 50] for i in order]
        assert sorted(order.tolist()) == list(range(n)) and starts == sorted(starts)


def test_texts_that_share_nothing_stay_whole(spark):
    chance = random.Random(11)
    texts = ["".join(chance.choices("abcdefghij ", k=300)) for _ in range(3)]
    for rows in (texts[:1], texts, []):
        docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
        found = repeated_passages.without_repeated_passages(docs).collect()
        assert sorted((r.doc_id, r.n_removed, r.n_spans, r.kept.decode()) for r in found) == [(i, 0, 0, text) for i, text in enumerate(rows)]
