"""Phrases, fingerprints and ranked search against plain versions that compare everything with everything."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from twinledger.llm import collocations, fingerprints, lexical_search

DOCS = "extra string, doc_id bigint, text string, lang string, n int, score string"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def sample_texts(n: int = 300, seed: int = 5) -> list[tuple]:
    """Texts of few words, so phrases repeat; with nulls, empty texts, repeated rows and other scripts."""
    chance = random.Random(seed)
    words = ["New", "york", "City", "of", "the", "größe", "Ünit", "x-1", "日本", "a\tb", "end.", "stop;", " wide"]
    rows = []
    for i in range(n):
        text = " ".join(chance.choices(words, weights=[9, 9, 5, 8, 8, 2, 2, 2, 1, 1, 3, 2, 1], k=chance.randrange(1, 40)))
        rows.append((i, text, chance.choice(["en", "en", "en", "de", None])))
    return rows + [(n, None, "en"), (n + 1, "", "en"), (n + 2, " \n ", None), (None, "new york city", "en"), (3, *rows[3][1:]), (3, *rows[3][1:])]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([("x", i, text, lang, 1, "y") for i, text, lang in sample_texts()], DOCS).repartition(5)


def plain_collocations(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, n in counts.items():
        phrases = {p: a for p, a in n.items() if len(p) > 1 and a >= min_count}
        inner = {q for p, a in phrases.items() for q in (p[:-1], p[1:]) if len(q) > 1 and 2 * a >= phrases[q]}
        found = []
        for p, a in phrases.items():
            if p not in inner:
                score, k = min((1_000_000 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        ranked = enumerate(sorted(found)[:top], 1)
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in ranked]
    return sorted(out)


@pytest.mark.parametrize("block_words", [collocations.BLOCK_WORDS, 50])
def test_collocations_match_plain_counting(docs, monkeypatch, block_words):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", block_words)
    found = collocations.collocations(docs, top=25).collect()
    expected = plain_collocations(sample_texts(), 10, 25)
    assert len(expected) > 30 and sorted(map(tuple, found)) == expected


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = "one two, three four five! six\n" * 50
    monkeypatch.setattr("twinledger.llm.shingles.SLICE", 7)
    assert sum((part for part in collocations.words(text)), []).count(b"three") == 50
    assert [word.decode() for part in lexical_search.terms(text) for word in part] == re.findall("[a-z]+", text)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall("[^ \t-\r]+", lower(text))
    parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(part, 42) for part in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(points: list[int]) -> list[int]:
    first = list(range(len(points)))
    for i in range(len(points)):
        for j in range(i):
            if (points[i] ^ points[j]).bit_count() <= 2 and first[i] != first[j]:
                low, high = sorted((first[i], first[j]))
                first = [low if f == high else f for f in first]
    return first


def clustered_points(n: int) -> np.ndarray:
    """Random points, chains that drift away by two bits a step, and a dense ball around one point."""
    chance = random.Random(n)
    points = {chance.getrandbits(64) for _ in range(n // 3)}
    for _ in range(n // 30):
        at = chance.getrandbits(64)
        for _ in range(10):
            points.add(at)
            at ^= 1 << chance.randrange(64) | 1 << chance.randrange(64)
    centre = chance.getrandbits(64)
    points |= {centre ^ (1 << chance.randrange(64) | 1 << chance.randrange(64) | 1 << chance.randrange(64)) for _ in range(n // 3)}
    return np.array(sorted(points), np.uint64)


def test_links_of_clustered_points(monkeypatch):
    monkeypatch.setattr(fingerprints, "LEAF_POINTS", 16)
    points = clustered_points(900)
    assert fingerprints.linked(points).tolist() == plain_components(points.tolist())


def test_shards_together_hold_every_link():
    points = clustered_points(900)
    shard, point = fingerprints.shards_of(points, *fingerprints.upper_levels(points[::3], 4))
    held = defaultdict(set)
    for s, p in zip(shard.tolist(), point.tolist()):
        held[p].add(s)
    numbers = points.tolist()
    close = [(a, b) for i, a in enumerate(numbers) for b in numbers[:i] if (a ^ b).bit_count() <= 2]
    assert len(close) > 300 and all(held[a] & held[b] for a, b in close)
    assert len(set(shard.tolist())) > 4


@pytest.mark.parametrize("shard_points", [fingerprints.SHARD_POINTS, 20])
def test_fingerprint_groups_match_plain_comparison(docs, monkeypatch, shard_points):
    monkeypatch.setattr(fingerprints, "SHARD_POINTS", shard_points)
    rows = sample_texts()
    points = sorted({plain_fingerprint(text) for _, text, _ in rows})
    first = dict(zip(points, plain_components(points)))
    least: dict = {}
    for i, text, _ in rows:
        group = first[plain_fingerprint(text)]
        if i is not None:
            least[group] = min(i, least.get(group, i))
    expected = [(i, f"{plain_fingerprint(text):016x}", least.get(first[plain_fingerprint(text)])) for i, text, _ in rows]
    assert sorted(map(tuple, fingerprints.fingerprint_groups(docs).collect()), key=str) == sorted(expected, key=str)


def plain_search(rows: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    terms = lambda text: re.findall("[^\x00-/:-@\\[-`{-\x7f]+", lower(text))
    docs = [(i, Counter(terms(text))) for i, text, _ in rows]
    n_docs, n_all = sum(bool(c) for _, c in docs), sum(sum(c.values()) for _, c in docs)
    holding = Counter(term for _, c in docs for term in c)
    queries = defaultdict(set)
    for i, text in items:
        queries[i].update(terms(text))
    out = []
    for item, query in queries.items():
        ranked = []
        for i, c in docs:
            m = 100 - 50 + 50 * sum(c.values()) * n_docs // n_all
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) for t in query & c.keys()}
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items())
            if score > 0:
                ranked.append((-score, i is not None, i))
        out += [(item, k, i, -score) for k, (score, _, i) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out, key=str)


ITEMS = [(1, "New York city"), (2, "the city of new york, the"), (3, "日本 Größe"), (4, None), (5, ""), (6, "nowhere"), (None, "york"), (2, "x"), (7, "new york of the city")]


@pytest.mark.parametrize("cells,query_bytes", [(lexical_search.CELLS, lexical_search.QUERY_BYTES), (200, 30)])
def test_search_matches_plain_scoring(spark, docs, monkeypatch, cells, query_bytes):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    items = spark.createDataFrame([(i, text, "x") for i, text in ITEMS], "item_id bigint, text string, query string")
    found = lexical_search.search(docs, items, top=20).collect()
    assert sorted(map(tuple, found), key=str) == plain_search(sample_texts(), ITEMS, 20)


def test_shared_sums_cover_each_query_once():
    chance = random.Random(3)
    queries = [{b"%d" % chance.randrange(25) for _ in range(9)} for _ in range(40)]
    shared = lexical_search.share_sums(queries)
    inside = [[i] for i in range(shared.n_terms)]
    for a, b in shared.pairs:
        inside.append(inside[a] + inside[b])
    for query, nodes in zip(queries, shared.queries):
        assert sorted(i for node in nodes for i in inside[node]) == sorted(shared.term_ids[term] for term in query)
    assert len(shared.pairs) > 10 and sum(map(len, shared.queries)) < sum(map(len, queries)) / 2


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([(1, "new york")], "item_id bigint, text string")
    some = spark.createDataFrame([("x", 1, "new york", "en", 1, "y")], DOCS)
    assert collocations.collocations(none).count() == 0
    assert fingerprints.fingerprint_groups(none).count() == 0
    assert lexical_search.search(none, items).count() == 0
    assert lexical_search.search(some, items.limit(0)).count() == 0
    assert fingerprints.fingerprint_groups(some).count() == 1
