"""Hashes of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


# Bytes stand for random numbers, positions for powers of an odd number modulo 2**64 (and of its inverse).
_BYTES = np.random.default_rng(2024).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_tables = {"up": _powers(_BASE, 1 << 16), "down": _powers(_INVERSE, 1 << 16)}


def rolling(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """``sums, down``: the substring from a to b has the hash ``(sums[b] - sums[a]) * down[a]``."""
    while len(_tables["up"]) <= len(data):
        size = 2 * len(_tables["up"])
        _tables.update(up=_powers(_BASE, size), down=_powers(_INVERSE, size))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[np.frombuffer(data, np.uint8)] * _tables["up"][: len(data)], out=sums[1:])
    return sums, _tables["down"]


def normal_words(text: str | None) -> bytes:
    """The text with A-Z lower-cased and single spaces between words (runs without ASCII white space)."""
    return b" ".join((text or "").encode().lower().split())


def shingles(words: bytes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles of ``normal_words``; fewer words are one shingle."""
    if not words:
        return np.zeros(0, dtype=np.uint64)
    sums, down = rolling(words)
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.append(gaps, len(words))
    n = max(1, len(starts) - WORDS + 1)
    first, last = starts[:n], ends[len(ends) - n :]
    return np.unique((sums[last] - sums[first]) * down[first])


SLICE = 4_000_000


def slices(data: bytes, end: bytes) -> Iterator[bytes]:
    """``data`` in parts of about ``SLICE`` bytes, each but the last one up to an ``end``."""
    at = 0
    while at < len(data):
        found = data.find(end, at + SLICE)
        cut = found + len(end) if found >= 0 else len(data)
        yield data[at:cut]
        at = cut
