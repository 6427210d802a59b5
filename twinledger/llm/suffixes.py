"""Suffix sorting of byte strings in two stages, and windows that occur more than once."""

from __future__ import annotations

import numpy as np

WINDOW = 50
_OFFSETS = (*range(0, WINDOW - 8, 8), WINDOW - 8)


def sorted_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``order, words``: the suffixes of ``text`` by their first ``WINDOW`` bytes at least, and the 8 bytes at every place.

    Only suffixes smaller than their successors are sorted directly.  Every
    other one follows from its successor's place: the buckets of equal first
    bytes are gone through in order, and what precedes a suffix joins its own
    bucket behind those that are there already.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(WINDOW + 8, np.uint8)]).astype(np.uint64)
    words = np.zeros(n + WINDOW, np.uint64)
    for k in range(8):
        words |= padded[k : k + n + WINDOW] << np.uint64(56 - 8 * k)
    # A run of equal bytes is smaller than its successors if the byte after the run is larger.
    change = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    rises = np.append(text[change[:-1]] < text[change[:-1] + 1], False)
    small = np.repeat(rises, np.diff(np.concatenate([[-1], change])))
    direct = np.flatnonzero(small)
    direct = direct[np.lexsort([words[direct + o] for o in reversed(_OFFSETS)])]
    ends = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if n:
        waiting[text[-1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        bucket, new = [], np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        while len(new):
            bucket.append(new)
            before = new[new > 0] - 1
            new = before[(text[before] == byte) & ~small[before]]
        bucket.append(direct[ends[byte] : ends[byte + 1]])
        done = np.concatenate(bucket)
        order.append(done)
        before = done[done > 0] - 1
        before = before[~small[before] & (text[before] > byte)]
        for larger in np.unique(text[before]):
            waiting[larger].append(before[text[before] == larger])
    return np.concatenate(order), words


def repeated_windows(parts: list[bytes], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``part, start`` of every window of ``WINDOW`` bytes that also occurs in a part with a smaller owner."""
    sizes = np.array([len(p) for p in parts])
    part = np.repeat(np.arange(len(parts)), sizes)
    start = np.arange(len(part)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order, words = sorted_suffixes(np.frombuffer(b"".join(parts), np.uint8))
    order = order[start[order] + WINDOW <= sizes[part[order]]]
    if not len(order):
        return order, order
    common = np.logical_and.reduce([words[order[1:] + o] == words[order[:-1] + o] for o in _OFFSETS])
    first = np.flatnonzero(np.append(True, ~common))
    least = np.repeat(np.minimum.reduceat(owners[part[order]], first), np.diff(np.append(first, len(order))))
    again = order[owners[part[order]] > least]
    return part[again], start[again]
