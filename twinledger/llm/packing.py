"""Many small values packed into one binary, for cheap shuffles."""

from __future__ import annotations

import numpy as np
import zstandard

# Pieces put together at a time.
AT_ONCE = 1_000_000


def squeeze(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers: all lowest bytes first, all highest, mostly zeros, last."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unsqueeze(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


class Pieces:
    """Sequences of different sizes, held end to end, to be strung together by their numbers."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values, self.sizes = values, sizes.astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def strung(self, numbers: np.ndarray) -> bytes:
        whole = []
        for at in range(0, len(numbers), AT_ONCE):
            some = numbers[at : at + AT_ONCE]
            sizes = self.sizes[some]
            shifts = self.starts[some] - (np.cumsum(sizes) - sizes)
            whole.append(self.values[np.arange(sizes.sum()) + np.repeat(shifts, sizes)].tobytes())
        return b"".join(whole)
