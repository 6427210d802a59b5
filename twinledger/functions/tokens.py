"""Name pseudonymization tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token layouts of the sequential modes: prefix and zero-padded width.
SEQUENCE_FORMATS = {"simple": ("EMP_", 5), "sequential": ("USER_", 4)}


def hash_token(trimmed: Column, digits: int = 8, prefix: str = "USER_", salt: str = "") -> Column:
    """``prefix`` + the first ``digits`` upper-case hex digits of SHA-256(salt + name)."""
    if not 1 <= digits <= 64:
        raise ValueError("digits must be between 1 and 64")
    material = F.concat(F.lit(salt), trimmed) if salt else trimmed
    return F.concat(F.lit(prefix), F.upper(F.substring(F.sha2(material, 256), 1, digits)))


def sequence_token(number: Column, mode: str = "simple") -> Column:
    """Sequential token; wider numbers are never cut (``format_string``, not ``lpad``)."""
    if mode not in SEQUENCE_FORMATS:
        raise ValueError(f"mode must be one of {sorted(SEQUENCE_FORMATS)}, got {mode!r}")
    prefix, width = SEQUENCE_FORMATS[mode]
    return F.format_string(f"{prefix}%0{width}d", number)
