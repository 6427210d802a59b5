"""Accounting amounts: text such as ``1,234.50``, ``1,234.50-`` or ``(1,234.50)``.

Parsing never raises: text that is not a plain number gives the caller's
default.  Values are exact decimals, ``decimal(18,2)`` by default, because a
binary double cannot represent cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinledger.functions.text import strip_white_space, trim_edges

AMOUNT_TYPE = "decimal(18,2)"

# A usable amount once white space, grouping commas and the negative notation
# are gone: optional sign, digits, at most one point and at most two decimals.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$"
# Plain decimal text of any precision, for lenient comparisons.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

NEGATIVE_NOTATIONS = ("both", "minus", "paren")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_value(
    c: Column | str,
    negatives: str = "both",
    default: Column | float | str | None = "0.00",
    dtype: str = AMOUNT_TYPE,
) -> Column:
    """Exact value of accounting text.

    White space and grouping commas are dropped; ``(x)`` and ``x-`` are
    negative.  ``negatives`` selects the accepted notations: ``'both'``,
    ``'minus'`` (trailing ``-``) or ``'paren'`` (``(x)``).  A notation that is
    not accepted, junk, blank or null text give ``default`` (``None`` keeps
    null).  One anchored regular expression per value, no extraction.
    """
    if negatives not in NEGATIVE_NOTATIONS:
        raise ValueError(f"negatives must be one of {NEGATIVE_NOTATIONS}, got {negatives!r}")
    s = strip_white_space(c, also=",")
    n = F.length(s)
    in_paren = s.startswith("(") & s.endswith(")")
    trailing_minus = ~in_paren & s.endswith("-")
    body = (
        F.when(in_paren, F.substring(s, F.lit(2), n - 2))
        .when(trailing_minus, F.substring(s, F.lit(1), n - 1))
        .otherwise(s)
    )
    allowed = F.lit(True)
    if negatives == "minus":
        allowed = ~in_paren
    elif negatives == "paren":
        allowed = ~trailing_minus
    magnitude = F.when(allowed & body.rlike(PLAIN_NUMBER), body.try_cast(dtype))
    value = F.when(in_paren | trailing_minus, -magnitude).otherwise(magnitude)
    if default is None:
        return value.cast(dtype)
    fallback = default if isinstance(default, Column) else F.lit(default).cast(dtype)
    return F.coalesce(value.cast(dtype), fallback.cast(dtype))


def parse_decimal_text(c: Column | str) -> Column:
    """Plain decimal number text (commas and edge white space removed) as double, else null."""
    text = F.regexp_replace(trim_edges(c), ",", "")
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def format_amount(c: Column | str) -> Column:
    """Report text of a value: grouped, two decimals, trailing ``-`` when negative, ``''`` for 0 or null."""
    v = _col(c)
    text = F.concat(F.format_number(F.abs(v), 2), F.when(v < 0, F.lit("-")).otherwise(F.lit("")))
    return F.when(v.isNull() | (v == 0), F.lit("")).otherwise(text)
