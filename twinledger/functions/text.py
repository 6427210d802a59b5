"""Text cleanup expressions.

Exports are padded with all kinds of white space (tabs, no-break spaces, ...),
and Spark's one-argument ``trim`` only removes the ASCII space, so trimming
uses ``btrim`` with an explicit set of white-space characters: a plain
character scan, no regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points that count as white space -- the same set as Python's
# str.isspace(): TAB..CR, the file/group/record/unit separators 0x1C..0x1F,
# SPACE, NEL, NO-BREAK SPACE, OGHAM SPACE MARK, EN QUAD..HAIR SPACE,
# LINE SEPARATOR, PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE, MEDIUM
# MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITE_SPACE_CODE_POINTS = (
    [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
     0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITE_SPACE_CHARS = "".join(chr(c) for c in WHITE_SPACE_CODE_POINTS)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_edges(c: Column | str) -> Column:
    """Remove leading and trailing white space; null stays null."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def strip_white_space(c: Column | str, also: str = "") -> Column:
    """Remove every white-space character (and the characters in ``also``) anywhere in the text."""
    return F.translate(_col(c), WHITE_SPACE_CHARS + also, "")


def clean_text(c: Column | str) -> Column:
    """Trimmed text with null as the empty string (the canonical-field rule)."""
    return F.coalesce(trim_edges(c), F.lit(""))


def null_to_empty(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(""))


def blank(c: Column | str) -> Column:
    """True when the value is null or consists of white space only."""
    return F.coalesce(trim_edges(c) == F.lit(""), F.lit(True))


def not_blank(c: Column | str) -> Column:
    return ~blank(c)
