"""Decoding of UTF-16LE file bodies.

Spark's ``decode`` raises on a malformed UTF-16 body (odd length, unpaired
surrogate), which would fail a whole batch for one bad file.  This Arrow
batched helper decodes one file body per row instead: undecodable units are
dropped, and ``strict`` tells whether the body was valid as delivered.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

UTF16_RESULT = StructType([StructField("text", StringType()), StructField("strict", BooleanType())])


@F.pandas_udf(UTF16_RESULT)
def _decode_utf16le(bodies: pd.Series) -> pd.DataFrame:
    texts, strict = [], []
    for body in bodies:
        if body is None:
            texts.append(None)
            strict.append(None)
            continue
        raw = bytes(body)
        try:
            texts.append(raw.decode("utf-16-le"))
            strict.append(True)
        except UnicodeDecodeError:
            texts.append(raw.decode("utf-16-le", errors="ignore"))
            strict.append(False)
    return pd.DataFrame({"text": texts, "strict": strict})


def utf16le_body(body: Column) -> Column:
    """``struct<text, strict>`` of a UTF-16LE body (BOM already removed); null stays null."""
    return _decode_utf16le(body)


BAD = "\ufffd"
# Stands for a replacement character that the text itself holds.
OWN_MARK = "\uffff"


@F.pandas_udf(StringType())
def marked_utf16le(bodies: pd.Series) -> pd.Series:
    """Text of UTF-16LE bodies with ``BAD`` for every undecodable unit; null stays null."""

    def marked(body: bytes | None) -> str | None:
        if body is None:
            return None
        whole = bytes(body)[: len(body) // 2 * 2].decode("utf-16-le", errors="surrogatepass")
        text = re.sub("[\ud800-\udfff]", BAD, whole.replace(BAD, OWN_MARK))
        return text + BAD * (len(body) % 2)

    return bodies.map(marked)
