"""Secrets in text: fixed patterns, and strings that nothing around them explains.

A long token near a word such as "key" or "secret" may be an identifier or a
real credential.  It is compressed with zstandard, primed with a dictionary of
common identifiers and with the text around it.  An identifier costs few
additional bytes; a random string can't be compressed and is reported, with
every other place where it stands.  The lines of a wrapped key are one secret.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Kind, pattern, group that must be long enough, and how long.
PATTERNS = [
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
        ),
        2,
        6,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    # Greedy runs of at least 24: the same matches as all runs without the shorter ones.
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
KINDS = [kind for kind, *_ in PATTERNS] + ["novel"]

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
SENSITIVE = re.compile(r"secret|token|key|passw|pwd|credential|auth|bearer|private|signature|cookie|session", re.IGNORECASE)
BEFORE = 48
AROUND = 2048
MIN_NEW_BYTES_PER_CHAR = 0.8
# Longer strings are measured in pieces: within a long one the compressor learns which characters it is made of.
PIECE = 64

# Between strings that follow each other directly: no words, at most quotes, line breaks (written out as well) and the like.
BETWEEN = r"""(?:\\[nrt](?=["'\s])|\+(?=\s)|[^A-Za-z0-9+/_=-]){1,48}"""
FOLLOWS = re.compile(BETWEEN)
# Keys are wrapped at 64 to 76 characters; only the last line is shorter.
WRAPPED = 60
NEXT_LINE = re.compile(rf"""(?=[^A-Za-z0-9]*[\r\n\\]){BETWEEN}([A-Za-z0-9+/_=-]+)(?=[^\S\n]*(?:[\r\n\\"']|\Z))""")

# Words that identifiers, paths and addresses in code are made of.
IDENTIFIERS = (
    "get set is has new old add remove delete create update insert select find search load save read write open close "
    "start stop init build make test check validate parse format convert encode decode encrypt decrypt hash sign verify "
    "user users account accounts name names password secret token tokens session cookie credential authorization bearer "
    "private public key keys api access client server service request response message header body content type status "
    "error exception result value values default config configuration settings environment production development "
    "database table column index query connection string number integer boolean array object list map dictionary "
    "file files path directory folder document image template example description identifier reference version release "
    "http https www com org net html json xml csv yaml localhost application manager controller handler factory "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 0000000000000000 xxxxxxxxxxxxxxxx"
).encode()


def new_bytes(candidate: str, around: str) -> int:
    """Bytes that ``candidate`` adds to the compressed text that precedes it: the identifiers and what is ``around`` it."""
    known = zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False, write_dict_id=False)
    before = IDENTIFIERS + b" " + around.encode() + b" "
    n = -(-len(candidate) // PIECE)
    cuts = [len(candidate) * i // n for i in range(n + 1)]
    return sum(len(packer.compress(before + candidate[a:b].encode())) for a, b in zip(cuts, cuts[1:])) - n * len(packer.compress(before))


def _candidates(text: str) -> Iterator[list[tuple[int, int]]]:
    """The lines, mostly one, of every string near a sensitive word or directly behind such a string.

    Of ``name=value`` only the value is taken; the word may stand in the name.
    """
    last, near = 0, False
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if start < last:
            continue
        near = near and bool(FOLLOWS.fullmatch(text, last, start))
        start = end - len(_value(m[0]))
        near = near or bool(SENSITIVE.search(text, max(0, start - BEFORE), start))
        last = end
        if not near:
            continue
        lines, width = [(start, end)], end - start
        while width >= WRAPPED and last - lines[-1][0] == width and (following := NEXT_LINE.match(text, last)):
            if len(following[1]) > width:
                break
            lines.append(following.span(1))
            last = following.end(1)
        yield lines


def _value(candidate: str) -> str:
    """What stands behind the name in ``name=value``, if it is long enough by itself."""
    value = candidate.rstrip("=").rpartition("=")[2]
    return value if CANDIDATE.fullmatch(value) else candidate


def _around(text: str, start: int, end: int, values: set[str]) -> str:
    """The text on both sides, with ``values`` blanked out wherever they stand in it, also across its borders."""
    more = max(map(len, values))
    first = max(0, start - AROUND - more)
    before, after = text[first:start], text[end : end + AROUND + more]
    for value in values:
        before, after = before.replace(value, " " * len(value)), after.replace(value, " " * len(value))
    return before[max(0, len(before) - AROUND) :] + after[:AROUND]


def _everywhere(text: str, values: set[str], found: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """The places of ``values`` that no span of ``found`` has already."""
    search = ahocorasick.Automaton()
    for value in values:
        search.add_word(value, len(value))
    search.make_automaton()
    places = [(last + 1 - length, "", last + 1) for last, length in search.iter(text)]
    reach, more = 0, []
    for start, kind, end in sorted(found + places, key=lambda span: (span[0], -span[2], not span[1])):
        if not kind and end > reach:
            more.append((start, "novel", end))
        reach = max(reach, end)
    return more


def find_secrets(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of every secret, by start and then kind; positions in code points, end exclusive."""
    found = []
    for kind, pattern, group, least in PATTERNS:
        if kind == "assign" and ":" not in text and "=" not in text:
            continue
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    base = sorted(found)
    secret: set[str] = set()
    for lines in _candidates(text):
        lines = [(start, end) for start, end in lines if not any(s < end and start < e for s, _, e in base)]
        if not lines:
            continue
        start, end = lines[0][0], lines[-1][1]
        strings = [text[a:b] for a, b in lines]
        values = {_value(string) for string in strings if CANDIDATE.fullmatch(string)}
        whole = "".join(strings)
        if new_bytes(whole, _around(text, start, end, values or {whole})) >= MIN_NEW_BYTES_PER_CHAR * len(whole):
            found.append((start, "novel", end))
            secret |= values
    if secret:
        found += _everywhere(text, secret, found)
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[1])))


def _spans(found: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in found)


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            found = find_secrets(text or "")
            kinds = [kind for _, kind, _ in found]
            rows.append((*[kinds.count(kind) for kind in KINDS], _spans([f for f in found if f[1] != "novel"]), _spans(found)))
        counts = [f"n_{kind}" for kind in KINDS]
        yield pd.concat([batch[["doc_id"]], pd.DataFrame(rows, columns=[*counts, "base_spans", "spans"], index=batch.index)], axis=1)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number of spans of each kind, ``base_spans`` (fixed patterns only) and ``spans`` per document.

    Spans are written ``kind:start:end``, joined by commas.  Null and empty
    texts have none.  A random string inside a span of a fixed pattern is
    reported once, by that pattern.  Each document is scanned whole in its own
    row; nothing is shuffled.
    """
    schema = "doc_id string, " + ", ".join(f"n_{kind} bigint" for kind in KINDS) + ", base_spans string, spans string"
    # Ids travel as text: pandas would round whole numbers beside a null.
    found = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(_scan, schema)
    return found.withColumn("doc_id", F.col("doc_id").cast("bigint"))


REDACTED = "[redacted]"


@F.pandas_udf(StringType())
def _redacted(texts: pd.Series) -> pd.Series:
    out = []
    for text in texts:
        at, parts = 0, []
        for start, _, end in find_secrets(text) if text else []:
            if end > at:
                parts += [text[at:start], REDACTED] if start >= at else []
                at = end
        out.append("".join([*parts, text[at:]]) if text else text)
    return pd.Series(out, dtype=object)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret replaced by ``REDACTED`` (overlapping ones by one); other columns stay."""
    return docs.withColumn("text", _redacted("text"))
