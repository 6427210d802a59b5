"""Raw export files: one row per delivered file with its bytes in ``content``.

Decoding, line splitting and field splitting are Column expressions evaluated
inside the row that holds a file, so numbering lines needs no shuffle; a file
becomes many rows only at ``posexplode``.  The header decides how many fields
a line may have and, for label-based readers, where each field is.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.functions.amounts import amount_value
from twinledger.functions.decoding import BAD, OWN_MARK, marked_utf16le, utf16le_body
from twinledger.functions.text import blank, clean_text, trim_edges

UTF16LE = "utf-16le"
UTF8 = "utf-8"
LINE_BREAK = r"\r?\n"
TAB = "\t"
SNIFF_BYTES = 4096

# Header labels of the two export layouts, in file order.
LEGACY_LABELS = [
    "Pers.No.", "Last name First name", "CoCd", "PA", "PY Area, FP", "For-period",
    "Pmt date", "WT", "Wage Type Long Text", "Number", "Amount",
]
NEW_LABELS = [
    "Pers.No.", "Last name First name", "PY", "For-pe", "Pmt date", "WT",
    "Wage Type Long Text", "Number", "Amount",
]
# Column names given to those labels.
LABEL_COLUMNS = {
    "Pers.No.": "pers_no",
    "Last name First name": "emp_name",
    "CoCd": "co_code",
    "PA": "pers_area",
    "PY Area, FP": "pay_area",
    "PY": "pay_area",
    "For-period": "for_period",
    "For-pe": "for_period",
    "Pmt date": "pay_date",
    "WT": "wage_type",
    "Wage Type Long Text": "wage_type_text",
    "Number": "number",
    "Amount": "amount",
}
LEGACY_COLUMNS = [LABEL_COLUMNS[label] for label in LEGACY_LABELS]
NEW_COLUMNS = [LABEL_COLUMNS[label] for label in NEW_LABELS]
# Canonical positional fields of each layout (legacy: 11, new: 9).
LEGACY_POSITIONAL = [
    "entity_id", "name", "company", "area", "pay_area", "period",
    "pay_date", "code", "code_text", "number", "amount",
]
NEW_POSITIONAL = ["entity_id", "name", "pay_area", "period", "pay_date", "code", "code_text", "number", "amount"]


def starts_with_utf16_bom(content: Column) -> Column:
    return F.hex(F.substring(content, 1, 2)) == F.lit("FFFE")


def detected_encoding(content: Column) -> Column:
    """'utf-16le' for a FF FE byte-order mark, or no mark but a NUL byte early on; else 'utf-8'."""
    head = F.hex(F.substring(content, 1, SNIFF_BYTES))
    # A NUL byte is a '00' pair at an even hex offset.
    has_nul = F.regexp_like(head, F.lit("^(..)*?00"))
    return F.when(starts_with_utf16_bom(content) | has_nul, F.lit(UTF16LE)).otherwise(F.lit(UTF8))


def utf16_body(content: Column) -> Column:
    """The bytes after a FF FE mark, for UTF-16LE files only (null otherwise)."""
    return F.when(starts_with_utf16_bom(content), F.substring(content, F.lit(3), F.length(content)))


def decoded(content: Column) -> Column:
    """``struct<text, strict>``: UTF-16LE after a FF FE mark (mark dropped), else UTF-8.

    Undecodable bytes are dropped; ``strict`` is false when any were.  UTF-8
    decoding stays in the JVM; only UTF-16 bodies visit the Arrow helper.
    """
    body16 = utf16le_body(utf16_body(content))
    repaired = F.make_valid_utf8(content.cast("string"))
    body8 = F.regexp_replace(repaired, "\ufffd", "")
    strict8 = F.is_valid_utf8(content.cast("string"))
    return F.when(
        starts_with_utf16_bom(content), F.struct(body16["text"].alias("text"), body16["strict"].alias("strict"))
    ).otherwise(F.struct(body8.alias("text"), strict8.alias("strict")))


def decoded_text(content: Column) -> Column:
    """Text of a file: UTF-16LE after a FF FE mark (mark dropped), else UTF-8 with bad bytes dropped."""
    return decoded(content)["text"]


def marked_text(content: Column) -> Column:
    """Text of a file with ``BAD`` wherever bytes can't be decoded, in the line that they stand in."""
    raw = F.replace(content.cast("string"), F.lit(BAD), F.lit(OWN_MARK))
    text = F.when(starts_with_utf16_bom(content), marked_utf16le(utf16_body(content))).otherwise(F.make_valid_utf8(raw))
    # Without the bad bytes between them, these two end a line together.
    return F.regexp_replace(text, f"\r({BAD}+)\n", "$1\r\n")


def file_lines(files: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """``file_name, lines`` (array of the file's lines) plus ``extra`` columns; splits at CRLF or LF."""
    keep = [c for c in (extra or []) if c != "file_name"]
    return files.select(
        "file_name",
        *keep,
        F.split(decoded_text(F.col("content")), LINE_BREAK, -1).alias("lines"),
    )


def text_files(files: DataFrame, system: str | None = None) -> DataFrame:
    """The ``.txt`` rows of ``export_files``, optionally of one source system."""
    kept = files.where(F.lower(F.col("file_name")).endswith(".txt"))
    if system is not None:
        kept = kept.where(F.col("source_system") == F.lit(system))
    return kept


def explode_lines(lined: DataFrame, keep: list[str]) -> DataFrame:
    """One row per physical line: ``keep`` columns, ``line_no`` (1-based) and ``line``."""
    return lined.select(*keep, F.posexplode("lines").alias("pos", "line")).select(
        *keep, (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def scan_headed(files: DataFrame, names: list[str], delimiter: str = TAB) -> DataFrame:
    """Headed delimited files by header position, values untrimmed.

    Line 1 is the header; blank lines and lines with more fields than the
    header are skipped; shorter lines are padded with null.  A header line
    repeated mid-file is an ordinary row.
    """
    lined = file_lines(files).select(
        "file_name",
        "lines",
        F.size(F.split(F.get(F.col("lines"), 0), re.escape(delimiter), -1)).alias("n_header"),
    )
    rows = explode_lines(lined, ["file_name", "n_header"]).where((F.col("line_no") > 1) & ~blank("line"))
    fields = F.split(F.col("line"), re.escape(delimiter), -1)
    parsed = rows.select("file_name", "line_no", "n_header", fields.alias("f")).where(F.size("f") <= F.col("n_header"))
    return parsed.select(
        "file_name", "line_no", *[F.get(F.col("f"), i).alias(name) for i, name in enumerate(names)]
    )


def scan_delimited(files: DataFrame, delimiter: str = TAB) -> DataFrame:
    """New-system UTF-8 text files (no FF FE mark) as all-text rows with file and line position."""
    utf8 = text_files(files, "new").where(~starts_with_utf16_bom(F.col("content")))
    return scan_headed(utf8, NEW_COLUMNS, delimiter)


def scan_utf16(files: DataFrame) -> DataFrame:
    """New-system UTF-16LE text files with a FF FE mark as all-text rows; no BOM reaches a name."""
    utf16 = text_files(files, "new").where(starts_with_utf16_bom(F.col("content")))
    return scan_headed(utf16, NEW_COLUMNS)


def scan_positional(files: DataFrame, names: list[str], extra: list[str] | None = None) -> DataFrame:
    """Text files by field position into ``names``: trimmed, missing positions '' and never null.

    The first line, blank lines and later lines whose first field is the
    ``Pers.No.`` label are skipped; extra fields are ignored.
    """
    keep = ["file_name", *(extra or [])]
    rows = explode_lines(file_lines(files, keep), keep)
    # Replacement characters are dropped whatever the encoding.
    fields = F.split(F.translate(F.col("line"), "\ufffd", ""), TAB, -1)
    parsed = rows.select(*keep, "line_no", fields.alias("f")).where(
        (F.col("line_no") > 1)
        & ~blank(F.array_join(F.col("f"), ""))
        & (clean_text(F.get(F.col("f"), 0)) != F.lit(LEGACY_LABELS[0]))
    )
    return parsed.select(
        *keep, "line_no", *[clean_text(F.get(F.col("f"), i)).alias(name) for i, name in enumerate(names)]
    )


def scan_positional_legacy(files: DataFrame) -> DataFrame:
    """Legacy text files, any encoding, by position into the canonical fields."""
    return scan_positional(text_files(files, "legacy"), LEGACY_POSITIONAL)


def label_position(header: Column, label: str) -> Column:
    """0-based position of ``label`` in a header array (trimmed labels), or null."""
    pos = F.array_position(F.transform(header, lambda h: trim_edges(h)), F.lit(label))
    return F.when(pos > 0, pos - 1)


def scan_by_labels(
    files: DataFrame,
    labels: dict[str, str],
    extra: list[str] | None = None,
    drop_header_lines: bool = True,
    delimiter: str = TAB,
) -> DataFrame:
    """Headed files read by header label: each ``label -> column`` located per file.

    The header rules of :func:`scan_headed` apply; with ``drop_header_lines``
    lines equal to the header are dropped too.  A label missing from a file
    gives null.  ``delimiter`` is plain text of any length.
    """
    keep = ["file_name", *(extra or [])]
    separator = re.escape(delimiter)
    lined = file_lines(files, keep)
    header_line = F.get(F.col("lines"), 0)
    header = F.split(header_line, separator, -1)
    located = lined.select(
        *keep,
        "lines",
        header_line.alias("header_line"),
        F.size(header).alias("n_header"),
        *[label_position(header, label).alias(f"_at_{i}") for i, label in enumerate(labels)],
    )
    at_cols = [f"_at_{i}" for i in range(len(labels))]
    rows = explode_lines(located, [*keep, "header_line", "n_header", *at_cols])
    kept = rows.where((F.col("line_no") > 1) & ~blank("line"))
    if drop_header_lines:
        kept = kept.where(F.col("line") != F.col("header_line"))
    fields = F.split(F.col("line"), separator, -1)
    parsed = kept.select(*keep, "line_no", *at_cols, "n_header", fields.alias("f")).where(
        F.size("f") <= F.col("n_header")
    )
    return parsed.select(
        *keep,
        "line_no",
        *[F.get(F.col("f"), F.col(at)).alias(name) for at, name in zip(at_cols, labels.values())],
    )


def first_deliveries(files: DataFrame) -> DataFrame:
    """Files whose bytes were not delivered before: per SHA-256 the earliest ``received_at`` (then name).

    Only file metadata is grouped; the file contents stay where they are and
    are filtered by a semi join on the unique file name.
    """
    meta = files.select("file_name", "received_at", F.sha2(F.col("content"), 256).alias("sha256"))
    first = meta.groupBy("sha256").agg(F.min(F.struct("received_at", "file_name")).alias("first"))
    names = first.select(F.col("first.file_name").alias("file_name"))
    return files.join(names, "file_name", "left_semi")


def load_audit(files: DataFrame) -> DataFrame:
    """Per text file what became of every physical line: each is counted under the first rule that fits.

    The header line, lines of white space, repeated headers, lines with more
    fields than the header, and kept lines add up to ``physical_lines``.
    ``repaired_lines`` lost undecodable bytes; ``unread_amounts`` are kept lines
    whose amount is neither blank nor a number that totals can hold.
    """
    clean = lambda line: F.translate(line, BAD, "")
    texts = text_files(files).select(
        "file_name", "source_system", F.split(marked_text(F.col("content")), LINE_BREAK, -1).alias("lines")
    )
    ended = F.when(F.element_at("lines", -1) == "", F.slice("lines", 1, F.size("lines") - 1)).otherwise(F.col("lines"))
    # The header is read before the lines become rows: no row may carry its whole file.
    header = F.split(F.col("header"), TAB, -1)
    headed = texts.select("file_name", "source_system", ended.alias("lines"), clean(F.get(F.col("lines"), 0)).alias("header")).select(
        "file_name", "source_system", "lines", "header", F.size(header).alias("n_header"), label_position(header, "Amount").alias("at")
    )
    rows = headed.select("file_name", "source_system", "header", "n_header", "at", F.posexplode_outer("lines").alias("pos", "marked"))
    fate = (
        F.when(F.col("pos") == 0, "header_lines").when(blank("line"), "blank_lines").when(F.col("line") == F.col("header"), "repeated_headers")
        .when(F.size("fields") > F.col("n_header"), "long_lines").otherwise("kept_lines")
    )
    judged = rows.withColumn("line", clean(F.col("marked"))).withColumn("fields", F.split(F.col("line"), TAB, -1)).select(
        "file_name", "source_system", "pos", F.when(F.col("pos").isNotNull(), fate).alias("fate"),
        F.contains("marked", F.lit(BAD)).alias("repaired"), F.get("fields", F.col("at")).alias("amount"),
    )
    unread = (F.col("fate") == "kept_lines") & ~blank("amount") & amount_value("amount", default=None).isNull()
    fates = ["header_lines", "blank_lines", "repeated_headers", "long_lines", "kept_lines"]
    return judged.groupBy("file_name", "source_system").agg(
        F.count("pos").alias("physical_lines"),
        *[F.count_if(F.col("fate") == name).alias(name) for name in fates],
        F.count_if("repaired").alias("repaired_lines"),
        F.count_if(unread).alias("unread_amounts"),
    )


# A parsed dataset document: column order in the metadata, records as label -> text.
JSON_DOCUMENT_SCHEMA = "metadata struct<columns: array<string>>, data array<map<string,string>>"


def scan_json_dataset(files: DataFrame, labels: list[str] = LEGACY_LABELS) -> DataFrame:
    """Dataset documents ``{metadata, data}``: one row per record, in array order (``row_seq`` from 0).

    A record missing a label gives null; values keep their text.  A document is
    parsed inside its own row, so only the explode fans it out.
    """
    docs = files.where(F.col("source_system") == F.lit("dataset")).select(
        "file_name", F.from_json(decoded_text(F.col("content")), JSON_DOCUMENT_SCHEMA).alias("doc")
    )
    records = docs.select("file_name", F.posexplode("doc.data").alias("row_seq", "rec"))
    return records.select(
        "file_name",
        F.col("row_seq").cast("bigint").alias("row_seq"),
        *[F.col("rec")[label].alias(LABEL_COLUMNS[label]) for label in labels],
    )


def scan_headed_lines(lines: DataFrame, names: list[str]) -> DataFrame:
    """:func:`scan_headed`'s rules over an already numbered ``file_name, line_no, line`` table.

    Works on the splittable output of :func:`twinledger.sources.files.numbered_lines`:
    each file's header width comes from its line 1 (one small row per file)
    and is joined back to the file's lines, so no file is gathered in one task.
    """
    widths = lines.where(F.col("line_no") == 1).select(
        "file_name", F.size(F.split(F.col("line"), TAB, -1)).alias("n_header")
    )
    body = lines.where((F.col("line_no") > 1) & ~blank("line")).join(widths, "file_name")
    parsed = body.select("file_name", "line_no", "n_header", F.split(F.col("line"), TAB, -1).alias("f")).where(
        F.size("f") <= F.col("n_header")
    )
    return parsed.select(
        "file_name", "line_no", *[F.get(F.col("f"), i).alias(name) for i, name in enumerate(names)]
    )
