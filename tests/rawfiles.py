"""Plain-Python readings of delivered export files, used as the expected side of ingest tests."""

from __future__ import annotations

import hashlib
import json
import re

import duckdb

LEGACY_COLUMNS = [
    "pers_no", "emp_name", "co_code", "pers_area", "pay_area", "for_period",
    "pay_date", "wage_type", "wage_type_text", "number", "amount",
]
NEW_COLUMNS = ["pers_no", "emp_name", "pay_area", "for_period", "pay_date", "wage_type", "wage_type_text", "number", "amount"]


def files(tables_dir: str) -> list[dict]:
    con = duckdb.connect()
    cur = con.execute(
        f"SELECT file_name, source_system, received_at, content FROM read_parquet('{tables_dir}/export_files.parquet')"
    )
    return [
        {"file_name": f, "source_system": s, "received_at": r, "content": bytes(c)} for f, s, r, c in cur.fetchall()
    ]


def text_of(content: bytes) -> str:
    if content[:2] == b"\xff\xfe":
        return content[2:].decode("utf-16-le", errors="ignore")
    return content.decode("utf-8", errors="ignore").replace("�", "")


def lines_of(content: bytes) -> list[str]:
    return re.split(r"\r?\n", text_of(content))


def is_txt(f: dict) -> bool:
    return f["file_name"].lower().endswith(".txt")


def headed_rows(f: dict, width: int) -> list[tuple]:
    """(file_name, line_no, fields...) by header position: untrimmed, padded with None."""
    lines = lines_of(f["content"])
    n_header = len(lines[0].split("\t"))
    out = []
    for i, line in enumerate(lines[1:], start=2):
        if not line.strip():
            continue
        fields = line.split("\t")
        if len(fields) > n_header:
            continue
        fields = (fields + [None] * width)[:width]
        out.append((f["file_name"], i, *fields))
    return out


def positional_rows(f: dict, width: int) -> list[tuple]:
    lines = lines_of(f["content"])
    out = []
    for i, line in enumerate(lines[1:], start=2):
        fields = [x.strip() for x in line.replace("\ufffd", "").split("\t")]
        if not "".join(fields).strip() or fields[0] == "Pers.No.":
            continue
        fields = (fields + [""] * width)[:width]
        out.append((f["file_name"], i, *fields))
    return out


def label_rows(f: dict, labels: list[str], drop_header_lines: bool) -> list[tuple]:
    lines = lines_of(f["content"])
    header = lines[0].split("\t")
    clean = [h.strip() for h in header]
    at = [clean.index(label) if label in clean else None for label in labels]
    out = []
    for i, line in enumerate(lines[1:], start=2):
        if not line.strip() or (drop_header_lines and line == lines[0]):
            continue
        fields = line.split("\t")
        if len(fields) > len(header):
            continue
        out.append((f["file_name"], i, *[fields[a] if a is not None and a < len(fields) else None for a in at]))
    return out


def first_deliveries(fs: list[dict]) -> list[dict]:
    best: dict[str, dict] = {}
    for f in fs:
        h = hashlib.sha256(f["content"]).hexdigest()
        if h not in best or (f["received_at"], f["file_name"]) < (best[h]["received_at"], best[h]["file_name"]):
            best[h] = f
    return list(best.values())


def json_rows(f: dict) -> list[tuple]:
    labels = [
        "Pers.No.", "Last name First name", "CoCd", "PA", "PY Area, FP", "For-period",
        "Pmt date", "WT", "Wage Type Long Text", "Number", "Amount",
    ]
    doc = json.loads(text_of(f["content"]))
    out = []
    for i, rec in enumerate(doc["data"]):
        vals = []
        for label in labels:
            v = rec.get(label)
            vals.append(None if v is None else (v if isinstance(v, str) else json.dumps(v)))
        out.append((f["file_name"], i, *vals))
    return out
