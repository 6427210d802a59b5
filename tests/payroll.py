"""Plain-Python readings of the payroll tables, for comparison with Spark's results."""

from __future__ import annotations

import re
from decimal import Decimal

import duckdb

AMOUNT = re.compile(r"[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})")


def table(tables_dir: str, name: str) -> list[dict]:
    found = duckdb.sql(f"SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return [dict(zip(found.columns, row)) for row in found.fetchall()]


def clean(text: str | None) -> str:
    return (text or "").strip()


def amount(text: str | None) -> Decimal:
    text = "".join((text or "").split()).replace(",", "")
    negative = text.startswith("(") and text.endswith(")") or text.endswith("-")
    body = text[1:-1] if text.startswith("(") and text.endswith(")") else text.removesuffix("-")
    if not AMOUNT.fullmatch(body) or abs(Decimal(body)) >= 10**16:
        return Decimal(0)
    return -Decimal(body) if negative else Decimal(body)


def winners(tables_dir: str) -> dict[str, str]:
    rows = sorted(table(tables_dir, "pers_map"), key=lambda r: r["row_no"])
    return {clean(r["legacy_pers_no"]): clean(r["new_pers_no"]) for r in rows if clean(r["legacy_pers_no"]) and clean(r["new_pers_no"])}


def pay(tables_dir: str) -> list[tuple]:
    """(system, file, line, new number, wage type, period, amount) of every line with a new number."""
    ids, out = winners(tables_dir), []
    for system, name in (("ECC", "legacy_lines"), ("ECP", "new_lines")):
        for r in table(tables_dir, name):
            number = clean(r["pers_no"])
            if system == "ECP" or number in ids:
                person = number if system == "ECP" else ids[number]
                out.append((system, r["file_name"], r["line_no"], person, clean(r["wage_type"]), clean(r["for_period"]), amount(r["amount"])))
    return out
