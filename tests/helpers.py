"""Comparison of Spark results with DuckDB reference SQL, as order-insensitive multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from twinledger.plans import reference_sql

TABLES = ["legacy_lines", "new_lines", "pers_map", "wage_types", "export_files", "mapping_sheet"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def sql_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_matches_sql(df, tables_dir: str, name: str, sql: str | None = None) -> None:
    """The Spark result equals the reference SQL's result: same columns, same rows (any order)."""
    cols, expected = sql_rows(tables_dir, sql or reference_sql.text(name))
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    got = Counter(norm(tuple(r)) for r in df.collect())
    want = Counter(norm(tuple(r)) for r in expected)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{name}: {sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}"
        )
