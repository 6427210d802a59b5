"""Column mapping from a mapping sheet: renames, type overrides and derived columns.

The sheet is configuration (a few dozen rows), read once on the driver to
build Column expressions; the data itself never leaves the executors.
Derived expressions are Spark SQL text evaluated with ``F.expr``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.functions.amounts import amount_value, parse_decimal_text
from twinledger.functions.text import trim_edges


# Holds any amount that people write, also those that totals can't.
WIDE = "decimal(38,2)"


@dataclass(frozen=True)
class ColumnRule:
    source: str
    target: str
    dtype: str


def side_rules(sheet: DataFrame, side: str) -> list[ColumnRule]:
    """Rename and type rules of one side (side compared trimmed, any case), in sheet order."""
    rows = (
        sheet.where(F.upper(trim_edges("side")) == F.lit(side.upper()))
        .where(F.col("source_column").isNotNull())
        .select(
            trim_edges("source_column").alias("source"),
            trim_edges("canonical_column").alias("target"),
            F.lower(F.coalesce(trim_edges("dtype"), F.lit(""))).alias("dtype"),
            "row_no",
        )
        .orderBy("row_no")
        .collect()
    )
    return [ColumnRule(r["source"], r["target"], r["dtype"]) for r in rows]


def derived_specs(sheet: DataFrame) -> list[tuple[str, str]]:
    """``(name, expression)`` of the sheet's derived columns, in sheet order."""
    rows = (
        sheet.where(F.col("derived_expr").isNotNull())
        .select(trim_edges("canonical_column").alias("name"), F.col("derived_expr").alias("expr"), "row_no")
        .orderBy("row_no")
        .collect()
    )
    return [(r["name"], r["expr"]) for r in rows]


def typed(value: Column, dtype: str) -> Column:
    """Apply a sheet type: 'int64' whole numbers, 'float64' plain decimals, anything else unchanged."""
    if dtype == "int64":
        text = trim_edges(value)
        return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
    if dtype == "float64":
        return parse_decimal_text(F.regexp_replace(value, ",", ""))
    return value


def apply_mapping(rows: DataFrame, rules: list[ColumnRule], keep: list[str]) -> DataFrame:
    """``keep`` columns plus each rule's source column renamed and typed; other columns dropped."""
    missing = [r.source for r in rules if r.source not in rows.columns]
    if missing:
        raise ValueError(f"mapped columns {missing} are not in the input")
    return rows.select(*keep, *[typed(F.col(f"`{r.source}`"), r.dtype).alias(r.target) for r in rules])


def add_derived_columns(df: DataFrame, specs: list[tuple[str, str]]) -> DataFrame:
    """Evaluate each ``(name, expression)`` per row, in order, so later ones may use earlier ones."""
    out = df
    for name, expr in specs:
        out = out.withColumn(name, F.expr(expr))
    return out


def equal_as(dtypes: dict[str, str]) -> Callable[[str, Column, Column], Column]:
    """Equality of texts by the sheet's types: amounts of number columns by value, all else as exact text."""

    def equal(name: str, a: Column, b: Column) -> Column:
        same = a.eqNullSafe(b)
        if dtypes.get(name) not in ("int64", "float64"):
            return same
        return same | F.coalesce(amount_value(a, default=None, dtype=WIDE) == amount_value(b, default=None, dtype=WIDE), F.lit(False))

    return equal
