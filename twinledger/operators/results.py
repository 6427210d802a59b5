"""Ordering, paging and filtering of a stored or computed reconciliation result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.operators.ranking import global_row_number, page_bounds, take_positions

DEFAULT_RESULT_SORT = [("ecp_id", "asc"), ("wage_category", "asc"), ("ecc_amount", "desc"), ("ecp_amount", "desc")]
RESULT_KEY = ("ecp_id", "wage_type")


def sort_columns(
    columns: list[str], sort: list[tuple[str, str]] | None, key: tuple[str, ...] = RESULT_KEY
) -> list[Column]:
    """Validated sort expressions, completed by the key so the order is total.

    Names are checked against ``columns`` before any job runs; ascending puts
    nulls first, descending nulls last.
    """
    spec = list(DEFAULT_RESULT_SORT if sort is None else sort)
    order: list[Column] = []
    for name, direction in spec:
        if name not in columns:
            raise ValueError(f"unknown sort column {name!r}; expected one of {columns}")
        d = direction.lower()
        if d not in ("asc", "desc"):
            raise ValueError(f"sort direction must be 'asc' or 'desc', got {direction!r}")
        order.append(F.col(name).asc_nulls_first() if d == "asc" else F.col(name).desc_nulls_last())
    order.extend(F.col(k).asc_nulls_first() for k in key)
    return order


def filter_results(results: DataFrame, status: str) -> DataFrame:
    """Rows with one status plus ``n_status``, their count (pruned to one partition when stored)."""
    kept = results.where(F.col("status") == F.lit(status))
    n = kept.count()
    return kept.withColumn("n_status", F.lit(n).cast("bigint"))


def sort_results(results: DataFrame, sort: list[tuple[str, str]] | None = None) -> DataFrame:
    """Every row with ``sort_pos``, its 1-based position in the caller's order."""
    order = sort_columns(results.columns, sort)
    numbered = global_row_number(results, order, "sort_pos")
    return numbered.select("sort_pos", *results.columns)


def page_figures(total: int, size: int, page: int) -> dict[str, object]:
    pages = -(-total // size) if total else 0
    return {"total": total, "total_pages": pages, "has_next": page < pages, "has_prev": page > 1}


def result_page(
    results: DataFrame,
    status: str | None = None,
    sort: list[tuple[str, str]] | None = None,
    page: int = 1,
    page_size: int = 100,
) -> DataFrame:
    """One page of the (optionally status-filtered) result with ``row_pos`` and paging figures."""
    if not 10 <= page_size <= 1000:
        raise ValueError("page_size must be between 10 and 1000")
    order = sort_columns(results.columns, sort)
    first, _ = page_bounds(page, page_size)
    kept = results if status is None else results.where(F.col("status") == F.lit(status))
    total = kept.count()
    figures = page_figures(total, page_size, page)
    rows = take_positions(kept, order, first, page_size, "row_pos")
    return rows.select(
        "row_pos",
        *results.columns,
        F.lit(total).cast("bigint").alias("total_rows"),
        F.lit(figures["total_pages"]).cast("bigint").alias("total_pages"),
        F.lit(figures["has_next"]).alias("has_next"),
        F.lit(figures["has_prev"]).alias("has_prev"),
    )
