"""Name pseudonymization: stable hash tokens or sequential numbers by first appearance.

Sequential numbering is global over file order, so distinct names are
ranked with the distributed numbering of :mod:`twinledger.operators.ranking`
(never an unpartitioned window), and tokens are joined back to the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.functions.amounts import amount_value
from twinledger.functions.text import clean_text, not_blank, trim_edges
from twinledger.functions.tokens import hash_token, sequence_token
from twinledger.operators.ranking import global_row_number
from twinledger.operators.totals import same_number
from twinledger.sources.tables import LEGACY_SYSTEM, NEW_SYSTEM


def hash_names(name: Column, digits: int = 8, salt: str = "") -> Column:
    """Token of a name; blank or white-space-only names keep their value, null stays null."""
    trimmed = trim_edges(name)
    return F.when(not_blank(name), hash_token(trimmed, digits, salt=salt)).otherwise(name)


def first_appearance_numbers(lines: DataFrame, order: list[str], start: int = 1) -> DataFrame:
    """``name, number``: distinct trimmed non-blank names numbered by first appearance in ``order``."""
    named = lines.select(trim_edges("emp_name").alias("name"), *order).where(not_blank("name"))
    firsts = named.groupBy("name").agg(F.min(F.struct(*order)).alias("first"))
    numbered = global_row_number(firsts, [F.col("first").asc(), F.col("name").asc()], "n")
    return numbered.select("name", (F.col("n") + F.lit(start - 1)).alias("number"))


def tokens_by_first_appearance(lines: DataFrame, order: list[str], mode: str = "simple") -> DataFrame:
    """``name, token`` map of sequential tokens."""
    numbers = first_appearance_numbers(lines, order)
    return numbers.select("name", sequence_token(F.col("number"), mode).alias("token"))


def apply_tokens(lines: DataFrame, token_map: DataFrame) -> DataFrame:
    """``lines`` with ``name_token``: the mapped token of the trimmed name, else the name as it was."""
    m = token_map.select(F.col("name").alias("_name"), F.col("token").alias("_token"))
    joined = lines.join(m, trim_edges(lines["emp_name"]) == F.col("_name"), "left")
    token = F.when(not_blank("emp_name"), F.col("_token")).otherwise(F.col("emp_name"))
    return joined.withColumn("name_token", token).drop("_name", "_token")


def extend_token_map(saved: DataFrame, lines: DataFrame, order: list[str], mode: str = "simple") -> DataFrame:
    """A saved ``name, token, number`` map plus numbers after its largest for names it lacks."""
    top = saved.agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    named = lines.select(trim_edges("emp_name").alias("name"), *order).where(not_blank("name"))
    fresh = named.join(saved.select("name"), "name", "left_anti")
    firsts = fresh.groupBy("name").agg(F.min(F.struct(*order)).alias("first"))
    numbered = global_row_number(firsts, [F.col("first").asc(), F.col("name").asc()], "n")
    added = numbered.select("name", (F.col("n") + F.lit(top)).alias("number"))
    added = added.select("name", sequence_token(F.col("number"), mode).alias("token"), "number")
    return saved.select("name", "token", "number").unionByName(added)


def pseudonym_audit(lines: DataFrame, digits: int = 8) -> DataFrame:
    """Per distinct non-blank trimmed name: token and replaced cells, with run totals on every row."""
    trimmed = lines.select(trim_edges("emp_name").alias("original"))
    per_name = (
        trimmed.where(not_blank("original"))
        .groupBy("original")
        .agg(F.count(F.lit(1)).alias("cells"))
        .withColumn("token", hash_token(F.col("original"), digits))
    )
    totals = lines.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(not_blank("emp_name")).alias("encoded_cells")
    ).first()
    distinct_names = per_name.count()
    return per_name.select(
        "original",
        "token",
        "cells",
        F.lit(totals["total_rows"]).cast("bigint").alias("total_rows"),
        F.lit(totals["encoded_cells"]).cast("bigint").alias("encoded_cells"),
        F.lit(distinct_names).cast("bigint").alias("distinct_names"),
    )


def person_tokens(legacy_lines: DataFrame, new_lines: DataFrame, id_map: DataFrame) -> DataFrame:
    """``system, pers_no, person_token``: one token per person of both systems, by first appearance, legacy lines first.

    A mapped legacy number is the person of its new number.  An unmapped one is
    a person of its own, even if a new number has the same digits.
    """
    first = F.min(F.struct("file_name", "line_no")).alias("first")
    numbers = lambda lines: lines.select(clean_text("pers_no").alias("pers_no"), "file_name", "line_no").where("pers_no != ''").groupBy("pers_no").agg(first)
    legacy = numbers(legacy_lines).join(id_map.select(F.col("legacy_pers_no").alias("pers_no"), "new_pers_no"), "pers_no", "left")
    legacy = legacy.select(F.lit(LEGACY_SYSTEM).alias("system"), "pers_no", F.col("new_pers_no").isNull().alias("alone"), F.coalesce("new_pers_no", "pers_no").alias("person"), "first")
    new = numbers(new_lines).select(F.lit(NEW_SYSTEM).alias("system"), "pers_no", F.lit(False).alias("alone"), F.col("pers_no").alias("person"), "first")
    both = legacy.unionByName(new)
    # "ECC" sorts before "ECP".
    persons = both.groupBy("alone", "person").agg(F.min(F.struct("system", "first")).alias("first"))
    numbered = global_row_number(persons, [F.col("first"), F.col("alone"), F.col("person")], "n")
    return both.join(numbered.select("alone", "person", "n"), ["alone", "person"]).select("system", "pers_no", sequence_token(F.col("n")).alias("person_token"))


def shareable_lines(legacy_lines: DataFrame, new_lines: DataFrame, tokens: DataFrame) -> DataFrame:
    """Both systems' pay lines with a person's token (from :func:`person_tokens`) in place of name and number; '' for blank numbers."""

    def side(lines: DataFrame, system: str) -> DataFrame:
        keys = tokens.where(F.col("system") == system).select(F.col("pers_no").alias("_key"), "person_token")
        return lines.join(keys, same_number(clean_text(lines["pers_no"]), keys["_key"]), "left").select(
            F.lit(system).alias("system"), "file_name", F.col("line_no").cast("bigint").alias("line_no"), F.coalesce("person_token", F.lit("")).alias("person_token"),
            clean_text("for_period").alias("period"), clean_text("wage_type").alias("wage_type"), amount_value("amount").alias("amount"),
        )

    return side(legacy_lines, LEGACY_SYSTEM).unionByName(side(new_lines, NEW_SYSTEM))
