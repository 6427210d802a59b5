"""Checks of a payroll migration: where money went between the two systems, and what the id map gets wrong.

Lines are summed or made distinct per legacy number before they meet the id
map, so an account with a large share of all lines is a few rows by then.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinledger.functions.amounts import AMOUNT_TYPE, amount_value
from twinledger.functions.text import WHITE_SPACE_CHARS, clean_text, not_blank, trim_edges
from twinledger.operators.ranking import group_row_number
from twinledger.operators.totals import TOTAL_TYPE, UNCATEGORIZED, category_of, map_ids, status_column
from twinledger.sources.tables import LEGACY_SYSTEM, NEW_SYSTEM

PERIOD_KEYS = ["ecp_id", "wage_type", "period"]


def pay_of(lines: DataFrame, *extra: str) -> DataFrame:
    """``pers_no, wage_type, period`` as clean text (null as '') and the amount value ``v``."""
    return lines.select(
        *extra,
        clean_text("pers_no").alias("pers_no"),
        clean_text("wage_type").alias("wage_type"),
        clean_text("for_period").alias("period"),
        amount_value("amount").alias("v"),
    )


def in_new_numbers(legacy: DataFrame, id_map: DataFrame) -> DataFrame:
    """Rows of legacy numbers with ``ecp_id`` in place of ``pers_no``; those without a mapping are dropped."""
    return map_ids(legacy, id_map).drop("pers_no").withColumnRenamed("new_pers_no", "ecp_id")


def reconcile_by_period(legacy_lines: DataFrame, new_lines: DataFrame, id_map: DataFrame, catalog: DataFrame) -> DataFrame:
    """Both systems' totals per new number, wage type and the period that a line is for.

    Gaps of different periods can't cancel out here, as they can in totals over
    all periods.  Every line counts; a side without lines has 0.
    """
    legacy = pay_of(legacy_lines).groupBy("pers_no", "wage_type", "period").agg(F.sum("v").alias("ecc"))
    legacy = in_new_numbers(legacy, id_map).select(*PERIOD_KEYS, "ecc", F.lit(None).cast(AMOUNT_TYPE).alias("ecp"))
    new = pay_of(new_lines).select(F.col("pers_no").alias("ecp_id"), "wage_type", "period", F.lit(None).cast(TOTAL_TYPE).alias("ecc"), F.col("v").alias("ecp"))
    total = lambda side: F.coalesce(F.sum(side), F.lit(0)).cast(AMOUNT_TYPE)
    sums = legacy.unionByName(new).groupBy(*PERIOD_KEYS).agg(total("ecc").alias("ecc_amount"), total("ecp").alias("ecp_amount"))
    ecc, ecp = F.col("ecc_amount"), F.col("ecp_amount")
    return sums.join(category_of(catalog), "wage_type", "left").select(
        *PERIOD_KEYS,
        F.coalesce("wage_category", F.lit(UNCATEGORIZED)).alias("wage_category"),
        "ecc_amount",
        "ecp_amount",
        (ecp - ecc).cast(AMOUNT_TYPE).alias("difference"),
        status_column(ecc, ecp, F.lit(True), F.lit(True)).alias("status"),
    )


def open_lines(legacy_lines: DataFrame, new_lines: DataFrame, id_map: DataFrame) -> DataFrame:
    """The lines of either system that no line of the other one clears.

    Lines of one person, wage type, period and amount clear each other one to
    one; of the side that has more, the last ones by file and line stay open.
    Per person, wage type and period they add up to the difference of totals.
    """
    place = ["file_name", "line_no"]
    columns = ["system", *place, *PERIOD_KEYS, "v"]
    legacy = in_new_numbers(pay_of(legacy_lines, *place), id_map).withColumn("system", F.lit(LEGACY_SYSTEM))
    new = pay_of(new_lines, *place).withColumnRenamed("pers_no", "ecp_id").withColumn("system", F.lit(NEW_SYSTEM))
    both = legacy.select(*columns).unionByName(new.select(*columns))
    more = F.sum(F.when(F.col("system") == LEGACY_SYSTEM, 1).otherwise(-1))
    surplus = both.groupBy(*PERIOD_KEYS, "v").agg(more.alias("more")).where("more != 0")
    surplus = surplus.withColumn("system", F.when(F.col("more") > 0, LEGACY_SYSTEM).otherwise(NEW_SYSTEM))
    last = Window.partitionBy(*PERIOD_KEYS, "v").orderBy(*[F.desc_nulls_last(c) for c in place])
    ranked = both.join(surplus, [*PERIOD_KEYS, "v", "system"]).withColumn("_from_end", F.row_number().over(last))
    return ranked.where(F.col("_from_end") <= F.abs("more")).select(*columns[:-1], F.col("v").alias("amount"))


def recoded_wage_types(legacy_lines: DataFrame, new_lines: DataFrame, id_map: DataFrame) -> DataFrame:
    """Wage types that the new system books under another code, with the number of cases.

    A case is a person's amount in a period that stands under one code on the
    legacy side only, and under one other code on the new side only.  ``share``
    is a pair's part of all cases of its legacy code.
    """
    usable = lambda lines: lines.where(not_blank("pers_no") & not_blank("for_period") & not_blank("wage_type"))
    distinct = lambda lines: pay_of(usable(lines)).where("v != 0").distinct()
    legacy = in_new_numbers(distinct(legacy_lines), id_map).withColumn("legacy", F.lit(True))
    new = distinct(new_lines).withColumnRenamed("pers_no", "ecp_id").withColumn("legacy", F.lit(False))
    codes = legacy.unionByName(new).groupBy("ecp_id", "period", "v", "wage_type").agg(
        F.bool_and("legacy").alias("legacy_only"), F.bool_or("legacy").alias("on_legacy")
    )
    only = {"legacy": F.when(F.col("legacy_only"), F.col("wage_type")), "new": F.when(~F.col("on_legacy"), F.col("wage_type"))}
    sides = [e for name, code in only.items() for e in (F.count(code).alias(f"n_{name}"), F.min(code).alias(f"{name}_code"))]
    cases = codes.groupBy("ecp_id", "period", "v").agg(*sides).where("n_legacy = 1 and n_new = 1")
    persons = cases.groupBy("legacy_code", "new_code", "ecp_id").agg(F.count("*").alias("cases"))
    pairs = persons.groupBy("legacy_code", "new_code").agg(F.sum("cases").alias("cases"), F.count("*").alias("persons"))
    share = F.col("cases") / F.sum("cases").over(Window.partitionBy("legacy_code"))
    return pairs.select("legacy_code", "new_code", "cases", "persons", share.alias("share"))


def delivery_changes(lines: DataFrame, id_map: DataFrame, since: datetime | None) -> DataFrame:
    """What the files received at ``since`` or later changed in the totals per person and wage type.

    ``lines`` has ``source_system, received_at, pers_no, wage_type, amount``,
    where a file that repeats an earlier one's bytes has no lines.  One pass
    sums both states.
    """
    early = F.col("received_at") < F.lit(since).cast("timestamp")
    state = lines.select(
        "source_system", trim_edges("pers_no").alias("pers_no"), trim_edges("wage_type").alias("wage_type"),
        amount_value("amount").alias("v"), F.coalesce(early, F.lit(False)).alias("early"),
    )
    sums = [F.sum("v").alias("after"), F.sum(F.when(F.col("early"), F.col("v"))).alias("before"), F.count_if("early").alias("lines_before")]
    sums = state.groupBy("source_system", "pers_no", "wage_type").agg(*sums)
    legacy = in_new_numbers(sums.where("source_system = 'legacy'"), id_map)
    both = legacy.unionByName(sums.where("source_system = 'new'").withColumnRenamed("pers_no", "ecp_id"))
    side = lambda system, name: F.coalesce(F.sum(F.when(F.col("source_system") == system, F.col(name))), F.lit(0)).cast(AMOUNT_TYPE)
    totals = both.groupBy("ecp_id", "wage_type").agg(
        *[side(system, name).alias(f"{system}_{name}") for system in ("legacy", "new") for name in ("before", "after")],
        (F.sum("lines_before") > 0).alias("known"),
    )

    def shown(name: str) -> tuple[Column, Column]:
        ecc, ecp = F.col(f"legacy_{name}"), F.col(f"new_{name}")
        return (ecp - ecc).cast(AMOUNT_TYPE), status_column(ecc, ecp, F.lit(True), F.lit(True))

    (was, status_was), (now, status_now) = shown("before"), shown("after")
    same = (F.col("legacy_before") == F.col("legacy_after")) & (F.col("new_before") == F.col("new_after"))
    change = (
        F.when(~F.col("known"), "new").when(same, "unchanged").when((now == 0) & (was != 0), "resolved")
        .when((was == 0) & (now != 0), "opened").otherwise("changed")
    )
    return totals.select(
        "ecp_id", "wage_type", F.when(F.col("known"), was).alias("difference_before"), now.alias("difference_after"),
        F.when(F.col("known"), status_was).alias("status_before"), status_now.alias("status_after"), change.alias("change"),
    )


def mapping_conflicts(pers_map: DataFrame) -> DataFrame:
    """Contradictions of the id map: ``conflict, row_no, legacy_pers_no, new_pers_no, winner_row_no``.

    ``several_new``: rows of a legacy number that name different new numbers.
    ``several_legacy``: winning rows of different legacy numbers that name one
    new number.  ``blank``: rows without one of the numbers.  ``winner_row_no``
    is the row that counts.
    """
    rows = pers_map.select("row_no", clean_text("legacy_pers_no").alias("legacy_pers_no"), clean_text("new_pers_no").alias("new_pers_no"))
    usable = (F.col("legacy_pers_no") != "") & (F.col("new_pers_no") != "")
    winners = rows.where(usable).groupBy("legacy_pers_no").agg(
        F.max("row_no").alias("winner_row_no"), F.max_by("new_pers_no", "row_no").alias("winner"),
        (F.min("new_pers_no") != F.max("new_pers_no")).alias("several"),
    )
    several_new = rows.where(usable).join(winners.where("several").select("legacy_pers_no", "winner_row_no"), "legacy_pers_no")
    blanks = rows.where(~usable).join(winners.select("legacy_pers_no", "winner_row_no"), "legacy_pers_no", "left")
    claims = winners.select(F.col("winner_row_no").alias("row_no"), "legacy_pers_no", F.col("winner").alias("new_pers_no"))
    claimed = claims.groupBy("new_pers_no").agg(F.max("row_no").alias("winner_row_no"), F.count("*").alias("n")).where("n > 1").drop("n")
    found = {"several_new": several_new, "several_legacy": claims.join(claimed, "new_pers_no"), "blank": blanks}
    columns = ["row_no", "legacy_pers_no", "new_pers_no", "winner_row_no"]
    parts = [df.select(F.lit(name).alias("conflict"), *columns) for name, df in found.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def plain_name(c: str) -> Column:
    """A name without edge white space, with single spaces, in lower case."""
    spaced = F.translate(F.col(c), WHITE_SPACE_CHARS, " " * len(WHITE_SPACE_CHARS))
    return F.lower(F.trim(F.regexp_replace(spaced, " +", " ")))


def suggest_mappings(legacy_lines: DataFrame, new_lines: DataFrame, id_map: DataFrame) -> DataFrame:
    """New numbers that could belong to the legacy persons without a mapping: those with the same name.

    ``shared_pay`` counts the pay (period, wage type and amount) that both have;
    ``place`` ranks a person's candidates by it.  Pay is matched within a
    name, so a name that very many persons have costs no more than the matches
    it has.
    """
    named = lambda lines: lines.where(not_blank("pers_no")).withColumn("name", plain_name("emp_name")).where("name != ''")
    mapped = id_map.select(F.col("legacy_pers_no").alias("pers_no"))
    legacy = named(legacy_lines.withColumn("pers_no", trim_edges("pers_no"))).join(mapped, "pers_no", "left_anti")
    new = named(new_lines)
    persons = lambda lines, number: lines.select("name", trim_edges("pers_no").alias(number)).distinct()
    pairs = persons(legacy, "legacy_pers_no").join(persons(new, "new_pers_no"), "name").drop("name").distinct()
    # A person's pay counts under every name that the person has.
    pay = lambda lines: pay_of(lines).where("v != 0").distinct()
    facts = ["name", "period", "wage_type", "v"]
    of_names = lambda lines, all_lines, number: persons(lines, number).join(pay(all_lines).withColumnRenamed("pers_no", number), number)
    shared = of_names(legacy, legacy_lines, "legacy_pers_no").join(of_names(new, new_lines, "new_pers_no"), facts)
    counts = shared.drop("name").distinct().groupBy("legacy_pers_no", "new_pers_no").agg(F.count("*").alias("shared_pay"))
    taken = id_map.select("new_pers_no").distinct().withColumn("taken", F.lit(True))
    found = pairs.join(counts, ["legacy_pers_no", "new_pers_no"], "left").join(taken, "new_pers_no", "left").select(
        "legacy_pers_no", "new_pers_no", F.coalesce("shared_pay", F.lit(0)).cast("bigint").alias("shared_pay"),
        F.coalesce("taken", F.lit(False)).alias("already_mapped"),
    )
    order = Window.partitionBy("legacy_pers_no").orderBy(F.desc("shared_pay"), "new_pers_no")
    return found.withColumn("place", F.row_number().over(order).cast("bigint"))


FACTS = ["period", "wage_type", "v"]


def doubtful_mappings(legacy_lines: DataFrame, new_lines: DataFrame, id_map: DataFrame) -> DataFrame:
    """Mapped legacy numbers that have more pay lines in common with another new number than with their own.

    A pay line is a distinct period, wage type and amount.  Of a person's lines,
    let n be those that any new number has, and s those that the mapped one has.
    A number that shares more than s must have one of any n - s of them.  So
    candidates are searched by the rarest n - s lines only: persons whose other
    lines nobody has need no search, and pay that very many persons have is
    hardly ever looked up.
    """
    distinct = lambda lines: pay_of(lines).where("v != 0 and pers_no != ''").distinct()
    new = distinct(new_lines).withColumnRenamed("pers_no", "other").checkpoint()
    holders = new.groupBy(*FACTS).agg(F.count("*").alias("holders"))
    own = new.select(F.col("other").alias("new_pers_no"), *FACTS, F.lit(1).alias("own"))
    legacy = map_ids(distinct(legacy_lines), id_map).withColumnRenamed("pers_no", "legacy_pers_no")
    legacy = legacy.join(own, ["new_pers_no", *FACTS], "left").join(holders, FACTS, "left")
    legacy = legacy.select("legacy_pers_no", "new_pers_no", *FACTS, "own", F.coalesce("holders", F.lit(0)).alias("holders")).checkpoint()

    persons = legacy.groupBy("legacy_pers_no", F.col("new_pers_no").alias("mapped_pers_no")).agg(
        F.count("own").alias("mapped_shared"), F.count("*").alias("pay_lines"), (F.count_if(F.col("holders") > 0) - F.count("own")).alias("elsewhere")
    )
    held = legacy.where("holders > 0")
    lines = held.select("legacy_pers_no", *FACTS, "holders").join(persons.where("elsewhere > 0"), "legacy_pers_no")
    rare = group_row_number(lines, ["legacy_pers_no"], [F.col(c) for c in ("holders", *FACTS)], "place")
    rare = rare.where("place <= elsewhere")
    sizes = new.groupBy("other").agg(F.count("*").alias("n"))
    pairs = rare.join(new, FACTS).select("legacy_pers_no", "other", "pay_lines", "mapped_shared").distinct()
    pairs = pairs.join(sizes, "other").where("n > mapped_shared").select("legacy_pers_no", "other", (F.col("n") < F.col("pay_lines")).alias("fewer")).checkpoint()

    # Lines in common are looked up from the number that has fewer.
    facts = held.select("legacy_pers_no", *FACTS)
    by_new = pairs.where("fewer").join(new, "other").join(facts, ["legacy_pers_no", *FACTS])
    by_legacy = pairs.where("not fewer").join(facts, "legacy_pers_no").join(new, ["other", *FACTS])
    shared = by_new.select("legacy_pers_no", "other").unionByName(by_legacy.select("legacy_pers_no", "other"))
    shared = shared.groupBy("legacy_pers_no", "other").agg(F.count("*").alias("shared"))
    best = shared.groupBy("legacy_pers_no").agg(F.min_by("other", F.struct(-F.col("shared"), "other")).alias("best_pers_no"), F.max("shared").alias("best_shared"))
    found = persons.join(best, "legacy_pers_no").where("best_shared > mapped_shared")

    names = lambda lines, number: lines.select(trim_edges("pers_no").alias(number), plain_name("emp_name").alias("name")).where("name != ''").distinct()
    both = found.select("legacy_pers_no", "best_pers_no").join(names(legacy_lines, "legacy_pers_no"), "legacy_pers_no")
    alike = both.join(names(new_lines, "best_pers_no"), ["best_pers_no", "name"]).select("legacy_pers_no", F.lit(True).alias("alike")).distinct()
    return found.join(alike, "legacy_pers_no", "left").select(
        "legacy_pers_no", "mapped_pers_no", "mapped_shared", "best_pers_no", "best_shared", "pay_lines", F.coalesce("alike", F.lit(False)).alias("same_name")
    )
