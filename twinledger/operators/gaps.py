"""What stands behind the gaps between the two systems: their causes, their course over deliveries, and missing months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinledger.functions.amounts import AMOUNT_TYPE, amount_value
from twinledger.functions.text import trim_edges
from twinledger.operators.migration import PERIOD_KEYS, in_new_numbers, pay_of
from twinledger.operators.ranking import global_row_number
from twinledger.operators.totals import LEGACY_ONLY, MATCHED, NEW_ONLY, TOTAL_TYPE, status_column
from twinledger.sources.tables import LEGACY_SYSTEM, NEW_SYSTEM

MISSING_IN_TARGET = "MISSING_IN_TARGET"
MISSING_IN_SOURCE = "MISSING_IN_SOURCE"
VALUE_MISMATCH = "VALUE_MISMATCH"
TOLERANCE = "0.01"
CAUSES = ["repeated_rows", "reversed_sign", "within_tolerance", "other_period", "other_code", "person_missing"]


def _sums_with_and_without_repeats(lines: DataFrame, side: str) -> DataFrame:
    """Per number, wage type and period: the sum of all rows, and of rows that count once per file and line."""
    keys = ["pers_no", "wage_type", "period"]
    rows = pay_of(lines, "file_name", "line_no").groupBy(*keys, "file_name", "line_no", "v").agg(F.count("*").alias("n"))
    return rows.groupBy(*keys).agg(F.sum(F.col("v") * F.col("n")).cast(TOTAL_TYPE).alias(side), F.sum("v").cast(TOTAL_TYPE).alias(f"{side}_once"))


def gap_causes(legacy_lines: DataFrame, new_lines: DataFrame, id_map: DataFrame) -> DataFrame:
    """Every person, wage type and period where the systems disagree, and which known faults explain it.

    Each fault is judged by itself, so several may hold:

    - ``repeated_rows``: there is no gap once rows loaded twice count once.
    - ``reversed_sign``: the new system has the legacy amount with the other sign.
    - ``within_tolerance``: the gap is a rounding difference.
    - ``other_period``: the gaps of this wage type cancel out over all periods.
    - ``other_code``: another wage type of the period has exactly the opposite gap.
    - ``person_missing``: one system has no line of the person at all.

    ``unexplained`` marks gaps that none of them explains.
    """
    legacy = in_new_numbers(_sums_with_and_without_repeats(legacy_lines, "ecc"), id_map)
    new = _sums_with_and_without_repeats(new_lines, "ecp").withColumnRenamed("pers_no", "ecp_id")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(AMOUNT_TYPE).alias(c)
    sums = legacy.unionByName(new, allowMissingColumns=True).groupBy(*PERIOD_KEYS).agg(
        (F.count("ecc") > 0).alias("has_ecc"), (F.count("ecp") > 0).alias("has_ecp"), *[total(c) for c in ("ecc", "ecp", "ecc_once", "ecp_once")]
    )
    sums = sums.withColumn("difference", (F.col("ecp") - F.col("ecc")).cast(AMOUNT_TYPE)).checkpoint()
    persons = sums.groupBy("ecp_id").agg((~(F.bool_or("has_ecc") & F.bool_or("has_ecp"))).alias("person_missing"))
    over_periods = Window.partitionBy("ecp_id", "wage_type")
    opposite = Window.partitionBy("ecp_id", "period", F.abs("difference"))
    judged = sums.where("difference != 0").join(persons, "ecp_id").select(
        *PERIOD_KEYS,
        F.col("ecc").alias("ecc_amount"),
        F.col("ecp").alias("ecp_amount"),
        "difference",
        F.when(~F.col("has_ecp"), MISSING_IN_TARGET).when(~F.col("has_ecc"), MISSING_IN_SOURCE).otherwise(VALUE_MISMATCH).alias("difference_type"),
        (F.col("ecp_once") == F.col("ecc_once")).alias("repeated_rows"),
        (F.col("ecp") == -F.col("ecc")).alias("reversed_sign"),
        (F.abs("difference") <= F.lit(TOLERANCE).cast(AMOUNT_TYPE)).alias("within_tolerance"),
        (F.sum("difference").over(over_periods) == 0).alias("other_period"),
        (F.min("difference").over(opposite) != F.max("difference").over(opposite)).alias("other_code"),
        "person_missing",
    )
    return judged.withColumn("unexplained", ~F.greatest(*CAUSES))


def _months(lines: DataFrame, side: str) -> DataFrame:
    """``pers_no, period`` with the month's running number and the sum of its amounts; lines without a valid month are left out."""
    valid = pay_of(lines).where(F.col("period").rlike(r"\A[0-9]{4}(0[1-9]|1[0-2])\z") & (F.col("pers_no") != ""))
    return valid.groupBy("pers_no", "period").agg(F.sum("v").cast(TOTAL_TYPE).alias(side))


def missing_months(legacy_lines: DataFrame, new_lines: DataFrame, id_map: DataFrame) -> DataFrame:
    """Unbroken runs of months in which only one system has pay lines of a mapped person.

    ``amount`` is what the other system paid in these months.  A month that
    both systems have, or neither, ends a run.
    """
    legacy = in_new_numbers(_months(legacy_lines, "ecc"), id_map)
    persons = id_map.select(F.col("new_pers_no").alias("ecp_id")).distinct()
    new = _months(new_lines, "ecp").withColumnRenamed("pers_no", "ecp_id").join(persons, "ecp_id", "left_semi")
    months = legacy.unionByName(new, allowMissingColumns=True).groupBy("ecp_id", "period").agg(F.sum("ecc").alias("ecc"), F.sum("ecp").alias("ecp"))
    missing = months.where("ecc is null or ecp is null").withColumn("missing_in", F.when(F.col("ecc").isNull(), LEGACY_SYSTEM).otherwise(NEW_SYSTEM))
    number = F.substring("period", 1, 4).cast("int") * 12 + F.substring("period", 5, 2).cast("int")
    place = F.row_number().over(Window.partitionBy("ecp_id", "missing_in").orderBy("period"))
    # Months that follow each other are as far from their place in the list as the first of them.
    return missing.withColumn("run", number - place).groupBy("ecp_id", "missing_in", "run").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"), F.count("*").alias("months"),
        F.sum(F.coalesce("ecc", "ecp")).cast(AMOUNT_TYPE).alias("amount"),
    ).drop("run")


def _figures(ecc: Column, ecp: Column) -> dict[str, Column]:
    """What one total of a person and wage type adds to the figures over all of them."""
    difference, status = ecp - ecc, status_column(ecc, ecp, F.lit(True), F.lit(True))
    return {
        "total_rows": F.lit(1),
        "agreeing_rows": (difference == 0).cast("int"),
        "matched_count": (status == MATCHED).cast("int"),
        "ecc_only_count": (status == LEGACY_ONLY).cast("int"),
        "ecp_only_count": (status == NEW_ONLY).cast("int"),
        "total_difference": difference,
        "open_amount": F.abs(difference),
    }


def gap_history(files: DataFrame, lines: DataFrame, id_map: DataFrame) -> DataFrame:
    """The state of the migration after each delivery: how many totals agree, and how much money is open.

    ``files`` has a row per delivery (``file_name, source_system,
    received_at``), ``lines`` their ``file_name, source_system, pers_no,
    wage_type, amount``.  A delivery only changes the totals that it has lines
    of, so every total adds its changes to the figures and all states come from
    one pass.
    """
    steps = global_row_number(files.select("file_name", "source_system", "received_at"), [F.col("received_at"), F.col("file_name")], "step").checkpoint()
    keyed = lines.select("file_name", "source_system", trim_edges("pers_no").alias("pers_no"), trim_edges("wage_type").alias("wage_type"), amount_value("amount").alias("v"))
    sums = keyed.groupBy("file_name", "source_system", "pers_no", "wage_type").agg(F.sum("v").alias("v"))
    sums = sums.join(steps.select("file_name", "step"), "file_name")
    both = in_new_numbers(sums.where("source_system = 'legacy'"), id_map).unionByName(sums.where("source_system = 'new'").withColumnRenamed("pers_no", "ecp_id"))
    of = lambda system: F.coalesce(F.sum(F.when(F.col("source_system") == system, F.col("v"))), F.lit(0)).cast(TOTAL_TYPE)
    changes = both.groupBy("ecp_id", "wage_type", "step").agg(of("legacy").alias("ecc"), of("new").alias("ecp"))

    until = Window.partitionBy("ecp_id", "wage_type").orderBy("step")
    states = changes.select(
        "step", F.row_number().over(until).alias("nth"), "ecc", "ecp",
        *[F.sum(c).over(until).cast(TOTAL_TYPE).alias(f"{c}_after") for c in ("ecc", "ecp")],
    )
    after = _figures(F.col("ecc_after"), F.col("ecp_after"))
    before = _figures(F.col("ecc_after") - F.col("ecc"), F.col("ecp_after") - F.col("ecp"))
    added = [F.sum(after[c] - F.when(F.col("nth") > 1, before[c]).otherwise(0)).alias(c) for c in after]
    # One row per delivery from here on.
    so_far = Window.orderBy("step")
    kinds = {c: TOTAL_TYPE if c in ("total_difference", "open_amount") else "bigint" for c in after}
    return steps.join(states.groupBy("step").agg(*added), "step", "left").select(
        "step", "file_name", "source_system", "received_at", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()]
    )
