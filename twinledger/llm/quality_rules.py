"""Quality rules for documents: fixed limits, then robust multivariate outliers.

Documents that pass the fixed limits are compared with others of their
language and source.  Each gets a vector of transformed statistics; the
centre and shape of each group's vectors are estimated by the minimum
covariance determinant (the deterministic variant: start from medians, then
repeat concentration steps that keep the most central rows), so junk inside a
group doesn't widen the limits.  A document is rejected if its Mahalanobis
distance is too large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.llm.storage import stored
from twinledger.llm.text_statistics import COUNTS, with_text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

CENTRAL_SHARE = 0.75
CONCENTRATION_STEPS = 3
# Covariance of the central 75 % of normal vectors of five features is smaller than that of all by this factor.
CONSISTENCY = 1.41
# Rows of the pooled estimate that every group's own estimate is blended with: small groups lean on it.
POOLED_WEIGHT = 50.0
# Smallest spread a feature is given, so that a feature that is constant in clean text doesn't turn
# a single stray symbol into an outlier.
LEAST_SPREAD = {"symbols": 0.04, "capitals": 0.05, "marks": 0.05, "repeats": 0.2, "word_length": 0.4}
MAX_DISTANCE = 6.0

FEATURES = list(LEAST_SPREAD)


def _features() -> list[Column]:
    """Shares under a square root, which evens out the spread of small shares, and the mean word length."""
    chars = F.greatest("word_chars", F.lit(1))
    words = F.greatest("n_words", F.lit(1))
    share = {
        "symbols": F.sqrt(F.col("n_symbols") / chars),
        "capitals": F.sqrt(F.col("n_upper") / chars),
        "marks": F.sqrt(F.col("n_marks") / chars),
        "repeats": F.col("n_repeat_words") / words + F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
        "word_length": F.col("word_chars") / words,
    }
    return [share[name].alias(name) for name in FEATURES]


def distance() -> Column:
    """Squared Mahalanobis distance of the features from the centre ``m``, where ``w`` is the whitening matrix."""
    p = len(FEATURES)
    off = [F.col(f) - F.col("m")[i] for i, f in enumerate(FEATURES)]
    total = F.lit(0.0)
    for i in range(p):
        total = total + F.pow(sum((F.col("w")[i * p + j] * off[j] for j in range(i + 1)), F.lit(0.0)), F.lit(2.0))
    return total


def whitening(groups: DataFrame) -> DataFrame:
    """Adds ``w``: the inverse of the Cholesky factor of each group's covariance ``c``, in plain columns."""
    p = len(FEATURES)
    keep = groups.columns
    at = lambda i, j: F.col("c")[i * p + j]
    for i in range(p):
        for j in range(i + 1):
            rest = at(i, j) - sum((F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}") for k in range(j)), F.lit(0.0))
            groups = groups.withColumn(f"_l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"_l{j}{j}"))
    for j in range(p):
        for i in range(j, p):
            known = sum((F.col(f"_l{i}{k}") * F.col(f"_w{k}{j}") for k in range(j, i)), F.lit(0.0))
            groups = groups.withColumn(f"_w{i}{j}", ((1.0 if i == j else 0.0) - known) / F.col(f"_l{i}{i}"))
    flat = [F.col(f"_w{i}{j}") if j <= i else F.lit(0.0) for i in range(p) for j in range(p)]
    return groups.select(*keep, F.array(*flat).alias("w"))


def _moments(rows: DataFrame) -> DataFrame:
    """Per ``group``: row count ``n``, means ``m`` and covariances ``c`` with the least spread added."""
    p = len(FEATURES)
    entries = []
    for i in range(p):
        for j in range(p):
            a, b = FEATURES[max(i, j)], FEATURES[min(i, j)]
            floor = LEAST_SPREAD[a] ** 2 if i == j else 0.0
            entries.append(F.coalesce(F.covar_pop(a, b), F.lit(0.0)) + floor)
    return rows.groupBy("group").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.array(*[F.avg(f) for f in FEATURES]).alias("m"), F.array(*entries).alias("c")
    )


POOLED = ""


# A table with a row for each group is sent to all executors up to this many groups (about 20 MB).
MAX_SENT_GROUPS = 50_000


def _with_group(rows: DataFrame, groups: DataFrame, key: str = "group", how: str = "inner") -> DataFrame:
    """``rows`` with what a checkpointed table knows of their groups; few groups leave the rows where they are."""
    return rows.join(F.broadcast(groups) if groups.count() <= MAX_SENT_GROUPS else groups, key, how)


def group_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates per ``group``: ``group, n, m, c`` (rows, centre, covariance).

    The group ``POOLED`` covers all rows.  What is kept of a step is one row
    per group, so a group may hold any share of the rows.
    """
    p = len(FEATURES)
    both = rows.select(F.explode(F.array("group", F.lit(POOLED))).alias("group"), *FEATURES)
    # Start from medians and median deviations: as many as half of the rows can't move them far.
    centre = both.groupBy("group").agg(F.array(*[F.percentile_approx(f, 0.5, 1000) for f in FEATURES]).alias("m")).checkpoint()
    spread = (
        _with_group(both, centre)
        .groupBy("group")
        .agg(*[F.percentile_approx(F.abs(F.col(f) - F.col("m")[i]), 0.5, 1000).alias(f"_{f}") for i, f in enumerate(FEATURES)])
    )
    variance = [F.pow(1.4826 * F.col(f"_{f}"), F.lit(2.0)) + LEAST_SPREAD[f] ** 2 for f in FEATURES]
    diagonal = [variance[i] if i == j else F.lit(0.0) for i in range(p) for j in range(p)]
    estimates = centre.join(spread, "group").select("group", "m", F.array(*diagonal).alias("c"))
    for _ in range(CONCENTRATION_STEPS):
        params = whitening(estimates).checkpoint()
        placed = _with_group(both, params).select("group", *FEATURES, distance().alias("_d"))
        limits = placed.groupBy("group").agg(F.percentile_approx("_d", CENTRAL_SHARE, 1000).alias("_limit")).checkpoint()
        estimates = _moments(_with_group(placed, limits).where("_d <= _limit"))
    return estimates


def blended(estimates: DataFrame) -> DataFrame:
    """Every group's estimate averaged with the pooled one, which counts as ``POOLED_WEIGHT`` rows."""
    estimates = estimates.checkpoint()
    pooled = estimates.where(F.col("group") == POOLED).first()
    if pooled is None:
        return estimates
    own = F.col("n") / (F.col("n") + POOLED_WEIGHT)
    mix = lambda name, scale: F.zip_with(
        name, F.array(*[F.lit(v) for v in pooled[name]]), lambda a, b: scale * (own * a + (1 - own) * b)
    )
    return estimates.select("group", "n", mix("m", 1.0).alias("m"), mix("c", CONSISTENCY).alias("c"))


def with_quality_verdict(docs: DataFrame) -> DataFrame:
    """One row per document: its columns without the text, the text statistics, ``base_failed``, ``distance``, ``kept``.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEAT_PERCENT`` percent of them in repeated three-word windows
    (always true for null and empty texts).  ``distance`` is the Mahalanobis
    distance from the document's language and source (a null one is a group of
    its own), null where the limits have failed already.  ``kept``: neither
    rule rejects.  Repeated rows are judged alike; an empty table gives an
    empty result.  A column of ``docs`` that has the name of a new one is replaced.
    """
    # Columns that the result doesn't have are kept apart, under names that can't clash.
    taken = {*COUNTS, "base_failed", "distance", "kept", "text"}
    others = [c for c in docs.columns if c not in taken]
    carried = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in others]).alias("_row"))
    own = [F.coalesce(F.col(f"_row.{c}").cast("string"), F.lit("\u0002")) for c in ("lang", "source")]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = with_text_statistics(carried).withColumn("base_failed", failed)
    measured = stored(measured.withColumn("_group", F.concat_ws("\u0001", F.lit("group"), *own)), "text-statistics")
    rows = measured.where(~F.col("base_failed")).select(F.col("_group").alias("group"), *_features())
    limits = whitening(blended(group_estimates(rows))).select(F.col("group").alias("_group"), "m", "w").checkpoint()
    placed = _with_group(measured.select("*", *_features()), limits, "_group", "left")
    away = F.when(~F.col("base_failed"), F.sqrt(distance()))
    return placed.withColumn("distance", away).select(
        *[F.col("_row").getField(c).alias(c) for c in others],
        *COUNTS,
        "base_failed",
        "distance",
        (~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)).alias("kept"),
    )
