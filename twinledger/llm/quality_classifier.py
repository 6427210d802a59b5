"""Quality score from a sparse rule ensemble over text statistics.

Shallow trees are grown on labelled documents; every path from a root is a
rule (a conjunction of limits on statistics).  A lasso logistic regression
gives most rules the weight 0, and the rest becomes one Spark column
expression, so scoring is a plain projection.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.llm.storage import stored
from twinledger.llm.text_statistics import with_text_statistics

# The trees and weights are fitted on at most about this many labelled documents, chosen by a hash of their id.
MAX_TRAINING_ROWS = 200_000
TREES = 20
DEPTH = 3
LASSO = 0.001
THRESHOLD = 0.3

FOLDS = 5

FEATURES = {
    "words": "ln(1 + n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_upper / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "marks": "n_marks / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
}

Rule = tuple[tuple[str, str, float], ...]


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0


def tree_rules(tree_text: str, names: list[str]) -> set[Rule]:
    """The conditions on the way to every node of the trees in a model's printed form."""
    rules, path = set(), []
    for line in tree_text.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            if re.match(r" *Tree ", line):
                path = []
            continue
        indent, feature, sign, limit = found.groups()
        path = [step for step in path if step[0] < len(indent)] + [(len(indent), (names[int(feature)], sign, float(limit)))]
        rules.add(tuple(sorted(condition for _, condition in path)))
    return rules


def holds(rule: Rule) -> Column:
    """1.0 where every condition of the rule holds, else 0.0."""
    whole = F.lit(True)
    for name, sign, limit in rule:
        whole = whole & (F.col(name) <= limit if sign == "<=" else F.col(name) > limit)
    return whole.cast("double")


def fit_rules(rows: DataFrame) -> tuple[float, dict[Rule, float]]:
    """Intercept and rule weights for the column ``label`` (0 or 1) over the columns of ``FEATURES``.

    Without two kinds of labels there is nothing to tell apart: the intercept
    then only states which kind there is (0 without labels).
    """
    counts = {int(r["label"]): r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return ({0: -3.0, 1: 3.0}[next(iter(counts))] if counts else 0.0), {}
    names = list(FEATURES)
    share = min(1.0, MAX_TRAINING_ROWS / sum(counts.values()))
    rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    gathered = VectorAssembler(inputCols=names, outputCol="statistics").transform(rows).select("label", "statistics", *names)
    gathered = gathered.persist()
    forest = RandomForestClassifier(
        featuresCol="statistics", numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=7
    ).fit(gathered)
    rules = sorted(tree_rules(forest.toDebugString, names))
    marked = gathered.select("label", *[holds(rule).alias(f"r{i}") for i, rule in enumerate(rules)])
    marked = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="rules").transform(marked)
    fitted = LogisticRegression(featuresCol="rules", regParam=LASSO, elasticNetParam=1.0, maxIter=60, standardization=False).fit(
        marked.select("label", "rules")
    )
    gathered.unpersist()
    weights = {rule: float(w) for rule, w in zip(rules, fitted.coefficients.toArray()) if w != 0.0}
    return float(fitted.intercept), weights


def score(intercept: float, weights: dict[Rule, float]) -> Column:
    """The fitted ensemble as one column expression, from 0 to 1."""
    total = F.lit(intercept)
    for rule, weight in weights.items():
        total = total + weight * holds(rule)
    return 1.0 / (1.0 + F.exp(-total))


def with_quality_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    ``labels``: ``doc_id, quality`` (0 or 1, rows with null are skipped).
    Labels, language, source and id are no inputs of a score: documents with
    equal texts get equal scores, null and empty texts the one that fits
    statistics of 0.  An empty table gives an empty result.
    """
    measured = stored(with_text_statistics(docs.select("doc_id", "text")), "text-statistics")
    features = measured.select("doc_id", *[F.expr(formula).alias(name) for name, formula in FEATURES.items()])
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    intercept, weights = fit_rules(features.join(known, "doc_id").where(~held_out()))
    scored = features.select("doc_id", held_out().alias("held_out"), score(intercept, weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
