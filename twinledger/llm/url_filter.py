"""URL filter: host and path rules, and for all other addresses two character language models.

One smoothed variable-order Markov model is learned from the addresses that
the rules accept, one from those they reject.  An address is judged by the
difference of its log-likelihoods per character; the limit is calibrated on
addresses that the models were not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rule (host, then path) and whether it blocks.  A rule fits its host and all subdomains; the longest wins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# Characters that the models tell apart; digits count as 0, everything else as the last symbol.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0/.-_?=&#%:~"
OTHER = len(SYMBOLS)
START = OTHER + 1
N_SYMBOLS = OTHER + 2
ORDER = 3
SCORE_STEPS = 200
CALIBRATION_FOLDS = 5


def host_of(url: str = "url") -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit(""))


def path_of(url: str = "url") -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: str = "host", path: str = "path") -> Column:
    """The longest of ``RULES`` that fits, or null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(RULES, key=len):
        domain, slash, rest = rule.partition("/")
        fits = ((F.col(host) == domain) | F.col(host).endswith("." + domain)) & F.col(path).startswith(slash + rest)
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def _codes(text: str) -> np.ndarray:
    table = _codes.table
    raw = np.frombuffer(text.lower().encode("latin-1", "replace"), dtype=np.uint8)
    return np.concatenate([np.full(ORDER, START, dtype=np.int64), table[raw]])


_codes.table = np.full(256, OTHER, dtype=np.int64)
for _i, _c in enumerate(SYMBOLS):
    _codes.table[ord(_c)] = _i
_codes.table[ord("0") : ord("9") + 1] = SYMBOLS.index("0")


def _grams(codes: np.ndarray) -> np.ndarray:
    """The number of each character with the ``ORDER`` characters before it."""
    total = np.zeros(len(codes) - ORDER, dtype=np.int64)
    for back in range(ORDER + 1):
        total = total * N_SYMBOLS + codes[back : len(codes) - ORDER + back]
    return total


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for accepted, urls in batch.groupby("accepted")["address"]:
            grams, counts = np.unique(np.concatenate([_grams(_codes(url)) for url in urls]), return_counts=True)
            yield pd.DataFrame({"accepted": accepted, "gram": grams, "n": counts})


def log_probabilities(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log-probability of every character after every context of ``ORDER`` characters.

    Longer contexts are trusted as far as they have been seen: each order is
    mixed with the next shorter one by the number of different successors of
    its context (Witten-Bell smoothing), down to equal shares.
    """
    full = np.zeros(N_SYMBOLS ** (ORDER + 1))
    full[grams] = counts
    known = np.full(N_SYMBOLS, 1.0 / N_SYMBOLS)
    for order in range(ORDER + 1):
        table = full.reshape(-1, N_SYMBOLS ** (order + 1)).sum(axis=0).reshape(-1, N_SYMBOLS)
        seen, kinds = table.sum(axis=1, keepdims=True), (table > 0).sum(axis=1, keepdims=True)
        shorter = np.tile(known.reshape(-1, N_SYMBOLS), (table.shape[0] // known.reshape(-1, N_SYMBOLS).shape[0], 1))
        known = np.where(seen > 0, (table + kinds * shorter) / np.maximum(seen + kinds, 1), shorter)
    return np.log(known).astype(np.float32).ravel()


def score_urls(urls: DataFrame, judged: DataFrame) -> DataFrame:
    """``urls`` with ``score``: mean log-likelihood ratio per character of ``address``, above 0 if more like accepted ones.

    ``judged``: ``address, accepted``.  All of its rows are counted.  The
    models are arrays with one entry for each of ``N_SYMBOLS ** (ORDER + 1)``
    character sequences, so their size (10 MB) doesn't depend on the data.
    """
    spark = urls.sparkSession
    counts = judged.mapInPandas(_count_grams, "accepted boolean, gram bigint, n bigint")
    counts = counts.groupBy("accepted", "gram").agg(F.sum("n").alias("n")).toPandas()
    models = [log_probabilities(part["gram"].to_numpy(), part["n"].to_numpy()) for part in (counts[counts["accepted"]], counts[~counts["accepted"].astype(bool)])]
    ratio = spark.sparkContext.broadcast(models[0] - models[1])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(score=[float(ratio.value[_grams(_codes(url))].mean()) if url else 0.0 for url in batch["address"]])

    return urls.mapInPandas(score, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in urls.schema) + ", score double")


def calibrated_limit(scored: DataFrame) -> float:
    """The score that best separates accepted from rejected addresses, both kinds weighing the same.

    Scores are counted in steps of 1 / ``SCORE_STEPS``, so only counts reach
    the driver.  0 unless both kinds are there.
    """
    step = F.greatest(F.lit(-10.0), F.least(F.lit(10.0), F.col("score")))
    counts = scored.groupBy(F.floor(step * SCORE_STEPS).alias("step"), "accepted").count().toPandas()
    sides = {bool(k): part.set_index("step")["count"] for k, part in counts.groupby("accepted")}
    if len(sides) < 2:
        return 0.0
    steps = np.unique(counts["step"])
    rejected_below = sides[False].reindex(steps, fill_value=0).cumsum() / sides[False].sum()
    accepted_below = sides[True].reindex(steps, fill_value=0).cumsum() / sides[True].sum()
    gain = (rejected_below - accepted_below).to_numpy()
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return float(steps[best[len(best) // 2]] + 1) / SCORE_STEPS


def with_url_verdict(pages: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, score, verdict`` for every row.

    ``verdict`` is ``allow`` or ``block``: the rule's, or that of the models
    where no rule fits.  Null addresses and those without ``://`` have an empty
    host and path and the score 0.  Repeated rows are judged alike.
    """
    urls = pages.select("page_id", host_of().alias("host"), path_of().alias("path")).withColumn("rule", rule_of())
    urls = urls.withColumn("address", F.concat("host", "path"))
    blocked = F.col("rule").isin([rule for rule, verdict in RULES.items() if verdict == "block"])
    judged = urls.where("rule is not null").select("address", (~blocked).alias("accepted"))
    apart = F.pmod(F.xxhash64("address"), F.lit(CALIBRATION_FOLDS)) == 0
    limit = calibrated_limit(score_urls(judged.where(apart), judged.where(~apart)))
    scored = score_urls(urls, judged)
    verdict = F.when(F.col("rule").isNull(), F.col("score") < limit).otherwise(blocked)
    return scored.select("page_id", "host", "path", "rule", "score", F.when(verdict, "block").otherwise("allow").alias("verdict"))
