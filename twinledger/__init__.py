"""twinledger: reconcile the exports of a legacy system and its successor on Spark.

Every operator is a plain function over Spark DataFrames.  Column-level rules
live in :mod:`twinledger.functions`, readers and writers in
:mod:`twinledger.sources`, table-to-table operators in
:mod:`twinledger.operators`, whole jobs in :mod:`twinledger.plans` and
incremental or streaming jobs in :mod:`twinledger.streaming`.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
