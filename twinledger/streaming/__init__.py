"""Streaming and incremental jobs: totals kept current as lines arrive, ingest of landing files,
and folding new deliveries into a stored reconciliation."""
