"""Preparation of text corpora for training language models: extraction, filtering, deduplication, tokens.

Every operator is a plain function over DataFrames in a module of its own;
:mod:`twinledger.llm.jobs` applies each one to a folder of tables.
"""
