"""Whole jobs over a folder of tables.

Each job takes ``(spark, tables_dir, ...parameters)``, reads the tables it
needs from ``tables_dir`` and returns a DataFrame; jobs that must persist
their result write it below ``out_dir`` (default: a new folder under the
session's ``spark.checkpoint.dir``) and return what reading it back gives.
"""
