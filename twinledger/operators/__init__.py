"""Table-to-table operators: DataFrames in, DataFrames out, lazy."""
