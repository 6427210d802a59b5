-- First five new lines of each person in file order (DuckDB reference).
SELECT pers_no, CAST(line_rank AS INTEGER) AS line_rank, file_name, line_no, wage_type, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY pers_no ORDER BY file_name, line_no) AS line_rank FROM new_lines
) WHERE line_rank <= 5
