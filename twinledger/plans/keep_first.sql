-- First new line per key in file order (DuckDB reference).
SELECT file_name, line_no, pers_no, emp_name, pay_area, for_period, pay_date, wage_type, wage_type_text, number, amount
FROM (SELECT *, row_number() OVER (PARTITION BY pers_no, for_period, wage_type ORDER BY file_name, line_no) AS rn FROM new_lines)
WHERE rn = 1
