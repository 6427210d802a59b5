-- Last legacy line per key in file order (DuckDB reference).
SELECT file_name, line_no, pers_no, emp_name, co_code, pers_area, pay_area, for_period, pay_date, wage_type, wage_type_text, number, amount
FROM (SELECT *, row_number() OVER (PARTITION BY pers_no, for_period, wage_type ORDER BY file_name DESC, line_no DESC) AS rn FROM legacy_lines)
WHERE rn = 1
