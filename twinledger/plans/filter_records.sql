-- Legacy lines without filters: the first 100 in file order and the match count (DuckDB reference).
SELECT row_number() OVER (ORDER BY file_name, line_no)::BIGINT AS row_pos, file_name, line_no, pers_no, emp_name, for_period,
       wage_type, amount, count(*) OVER ()::BIGINT AS total_matches
FROM legacy_lines QUALIFY row_pos <= 100
