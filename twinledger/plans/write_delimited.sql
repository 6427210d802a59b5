-- Legacy lines with hashed names as read back from tab-separated text (DuckDB reference).
SELECT coalesce(file_name, '') AS file_name, coalesce(CAST(line_no AS VARCHAR), '') AS line_no, coalesce(pers_no, '') AS pers_no,
       coalesce(CASE WHEN coalesce(regexp_replace(emp_name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '', true) THEN emp_name ELSE 'USER_' || upper(substr(sha256(regexp_replace(emp_name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 1, 8)) END, '') AS emp_name,
       coalesce(co_code, '') AS co_code, coalesce(pers_area, '') AS pers_area, coalesce(pay_area, '') AS pay_area,
       coalesce(for_period, '') AS for_period, coalesce(pay_date, '') AS pay_date, coalesce(wage_type, '') AS wage_type,
       coalesce(wage_type_text, '') AS wage_type_text, coalesce(number, '') AS number, coalesce(amount, '') AS amount
FROM legacy_lines
