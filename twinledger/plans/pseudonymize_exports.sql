-- One shared sequential numbering of names over both systems (DuckDB reference).
WITH lines AS (
  SELECT 'ECC' AS system, 1 AS so, file_name, line_no, emp_name FROM legacy_lines
  UNION ALL SELECT 'ECP', 2, file_name, line_no, emp_name FROM new_lines
),
firsts AS (
  SELECT regexp_replace(emp_name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS nm, first(so ORDER BY so, file_name, line_no) AS fs, first(file_name ORDER BY so, file_name, line_no) AS ff,
         first(line_no ORDER BY so, file_name, line_no) AS fl
  FROM lines WHERE NOT coalesce(regexp_replace(emp_name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '', true) GROUP BY 1
),
numbered AS (SELECT nm, row_number() OVER (ORDER BY fs, ff, fl, nm) AS n FROM firsts)
SELECT l.system, l.file_name, l.line_no,
       CASE WHEN coalesce(regexp_replace(l.emp_name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '', true) THEN l.emp_name ELSE printf('EMP_%05d', n.n) END AS name_token
FROM lines l LEFT JOIN numbered n ON regexp_replace(l.emp_name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = n.nm
