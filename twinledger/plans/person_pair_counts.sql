-- Line counts and first ten lines in both exports for the first legacy name in file order (DuckDB reference).
WITH nm AS (
  SELECT first(regexp_replace(emp_name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') ORDER BY file_name, line_no) AS n FROM legacy_lines WHERE NOT coalesce(regexp_replace(emp_name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '', true)
),
hits AS (
  SELECT 'a' AS dataset, file_name, line_no, wage_type, amount FROM legacy_lines WHERE regexp_replace(emp_name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = (SELECT n FROM nm)
  UNION ALL
  SELECT 'b', file_name, line_no, wage_type, amount FROM new_lines WHERE regexp_replace(emp_name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = (SELECT n FROM nm)
),
ranked AS (
  SELECT dataset, count(*) OVER (PARTITION BY dataset)::BIGINT AS count,
         CAST(row_number() OVER (PARTITION BY dataset ORDER BY file_name, line_no) AS INTEGER) AS line_rank,
         file_name, line_no, wage_type, amount
  FROM hits
),
ds AS (SELECT 'a' AS dataset UNION ALL SELECT 'b')
SELECT dataset, count, line_rank, file_name, line_no, wage_type, amount FROM ranked WHERE line_rank <= 10
UNION ALL
SELECT dataset, 0::BIGINT, NULL::INTEGER, NULL, NULL::BIGINT, NULL, NULL FROM ds WHERE dataset NOT IN (SELECT dataset FROM hits)
