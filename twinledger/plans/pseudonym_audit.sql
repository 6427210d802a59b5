-- Name-to-token audit of a hash pseudonymization run (DuckDB reference).
WITH per_name AS (
  SELECT regexp_replace(emp_name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS original, count(*)::BIGINT AS cells FROM legacy_lines WHERE NOT coalesce(regexp_replace(emp_name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '', true) GROUP BY 1
)
SELECT original, 'USER_' || upper(substr(sha256(original), 1, 8)) AS token, cells,
       (SELECT count(*) FROM legacy_lines)::BIGINT AS total_rows,
       (SELECT count(*) FROM legacy_lines WHERE NOT coalesce(regexp_replace(emp_name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '', true))::BIGINT AS encoded_cells,
       (SELECT count(*) FROM per_name)::BIGINT AS distinct_names
FROM per_name
