-- New lines nested by trimmed personnel number and wage type (DuckDB reference).
SELECT p AS pers_no, w AS wage_type, count(*)::BIGINT AS n_lines,
       list({'file_name': file_name, 'line_no': line_no, 'for_period': for_period, 'amount': amount}
            ORDER BY file_name, line_no, for_period, amount) AS lines
FROM (SELECT regexp_replace(pers_no, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS p, regexp_replace(wage_type, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS w, * FROM new_lines)
WHERE p IS NOT NULL AND p <> '' AND w IS NOT NULL AND w <> ''
GROUP BY p, w
