-- Legacy lines translated to new personnel numbers, unmapped lines dropped (DuckDB reference).
WITH
idmap AS (
  SELECT legacy_pers_no, new_pers_no, row_no, first_row_no FROM (
    SELECT legacy_pers_no, new_pers_no, row_no,
           min(row_no) OVER (PARTITION BY legacy_pers_no) AS first_row_no,
           row_number() OVER (PARTITION BY legacy_pers_no ORDER BY row_no DESC) AS rn
    FROM (SELECT regexp_replace(legacy_pers_no, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS legacy_pers_no, regexp_replace(new_pers_no, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS new_pers_no, row_no FROM pers_map)
    WHERE legacy_pers_no IS NOT NULL AND legacy_pers_no <> '' AND new_pers_no IS NOT NULL AND new_pers_no <> ''
  ) WHERE rn = 1
),

x AS (SELECT 1)
SELECT l.file_name, l.line_no, l.pers_no, l.emp_name, l.co_code, l.pers_area, l.pay_area, l.for_period, l.pay_date,
       l.wage_type, l.wage_type_text, l.number, l.amount, m.new_pers_no
FROM legacy_lines l JOIN idmap m ON regexp_replace(l.pers_no, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = m.legacy_pers_no
