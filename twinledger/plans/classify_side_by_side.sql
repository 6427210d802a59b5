-- Side-by-side rows labelled equal, different, source-only or target-only (DuckDB reference).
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

catalog AS (
  SELECT code, long_text, category, row_no FROM (
    SELECT regexp_replace(wage_type, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS code, regexp_replace(long_text, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS long_text, regexp_replace(category, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS category, row_no,
           row_number() OVER (PARTITION BY regexp_replace(wage_type, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') ORDER BY row_no DESC) AS rn
    FROM wage_types WHERE NOT coalesce(regexp_replace(wage_type, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '', true)
  ) WHERE rn = 1
),

canon AS (
  SELECT 'ECC' AS system, 1 AS sys_order, file_name, line_no, coalesce(regexp_replace(pers_no, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS entity_id, coalesce(regexp_replace(emp_name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS name,
         coalesce(regexp_replace(pay_area, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS pay_area, coalesce(regexp_replace(for_period, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS period, coalesce(regexp_replace(pay_date, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS pay_date,
         coalesce(regexp_replace(wage_type, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS code, coalesce(regexp_replace(wage_type_text, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS code_text,
         coalesce(regexp_replace(number, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS number, coalesce(regexp_replace(amount, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS amount
  FROM legacy_lines
  UNION ALL
  SELECT 'ECP', 2, file_name, line_no, coalesce(regexp_replace(pers_no, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), coalesce(regexp_replace(emp_name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), coalesce(regexp_replace(pay_area, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''),
         coalesce(regexp_replace(for_period, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), coalesce(regexp_replace(pay_date, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), coalesce(regexp_replace(wage_type, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''),
         coalesce(regexp_replace(wage_type_text, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), coalesce(regexp_replace(number, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), coalesce(regexp_replace(amount, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')
  FROM new_lines
),
validated AS (
  SELECT l.*, CASE WHEN c.code IS NULL THEN 'UNKNOWN' ELSE c.category END AS category,
         CASE WHEN c.code IS NULL THEN 'WT_NOT_FOUND_IN_CLASSIFICATION' ELSE c.long_text END AS expected_text,
         coalesce(c.code IS NOT NULL AND l.code_text = c.long_text, false) AS is_valid
  FROM canon l LEFT JOIN catalog c ON l.code = c.code
),
pairs AS (
  SELECT new_pers_no AS new_id, legacy_pers_no AS legacy_id FROM (
    SELECT *, row_number() OVER (PARTITION BY new_pers_no ORDER BY row_no DESC) AS rn FROM idmap) WHERE rn = 1
),
stack AS (
  SELECT p.new_id, p.legacy_id, v.* FROM validated v JOIN pairs p ON v.system = 'ECC' AND v.entity_id = p.legacy_id
  UNION ALL
  SELECT p.new_id, p.legacy_id, v.* FROM validated v JOIN pairs p ON v.system = 'ECP' AND v.entity_id = p.new_id
),

ecc AS (
  SELECT * FROM (SELECT new_id, legacy_id, category, code, code_text, pay_area, period, pay_date, number, coalesce(CASE WHEN regexp_full_match(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[(][+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})[)]') THEN -TRY_CAST(substr(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), 2, length(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '')) - 2) AS DECIMAL(18,2)) WHEN regexp_full_match(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})-') THEN -TRY_CAST(substr(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), 1, length(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '')) - 1) AS DECIMAL(18,2)) WHEN regexp_full_match(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})') THEN TRY_CAST(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '') AS DECIMAL(18,2)) END, CAST(0.00 AS DECIMAL(18,2))) AS amount,
         row_number() OVER (PARTITION BY new_id, legacy_id, category, code, code_text ORDER BY file_name DESC, line_no DESC) AS rn
         FROM stack WHERE system = 'ECC') WHERE rn = 1
),
ecp AS (
  SELECT * FROM (SELECT new_id, legacy_id, category, code, code_text, pay_area, period, pay_date, number, coalesce(CASE WHEN regexp_full_match(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[(][+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})[)]') THEN -TRY_CAST(substr(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), 2, length(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '')) - 2) AS DECIMAL(18,2)) WHEN regexp_full_match(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})-') THEN -TRY_CAST(substr(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), 1, length(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '')) - 1) AS DECIMAL(18,2)) WHEN regexp_full_match(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})') THEN TRY_CAST(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '') AS DECIMAL(18,2)) END, CAST(0.00 AS DECIMAL(18,2))) AS amount,
         row_number() OVER (PARTITION BY new_id, legacy_id, category, code, code_text ORDER BY file_name DESC, line_no DESC) AS rn
         FROM stack WHERE system = 'ECP') WHERE rn = 1
),
persons AS (
  SELECT new_id, legacy_id, bool_or(system = 'ECC') AS has_ecc, bool_or(system = 'ECP') AS has_ecp,
         first(name ORDER BY sys_order, coalesce(category = 'UNKNOWN', false), category NULLS FIRST, code, file_name, line_no) FILTER (WHERE name <> '') AS name
  FROM stack GROUP BY new_id, legacy_id
),
aligned AS (SELECT DISTINCT new_id, legacy_id, category, code, code_text FROM stack),
sbs AS (
  SELECT CASE WHEN p.has_ecp THEN k.new_id ELSE '' END AS ecp_id, CASE WHEN p.has_ecc THEN k.legacy_id ELSE '' END AS ecc_id,
         coalesce(p.name, '') AS name, k.category, k.code, k.code_text,
         coalesce(e.pay_area, '') AS ecc_pay_area, coalesce(e.period, '') AS ecc_period, coalesce(e.pay_date, '') AS ecc_pay_date,
         coalesce(e.number, '') AS ecc_number, e.amount AS ecc_amount,
         coalesce(n.pay_area, '') AS ecp_pay_area, coalesce(n.period, '') AS ecp_period, coalesce(n.pay_date, '') AS ecp_pay_date,
         coalesce(n.number, '') AS ecp_number, n.amount AS ecp_amount,
         CAST(coalesce(e.amount, 0) - coalesce(n.amount, 0) AS DECIMAL(18,2)) AS difference
  FROM aligned k JOIN persons p ON k.new_id = p.new_id AND k.legacy_id = p.legacy_id
  LEFT JOIN ecc e ON e.new_id = k.new_id AND e.legacy_id = k.legacy_id AND e.category IS NOT DISTINCT FROM k.category
                 AND e.code = k.code AND e.code_text = k.code_text
  LEFT JOIN ecp n ON n.new_id = k.new_id AND n.legacy_id = k.legacy_id AND n.category IS NOT DISTINCT FROM k.category
                 AND n.code = k.code AND n.code_text = k.code_text
),

x AS (SELECT 1)
SELECT ecp_id, ecc_id, category, code, code_text, ecc_amount, ecp_amount, difference,
       CASE WHEN ecp_amount IS NULL THEN 'source_only' WHEN ecc_amount IS NULL THEN 'target_only'
            WHEN difference = 0 THEN 'equal' ELSE 'different' END AS label
FROM sbs
