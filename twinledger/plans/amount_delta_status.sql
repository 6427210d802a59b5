-- Side totals with presence flags, delta and sign-based status (DuckDB reference).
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

sums AS (
  SELECT ecp_id, wage_type, coalesce(sum(ecc), 0) AS ecc, coalesce(sum(ecp), 0) AS ecp,
         count(ecc) > 0 AS has_ecc, count(ecp) > 0 AS has_ecp
  FROM (
    SELECT m.new_pers_no AS ecp_id, regexp_replace(l.wage_type, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS wage_type, coalesce(CASE WHEN regexp_full_match(replace(regexp_replace(l.amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[(][+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})[)]') THEN -TRY_CAST(substr(replace(regexp_replace(l.amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), 2, length(replace(regexp_replace(l.amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '')) - 2) AS DECIMAL(18,2)) WHEN regexp_full_match(replace(regexp_replace(l.amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})-') THEN -TRY_CAST(substr(replace(regexp_replace(l.amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), 1, length(replace(regexp_replace(l.amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '')) - 1) AS DECIMAL(18,2)) WHEN regexp_full_match(replace(regexp_replace(l.amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})') THEN TRY_CAST(replace(regexp_replace(l.amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '') AS DECIMAL(18,2)) END, CAST(0.00 AS DECIMAL(18,2))) AS ecc, NULL AS ecp
    FROM legacy_lines l JOIN idmap m ON regexp_replace(l.pers_no, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = m.legacy_pers_no
    UNION ALL
    SELECT regexp_replace(pers_no, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), regexp_replace(wage_type, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), NULL, coalesce(CASE WHEN regexp_full_match(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[(][+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})[)]') THEN -TRY_CAST(substr(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), 2, length(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '')) - 2) AS DECIMAL(18,2)) WHEN regexp_full_match(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})-') THEN -TRY_CAST(substr(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), 1, length(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '')) - 1) AS DECIMAL(18,2)) WHEN regexp_full_match(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})') THEN TRY_CAST(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '') AS DECIMAL(18,2)) END, CAST(0.00 AS DECIMAL(18,2))) FROM new_lines
  ) GROUP BY ecp_id, wage_type
),
totals AS (
  SELECT s.ecp_id, s.wage_type,
         CASE WHEN c.category IS NULL OR c.category = '' THEN 'Uncategorized' ELSE c.category END AS wage_category,
         CAST(s.ecc AS DECIMAL(18,2)) AS ecc_amount, CAST(s.ecp AS DECIMAL(18,2)) AS ecp_amount,
         CAST(s.ecp - s.ecc AS DECIMAL(18,2)) AS difference,
         CASE WHEN s.ecc > 0 AND s.ecp > 0 THEN 'Matched' WHEN s.ecc > 0 THEN 'ECC Only' ELSE 'ECP Only' END AS status,
         s.has_ecc, s.has_ecp
  FROM sums s LEFT JOIN catalog c ON s.wage_type = c.code
)

SELECT ecp_id, wage_type, has_ecc, has_ecp, ecc_amount, ecp_amount, difference, status FROM totals
