-- Reconciliation totals per linked person group and wage type (DuckDB reference).
WITH
rows AS (SELECT regexp_replace(legacy_pers_no, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS lg, regexp_replace(new_pers_no, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS nw FROM pers_map),
nodes AS (
  SELECT DISTINCT 'legacy' AS side, lg AS pers_no, 'legacy:' || lg AS node FROM rows WHERE lg IS NOT NULL AND lg <> ''
  UNION
  SELECT DISTINCT 'new', nw, 'new:' || nw FROM rows WHERE nw IS NOT NULL AND nw <> ''
),
edges AS (
  SELECT 'legacy:' || lg AS a, 'new:' || nw AS b FROM rows WHERE lg <> '' AND nw <> ''
  UNION SELECT 'new:' || nw, 'legacy:' || lg FROM rows WHERE lg <> '' AND nw <> ''
),
reach AS (
  WITH RECURSIVE walk(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT w.node, e.b FROM walk w JOIN edges e ON w.other = e.a
  )
  SELECT node, min(other) AS group_id FROM walk GROUP BY node
),
grouped AS (
  SELECT n.side, n.pers_no, r.group_id, count(*) OVER (PARTITION BY r.group_id)::BIGINT AS group_size
  FROM nodes n JOIN reach r ON n.node = r.node
),

catalog AS (
  SELECT code, long_text, category, row_no FROM (
    SELECT regexp_replace(wage_type, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS code, regexp_replace(long_text, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS long_text, regexp_replace(category, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS category, row_no,
           row_number() OVER (PARTITION BY regexp_replace(wage_type, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') ORDER BY row_no DESC) AS rn
    FROM wage_types WHERE NOT coalesce(regexp_replace(wage_type, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '', true)
  ) WHERE rn = 1
),

sums AS (
  SELECT group_id, wage_type, coalesce(sum(ecc), 0) AS ecc, coalesce(sum(ecp), 0) AS ecp FROM (
    SELECT g.group_id, regexp_replace(l.wage_type, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS wage_type, coalesce(CASE WHEN regexp_full_match(replace(regexp_replace(l.amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[(][+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})[)]') THEN -TRY_CAST(substr(replace(regexp_replace(l.amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), 2, length(replace(regexp_replace(l.amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '')) - 2) AS DECIMAL(18,2)) WHEN regexp_full_match(replace(regexp_replace(l.amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})-') THEN -TRY_CAST(substr(replace(regexp_replace(l.amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), 1, length(replace(regexp_replace(l.amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '')) - 1) AS DECIMAL(18,2)) WHEN regexp_full_match(replace(regexp_replace(l.amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})') THEN TRY_CAST(replace(regexp_replace(l.amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '') AS DECIMAL(18,2)) END, CAST(0.00 AS DECIMAL(18,2))) AS ecc, NULL AS ecp
    FROM legacy_lines l JOIN grouped g ON g.side = 'legacy' AND regexp_replace(l.pers_no, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = g.pers_no
    UNION ALL
    SELECT g.group_id, regexp_replace(n.wage_type, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), NULL, coalesce(CASE WHEN regexp_full_match(replace(regexp_replace(n.amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[(][+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})[)]') THEN -TRY_CAST(substr(replace(regexp_replace(n.amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), 2, length(replace(regexp_replace(n.amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '')) - 2) AS DECIMAL(18,2)) WHEN regexp_full_match(replace(regexp_replace(n.amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})-') THEN -TRY_CAST(substr(replace(regexp_replace(n.amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), 1, length(replace(regexp_replace(n.amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '')) - 1) AS DECIMAL(18,2)) WHEN regexp_full_match(replace(regexp_replace(n.amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})') THEN TRY_CAST(replace(regexp_replace(n.amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '') AS DECIMAL(18,2)) END, CAST(0.00 AS DECIMAL(18,2)))
    FROM new_lines n JOIN grouped g ON g.side = 'new' AND regexp_replace(n.pers_no, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = g.pers_no
  ) GROUP BY group_id, wage_type
)
SELECT s.group_id, s.wage_type,
       CASE WHEN c.category IS NULL OR c.category = '' THEN 'Uncategorized' ELSE c.category END AS wage_category,
       CAST(ecc AS DECIMAL(18,2)) AS ecc_amount, CAST(ecp AS DECIMAL(18,2)) AS ecp_amount,
       CAST(ecp - ecc AS DECIMAL(18,2)) AS difference,
       CASE WHEN ecc > 0 AND ecp > 0 THEN 'Matched' WHEN ecc > 0 THEN 'ECC Only' ELSE 'ECP Only' END AS status
FROM sums s LEFT JOIN catalog c ON s.wage_type = c.code
