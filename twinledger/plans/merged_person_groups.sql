-- Connected components of the id map: every number with its group and group size (DuckDB reference).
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

x AS (SELECT 1)
SELECT side, pers_no, group_id, group_size FROM grouped
