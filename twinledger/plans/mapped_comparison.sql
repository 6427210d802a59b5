-- Matched rows then unmatched samples, first 1,000 positions (DuckDB reference).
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

al AS (SELECT pers_no, wage_type, file_name, line_no, coalesce(CASE WHEN regexp_full_match(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[(][+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})[)]') THEN -TRY_CAST(substr(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), 2, length(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '')) - 2) AS DECIMAL(18,2)) WHEN regexp_full_match(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})-') THEN -TRY_CAST(substr(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), 1, length(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '')) - 1) AS DECIMAL(18,2)) WHEN regexp_full_match(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})') THEN TRY_CAST(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '') AS DECIMAL(18,2)) END, CAST(0.00 AS DECIMAL(18,2))) AS v FROM legacy_lines
       WHERE NOT coalesce(regexp_replace(pers_no, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '', true) AND NOT coalesce(regexp_replace(wage_type, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '', true)),
bl AS (SELECT pers_no, wage_type, file_name, line_no, coalesce(CASE WHEN regexp_full_match(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[(][+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})[)]') THEN -TRY_CAST(substr(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), 2, length(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '')) - 2) AS DECIMAL(18,2)) WHEN regexp_full_match(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})-') THEN -TRY_CAST(substr(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), 1, length(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '')) - 1) AS DECIMAL(18,2)) WHEN regexp_full_match(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})') THEN TRY_CAST(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '') AS DECIMAL(18,2)) END, CAST(0.00 AS DECIMAL(18,2))) AS v FROM new_lines
       WHERE NOT coalesce(regexp_replace(pers_no, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '', true) AND NOT coalesce(regexp_replace(wage_type, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '', true)),
ak AS (SELECT pers_no, wage_type, sum(v) AS amt, count(*) AS n, first(file_name ORDER BY file_name, line_no) AS ff,
              first(line_no ORDER BY file_name, line_no) AS fl FROM al GROUP BY pers_no, wage_type),
bk AS (SELECT pers_no, wage_type, sum(v) AS amt, count(*) AS n, first(file_name ORDER BY file_name, line_no) AS ff,
              first(line_no ORDER BY file_name, line_no) AS fl FROM bl GROUP BY pers_no, wage_type),
matched AS (
  SELECT a.pers_no AS ecc_id, m.new_pers_no AS ecp_id, a.wage_type,
         CASE WHEN c.code IS NULL THEN 'Unknown' ELSE c.category END AS wage_category,
         CAST(a.amt AS DECIMAL(18,2)) AS ecc_amount, CAST(b.amt AS DECIMAL(18,2)) AS ecp_amount,
         CAST(b.amt - a.amt AS DECIMAL(18,2)) AS difference, a.n::BIGINT AS ecc_lines, b.n::BIGINT AS ecp_lines,
         a.ff AS ecc_first_file, a.fl AS ecc_first_line_no, b.ff AS ecp_first_file, b.fl AS ecp_first_line_no
  FROM ak a JOIN idmap m ON a.pers_no = m.legacy_pers_no
  JOIN bk b ON b.pers_no = m.new_pers_no AND b.wage_type = a.wage_type
  LEFT JOIN catalog c ON a.wage_type = c.code
),
ap AS (SELECT pers_no, count(DISTINCT wage_type) AS groups FROM al GROUP BY pers_no),
bp AS (SELECT pers_no, count(DISTINCT wage_type) AS groups FROM bl GROUP BY pers_no),
rev AS (SELECT new_pers_no, arg_min(legacy_pers_no, first_row_no) AS legacy FROM idmap GROUP BY new_pers_no),
unmatched_persons AS (
  SELECT 'ECC Only' AS status, ap.pers_no AS ecc_id, coalesce(m.new_pers_no, 'Not Mapped') AS ecp_id, ap.groups, ap.pers_no AS person
  FROM ap LEFT JOIN idmap m ON ap.pers_no = m.legacy_pers_no
  WHERE m.new_pers_no IS NULL OR m.new_pers_no NOT IN (SELECT pers_no FROM bp)
  UNION ALL
  SELECT 'ECP Only', coalesce(r.legacy, 'Not Mapped'), bp.pers_no, bp.groups, bp.pers_no
  FROM bp LEFT JOIN rev r ON bp.pers_no = r.new_pers_no
  WHERE r.legacy IS NULL OR r.legacy NOT IN (SELECT pers_no FROM ap)
),
samples AS (
  SELECT 'ECC Only' AS side, * FROM (SELECT *, row_number() OVER (PARTITION BY pers_no ORDER BY file_name, line_no) AS line_rank FROM al) WHERE line_rank <= 5
  UNION ALL
  SELECT 'ECP Only', * FROM (SELECT *, row_number() OVER (PARTITION BY pers_no ORDER BY file_name, line_no) AS line_rank FROM bl) WHERE line_rank <= 5
),
unmatched AS (
  SELECT u.status, u.ecc_id, u.ecp_id, u.groups::BIGINT AS groups, CAST(s.line_rank AS INTEGER) AS line_rank, s.file_name, s.line_no,
         s.wage_type, CASE WHEN c.code IS NULL THEN 'Unknown' ELSE c.category END AS wage_category,
         CAST(s.v AS DECIMAL(18,2)) AS amount,
         CAST(CASE WHEN u.status = 'ECC Only' THEN s.v ELSE -s.v END AS DECIMAL(18,2)) AS difference
  FROM unmatched_persons u JOIN samples s ON s.pers_no = u.person AND s.side = u.status
  LEFT JOIN catalog c ON s.wage_type = c.code
)

, rows_all AS (
  SELECT 0 AS part, 'Matched' AS status, ecc_id, ecp_id, wage_type, wage_category, ecc_amount, ecp_amount, difference,
         NULL::INTEGER AS line_rank FROM matched
  UNION ALL
  SELECT 1, status, ecc_id, ecp_id, wage_type, wage_category,
         CASE WHEN status = 'ECC Only' THEN amount ELSE 0 END, CASE WHEN status = 'ECP Only' THEN amount ELSE 0 END,
         difference, line_rank FROM unmatched
),
numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY part, status, ecc_id, ecp_id, line_rank NULLS FIRST, wage_type) AS INTEGER) AS row_pos, *
  FROM rows_all
)
SELECT row_pos, status, ecc_id, ecp_id, wage_type, wage_category, CAST(ecc_amount AS DECIMAL(18,2)) AS ecc_amount,
       CAST(ecp_amount AS DECIMAL(18,2)) AS ecp_amount, difference
FROM numbered WHERE row_pos <= 1000
