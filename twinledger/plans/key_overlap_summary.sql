-- Overlap of the two exports on the key columns alone (DuckDB reference).
WITH
a AS (SELECT DISTINCT pers_no, for_period, wage_type FROM legacy_lines),
b AS (SELECT DISTINCT pers_no, for_period, wage_type FROM new_lines),
j AS (
  SELECT a.pers_no IS NOT NULL OR a.for_period IS NOT NULL OR a.wage_type IS NOT NULL OR ina AS has_a, inb AS has_b
  FROM (SELECT *, true AS ina FROM a) a FULL OUTER JOIN (SELECT *, true AS inb FROM b) b
    ON a.pers_no IS NOT DISTINCT FROM b.pers_no AND a.for_period IS NOT DISTINCT FROM b.for_period
   AND a.wage_type IS NOT DISTINCT FROM b.wage_type
),
counts AS (
  SELECT count(*) FILTER (WHERE has_a)::BIGINT AS total_in_a, count(*) FILTER (WHERE coalesce(has_b, false))::BIGINT AS total_in_b,
         count(*) FILTER (WHERE has_a AND coalesce(has_b, false))::BIGINT AS common_records,
         count(*) FILTER (WHERE has_a AND NOT coalesce(has_b, false))::BIGINT AS only_in_a,
         count(*) FILTER (WHERE NOT coalesce(has_a, false) AND has_b)::BIGINT AS only_in_b,
         count(*) FILTER (WHERE has_a AND coalesce(has_b, false))::BIGINT AS identical_records,
         0::BIGINT AS records_with_differences
  FROM j
)
SELECT *, CASE WHEN greatest(total_in_a, total_in_b) = 0 THEN 0.0
               ELSE CAST(round(CAST(common_records AS DECIMAL(38,10)) * 100 / greatest(total_in_a, total_in_b), 2) AS DOUBLE) END AS match_rate
FROM counts
