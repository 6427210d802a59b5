-- Capped samples per class of the keyed comparison with shown and total counts (DuckDB reference).
WITH
a AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pers_no, for_period, wage_type ORDER BY file_name, line_no) AS rn FROM legacy_lines
  ) WHERE rn = 1
),
b AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pers_no, for_period, wage_type ORDER BY file_name, line_no) AS rn FROM new_lines
  ) WHERE rn = 1
),
j AS (
  SELECT coalesce(a.pers_no, b.pers_no) AS pers_no, coalesce(a.for_period, b.for_period) AS for_period,
         coalesce(a.wage_type, b.wage_type) AS wage_type,
         a.file_name IS NOT NULL AS has_a, b.file_name IS NOT NULL AS has_b,
         a.emp_name AS a_emp_name, b.emp_name AS b_emp_name, a.pay_area AS a_pay_area, b.pay_area AS b_pay_area,
         a.pay_date AS a_pay_date, b.pay_date AS b_pay_date, a.wage_type_text AS a_wage_type_text,
         b.wage_type_text AS b_wage_type_text, a.number AS a_number, b.number AS b_number,
         a.amount AS a_amount, b.amount AS b_amount
  FROM a FULL OUTER JOIN b
    ON a.pers_no IS NOT DISTINCT FROM b.pers_no AND a.for_period IS NOT DISTINCT FROM b.for_period
   AND a.wage_type IS NOT DISTINCT FROM b.wage_type
),

report AS (
  SELECT pers_no, for_period, wage_type, has_a, has_b,
         CASE WHEN has_a AND has_b THEN list_transform(list_filter([
           {'column': 'emp_name', 'value_a': a_emp_name, 'value_b': b_emp_name, 'd': CASE WHEN a_emp_name IS NULL AND b_emp_name IS NULL THEN false WHEN a_emp_name IS NULL OR b_emp_name IS NULL THEN true ELSE lower(regexp_replace(a_emp_name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) <> lower(regexp_replace(b_emp_name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END},
           {'column': 'pay_area', 'value_a': a_pay_area, 'value_b': b_pay_area, 'd': CASE WHEN a_pay_area IS NULL AND b_pay_area IS NULL THEN false WHEN a_pay_area IS NULL OR b_pay_area IS NULL THEN true ELSE lower(regexp_replace(a_pay_area, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) <> lower(regexp_replace(b_pay_area, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END},
           {'column': 'pay_date', 'value_a': a_pay_date, 'value_b': b_pay_date, 'd': CASE WHEN a_pay_date IS NULL AND b_pay_date IS NULL THEN false WHEN a_pay_date IS NULL OR b_pay_date IS NULL THEN true ELSE lower(regexp_replace(a_pay_date, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) <> lower(regexp_replace(b_pay_date, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END},
           {'column': 'wage_type_text', 'value_a': a_wage_type_text, 'value_b': b_wage_type_text, 'd': CASE WHEN a_wage_type_text IS NULL AND b_wage_type_text IS NULL THEN false WHEN a_wage_type_text IS NULL OR b_wage_type_text IS NULL THEN true ELSE lower(regexp_replace(a_wage_type_text, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) <> lower(regexp_replace(b_wage_type_text, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END},
           {'column': 'number', 'value_a': a_number, 'value_b': b_number, 'd': CASE WHEN a_number IS NULL AND b_number IS NULL THEN false WHEN a_number IS NULL OR b_number IS NULL THEN true ELSE lower(regexp_replace(a_number, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) <> lower(regexp_replace(b_number, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END},
           {'column': 'amount', 'value_a': a_amount, 'value_b': b_amount, 'd': CASE WHEN a_amount IS NULL AND b_amount IS NULL THEN false WHEN a_amount IS NULL OR b_amount IS NULL THEN true ELSE lower(regexp_replace(a_amount, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) <> lower(regexp_replace(b_amount, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END}
         ], lambda x: x.d), lambda x: {'column': x['column'], 'value_a': x.value_a, 'value_b': x.value_b})
         ELSE [] END AS diffs
  FROM j
),
classified AS (
  SELECT pers_no, for_period, wage_type, diffs,
         CASE WHEN NOT has_b THEN 'only_in_a' WHEN NOT has_a THEN 'only_in_b'
              WHEN len(diffs) = 0 THEN 'identical' ELSE 'different' END AS class
  FROM report
)

, ranked AS (
  SELECT class, pers_no, for_period, wage_type,
         row_number() OVER (PARTITION BY class ORDER BY pers_no ASC NULLS FIRST, for_period ASC NULLS FIRST, wage_type ASC NULLS FIRST) AS sample_rank,
         count(*) OVER (PARTITION BY class) AS total
  FROM classified
),
capped AS (
  SELECT *, CASE class WHEN 'different' THEN 500 WHEN 'identical' THEN 50 ELSE 100 END AS cap FROM ranked
)
SELECT class, CAST(sample_rank AS INTEGER) AS sample_rank, pers_no, for_period, wage_type,
       least(total, cap)::BIGINT AS shown, total::BIGINT AS total
FROM capped WHERE sample_rank <= cap
