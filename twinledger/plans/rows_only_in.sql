-- First row of each one-sided key with five compared columns (DuckDB reference).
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

x AS (SELECT 1)
SELECT 'a' AS side, pers_no, for_period, wage_type, a_emp_name AS c1, a_pay_area AS c2, a_pay_date AS c3,
       a_wage_type_text AS c4, a_number AS c5
FROM j WHERE NOT has_b
UNION ALL
SELECT 'b', pers_no, for_period, wage_type, b_emp_name, b_pay_area, b_pay_date, b_wage_type_text, b_number
FROM j WHERE NOT has_a
