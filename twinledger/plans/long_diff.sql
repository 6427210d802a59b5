-- Every difference in the fixed nine-column schema, job 'default' (DuckDB reference).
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

keyed AS (
  SELECT *, coalesce(pers_no, '') || '|' || coalesce(for_period, '') || '|' || coalesce(wage_type, '') AS k FROM j
)
SELECT 'default' AS Job_ID, k AS Comparison_Key, k AS Record_ID_A, NULL::VARCHAR AS Record_ID_B,
       '__RECORD_STATUS__' AS Field_Name, 'PRESENT' AS Source_Value, 'MISSING' AS Target_Value,
       'MISSING_IN_TARGET' AS Difference_Type, TIMESTAMP '2025-01-01 00:00:00' AS Report_Timestamp
FROM keyed WHERE NOT has_b
UNION ALL
SELECT 'default', k, NULL, k, '__RECORD_STATUS__', 'MISSING', 'PRESENT', 'MISSING_IN_SOURCE', TIMESTAMP '2025-01-01 00:00:00'
FROM keyed WHERE NOT has_a
UNION ALL
SELECT 'default', k, k, k, 'wage_type_text', a_wage_type_text, b_wage_type_text, 'VALUE_MISMATCH', TIMESTAMP '2025-01-01 00:00:00'
FROM keyed WHERE has_a AND has_b AND a_wage_type_text IS DISTINCT FROM b_wage_type_text
UNION ALL
SELECT 'default', k, k, k, 'amount', a_amount, b_amount, 'VALUE_MISMATCH', TIMESTAMP '2025-01-01 00:00:00'
FROM keyed WHERE has_a AND has_b AND a_amount IS DISTINCT FROM b_amount
