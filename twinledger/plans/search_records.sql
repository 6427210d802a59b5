-- New lines without filters: the first 100 in file order with amount values (DuckDB reference).
SELECT row_number() OVER (ORDER BY file_name, line_no)::BIGINT AS row_pos, file_name, line_no, pers_no, for_period, wage_type,
       amount, coalesce(CASE WHEN regexp_full_match(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[(][+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})[)]') THEN -TRY_CAST(substr(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), 2, length(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '')) - 2) AS DECIMAL(18,2)) WHEN regexp_full_match(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})-') THEN -TRY_CAST(substr(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), 1, length(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '')) - 1) AS DECIMAL(18,2)) WHEN regexp_full_match(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', ''), '[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})') THEN TRY_CAST(replace(regexp_replace(amount, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), ',', '') AS DECIMAL(18,2)) END, CAST(0.00 AS DECIMAL(18,2))) AS amount_value, count(*) OVER ()::BIGINT AS total_matches
FROM new_lines QUALIFY row_pos <= 100
