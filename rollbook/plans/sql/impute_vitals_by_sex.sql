-- impute_vitals_by_sex: DuckDB statement of what the Spark job returns, used as its check.
WITH r AS (SELECT DISTINCT ON (source, row_idx) * FROM visit_register), v AS (SELECT source, row_idx, CASE WHEN regexp_full_match(replace(regexp_replace(regexp_extract(exam_text, '(?i)B\s*B\s*[:; ]\s*([0-9.,]+)', 1), '[.,]+$', ''), ',', '.'), '[0-9]*\.?[0-9]+') THEN TRY_CAST(replace(regexp_replace(regexp_extract(exam_text, '(?i)B\s*B\s*[:; ]\s*([0-9.,]+)', 1), '[.,]+$', ''), ',', '.') AS DOUBLE) END AS w, nullif(CASE WHEN regexp_full_match(replace(regexp_replace(regexp_extract(exam_text, '(?i)T\s*B\s*[:; ]\s*([0-9.,]+)', 1), '[.,]+$', ''), ',', '.'), '[0-9]*\.?[0-9]+') THEN TRY_CAST(replace(regexp_replace(regexp_extract(exam_text, '(?i)T\s*B\s*[:; ]\s*([0-9.,]+)', 1), '[.,]+$', ''), ',', '.') AS DOUBLE) END, 0) AS h0, CASE WHEN regexp_full_match(replace(regexp_replace(regexp_extract(exam_text, '(?i)T\s*B\s*[:; ]\s*([0-9.,]+)', 1), '[.,]+$', ''), ',', '.'), '[0-9]*\.?[0-9]+') THEN TRY_CAST(replace(regexp_replace(regexp_extract(exam_text, '(?i)T\s*B\s*[:; ]\s*([0-9.,]+)', 1), '[.,]+$', ''), ',', '.') AS DOUBLE) END AS h, CASE WHEN upper(regexp_replace(sex_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('L', 'LAKI-LAKI', 'LAKI - LAKI', 'LAKI', 'LAKI2', 'PRIA', '1') THEN '1' WHEN upper(regexp_replace(sex_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('P', 'PEREMPUAN', 'WANITA', 'W', '2') THEN '2' END AS s FROM r)
SELECT source, row_idx, w AS weight_kg, h AS height_cm,
  coalesce(w, CASE WHEN s = '1' THEN 55.0 ELSE 65.0 END) AS weight_est,
  coalesce(h0, CASE WHEN s = '1' THEN 160.0 ELSE 170.0 END) AS height_est,
  w IS NULL AS weight_imputed, h0 IS NULL AS height_imputed FROM v
