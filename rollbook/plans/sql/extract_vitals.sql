-- extract_vitals: DuckDB statement of what the Spark job returns, used as its check.
WITH r AS (SELECT DISTINCT ON (source, row_idx) * FROM visit_register)
SELECT source, row_idx, CASE WHEN regexp_full_match(replace(regexp_replace(regexp_extract(exam_text, '(?i)B\s*B\s*[:; ]\s*([0-9.,]+)', 1), '[.,]+$', ''), ',', '.'), '[0-9]*\.?[0-9]+') THEN TRY_CAST(replace(regexp_replace(regexp_extract(exam_text, '(?i)B\s*B\s*[:; ]\s*([0-9.,]+)', 1), '[.,]+$', ''), ',', '.') AS DOUBLE) END AS weight_kg, CASE WHEN regexp_full_match(replace(regexp_replace(regexp_extract(exam_text, '(?i)T\s*B\s*[:; ]\s*([0-9.,]+)', 1), '[.,]+$', ''), ',', '.'), '[0-9]*\.?[0-9]+') THEN TRY_CAST(replace(regexp_replace(regexp_extract(exam_text, '(?i)T\s*B\s*[:; ]\s*([0-9.,]+)', 1), '[.,]+$', ''), ',', '.') AS DOUBLE) END AS height_cm FROM r WHERE exam_text IS NOT NULL
