-- parse_age_years: DuckDB statement of what the Spark job returns, used as its check.
WITH r AS (SELECT DISTINCT ON (source, row_idx) * FROM visit_register)
SELECT source, row_idx, CASE WHEN regexp_extract(age_text, '([0-9]+)', 1) <> '' THEN nullif(TRY_CAST(regexp_extract(age_text, '([0-9]+)', 1) AS INTEGER), 0) END AS age_years FROM r
