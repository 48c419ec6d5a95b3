-- normalize_phone_numbers: DuckDB statement of what the Spark job returns, used as its check.
WITH r AS (SELECT DISTINCT ON (source, row_idx) * FROM visit_register)
SELECT source, row_idx, nullif(regexp_replace(phone_text, '[^0-9+]', '', 'g'), '') AS phone FROM r WHERE phone_text IS NOT NULL
