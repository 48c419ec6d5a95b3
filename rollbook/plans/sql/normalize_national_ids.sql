-- normalize_national_ids: DuckDB statement of what the Spark job returns, used as its check.
WITH r AS (SELECT DISTINCT ON (source, row_idx) * FROM visit_register)
SELECT source, row_idx, nullif(regexp_replace(regexp_replace(nik, '\.0$', ''), '[^0-9]', '', 'g'), '') AS national_id, regexp_full_match(nullif(regexp_replace(regexp_replace(nik, '\.0$', ''), '[^0-9]', '', 'g'), ''), '[0-9]{16}') AS is_16 FROM r
