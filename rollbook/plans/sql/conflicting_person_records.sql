-- conflicting_person_records: DuckDB statement of what the Spark job returns, used as its check.
WITH r AS (SELECT DISTINCT ON (source, row_idx) * FROM visit_register), v AS (SELECT nullif(regexp_replace(regexp_replace(nik, '\.0$', ''), '[^0-9]', '', 'g'), '') AS national_id, CASE WHEN upper(regexp_replace(translate(patient_name, chr(13) || chr(10) || chr(9), '   '), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('', 'NAN', 'NONE') THEN NULL ELSE upper(regexp_replace(translate(patient_name, chr(13) || chr(10) || chr(9), '   '), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) END AS name, coalesce(CASE WHEN regexp_matches(birth_date_text, '([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})') THEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(regexp_extract(birth_date_text, '([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})', 3) AS INTEGER), TRY_CAST(regexp_extract(birth_date_text, '([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})', 2) AS INTEGER), TRY_CAST(regexp_extract(birth_date_text, '([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})', 1) AS INTEGER)) AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})') THEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 3) AS INTEGER), TRY_CAST(CASE WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'JAN' THEN 1 WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'FEB' THEN 2 WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'MAR' THEN 3 WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'APR' THEN 4 WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'MEI' THEN 5 WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'JUN' THEN 6 WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'JUL' THEN 7 WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'AGU' THEN 8 WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'AGS' THEN 8 WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'SEP' THEN 9 WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'OKT' THEN 10 WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'NOV' THEN 11 WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'DES' THEN 12 END AS INTEGER), TRY_CAST(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 1) AS INTEGER)) AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(birth_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(substr(regexp_replace(birth_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),1,4) AS INTEGER), TRY_CAST(substr(regexp_replace(birth_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),6,2) AS INTEGER), TRY_CAST(substr(regexp_replace(birth_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),9,2) AS INTEGER)) AS DATE) WHEN regexp_full_match(regexp_replace(birth_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(substr(regexp_replace(birth_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),1,4) AS INTEGER), TRY_CAST(substr(regexp_replace(birth_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),6,2) AS INTEGER), TRY_CAST(substr(regexp_replace(birth_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),9,2) AS INTEGER)) AS DATE) END) AS b FROM r),
g AS (SELECT national_id, list_sort(list_distinct(list(name))) AS names, list_sort(list_distinct(list(b))) AS birth_dates, count(*) AS rows
      FROM v WHERE regexp_full_match(national_id, '[0-9]{16}') GROUP BY 1)
SELECT * FROM g WHERE len(names) >= 2 OR len(birth_dates) >= 2
