-- source_quality_report: DuckDB statement of the per-file quality counts, used as the query's check.
-- Every data line is kept (resolved or not); dates and vitals come from their own statements, joined by key.
WITH r AS (SELECT DISTINCT ON (source, row_idx) * FROM visit_register), d AS (SELECT * FROM r WHERE NOT ((serial_no IS NULL OR regexp_replace(serial_no, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AND (nik IS NULL OR regexp_replace(nik, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AND (patient_name IS NULL OR regexp_replace(patient_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AND (age_text IS NULL OR regexp_replace(age_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AND (sex_text IS NULL OR regexp_replace(sex_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AND (visit_date_text IS NULL OR regexp_replace(visit_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AND (birth_date_text IS NULL OR regexp_replace(birth_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AND (address IS NULL OR regexp_replace(address, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AND (village_text IS NULL OR regexp_replace(village_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AND (district_text IS NULL OR regexp_replace(district_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AND (notes_text IS NULL OR regexp_replace(notes_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AND (exam_text IS NULL OR regexp_replace(exam_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AND (insurance_no IS NULL OR regexp_replace(insurance_no, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AND (phone_text IS NULL OR regexp_replace(phone_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = ''))
      AND coalesce(upper(regexp_replace(nik, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) <> 'NIK', true)), dim AS (
    SELECT upper(regexp_replace(village_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS name_key,
           arg_max(village_id, entry_idx) AS village_id,
           arg_max(district_id, entry_idx) AS district_id,
           arg_max(district_name, entry_idx) AS district_name,
           count(*) AS n_candidates
    FROM village_codes
    WHERE regexp_replace(village_id, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND upper(regexp_replace(village_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) <> ''
    GROUP BY 1
), clean AS (
    SELECT d.source, d.row_idx, nullif(regexp_replace(regexp_replace(d.nik, '\.0$', ''), '[^0-9]', '', 'g'), '') AS national_id, CASE WHEN upper(regexp_replace(translate(d.patient_name, chr(13) || chr(10) || chr(9), '   '), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('', 'NAN') THEN NULL ELSE upper(regexp_replace(translate(d.patient_name, chr(13) || chr(10) || chr(9), '   '), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) END AS name,
           CASE WHEN upper(regexp_replace(d.sex_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('L', 'LAKI-LAKI', 'LAKI - LAKI', 'LAKI', 'LAKI2', 'PRIA', '1') THEN '1' WHEN upper(regexp_replace(d.sex_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('P', 'PEREMPUAN', 'WANITA', 'W', '2') THEN '2' END AS sex_code, CASE WHEN regexp_extract(d.age_text, '([0-9]+)', 1) <> '' THEN nullif(TRY_CAST(regexp_extract(d.age_text, '([0-9]+)', 1) AS INTEGER), 0) END AS age_years,
           dim.village_id, dim.district_id, d.exam_text, d.visit_date_text, d.patient_name, d.program
    FROM d LEFT JOIN village_aliases a ON a.alias = nullif(lower(regexp_replace(d.village_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '')
    LEFT JOIN dim ON dim.name_key = upper(coalesce(a.village_name, nullif(lower(regexp_replace(d.village_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '')))
    
)
SELECT l.source,
       count(*) AS rows,
       CAST(count_if(regexp_full_match(coalesce(l.national_id, ''), '[0-9]{16}')) AS BIGINT) AS with_valid_id,
       count(l.name) AS with_name,
       count(v.visit_date) AS with_visit_date,
       count(b.birth_date) AS with_birth_date,
       CAST(count_if(coalesce(x.weight_kg >= 20 AND x.height_cm >= 100, false)) AS BIGINT) AS with_plausible_vitals,
       count(l.village_id) AS with_village
FROM clean l
LEFT JOIN (
WITH r AS (SELECT DISTINCT ON (source, row_idx) * FROM visit_register)
SELECT source, row_idx, coalesce(CASE WHEN regexp_full_match(regexp_replace(visit_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(substr(regexp_replace(visit_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),1,4) AS INTEGER), TRY_CAST(substr(regexp_replace(visit_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),6,2) AS INTEGER), TRY_CAST(substr(regexp_replace(visit_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),9,2) AS INTEGER)) AS DATE) WHEN regexp_full_match(regexp_replace(visit_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(substr(regexp_replace(visit_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),1,4) AS INTEGER), TRY_CAST(substr(regexp_replace(visit_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),6,2) AS INTEGER), TRY_CAST(substr(regexp_replace(visit_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),9,2) AS INTEGER)) AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(visit_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})') THEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(regexp_extract(regexp_replace(visit_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) AS INTEGER), TRY_CAST(regexp_extract(regexp_replace(visit_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 2) AS INTEGER), TRY_CAST(regexp_extract(regexp_replace(visit_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 1) AS INTEGER)) AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(visit_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})') THEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(regexp_extract(regexp_replace(visit_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})', 3) AS INTEGER), TRY_CAST(regexp_extract(regexp_replace(visit_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})', 2) AS INTEGER), TRY_CAST(regexp_extract(regexp_replace(visit_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})', 1) AS INTEGER)) AS DATE) END) AS visit_date FROM r
) v ON v.source = l.source AND v.row_idx = l.row_idx
LEFT JOIN (
WITH r AS (SELECT DISTINCT ON (source, row_idx) * FROM visit_register)
SELECT source, row_idx, coalesce(CASE WHEN regexp_matches(birth_date_text, '([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})') THEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(regexp_extract(birth_date_text, '([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})', 3) AS INTEGER), TRY_CAST(regexp_extract(birth_date_text, '([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})', 2) AS INTEGER), TRY_CAST(regexp_extract(birth_date_text, '([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})', 1) AS INTEGER)) AS DATE) END, CASE WHEN regexp_matches(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})') THEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 3) AS INTEGER), TRY_CAST(CASE WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'JAN' THEN 1 WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'FEB' THEN 2 WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'MAR' THEN 3 WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'APR' THEN 4 WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'MEI' THEN 5 WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'JUN' THEN 6 WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'JUL' THEN 7 WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'AGU' THEN 8 WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'AGS' THEN 8 WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'SEP' THEN 9 WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'OKT' THEN 10 WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'NOV' THEN 11 WHEN upper(substr(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 2), 1, 3)) = 'DES' THEN 12 END AS INTEGER), TRY_CAST(regexp_extract(birth_date_text, '([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})', 1) AS INTEGER)) AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(birth_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(substr(regexp_replace(birth_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),1,4) AS INTEGER), TRY_CAST(substr(regexp_replace(birth_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),6,2) AS INTEGER), TRY_CAST(substr(regexp_replace(birth_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),9,2) AS INTEGER)) AS DATE) WHEN regexp_full_match(regexp_replace(birth_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(substr(regexp_replace(birth_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),1,4) AS INTEGER), TRY_CAST(substr(regexp_replace(birth_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),6,2) AS INTEGER), TRY_CAST(substr(regexp_replace(birth_date_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),9,2) AS INTEGER)) AS DATE) END) AS birth_date FROM r WHERE birth_date_text IS NOT NULL
) b ON b.source = l.source AND b.row_idx = l.row_idx
LEFT JOIN (
WITH r AS (SELECT DISTINCT ON (source, row_idx) * FROM visit_register)
SELECT source, row_idx, CASE WHEN regexp_full_match(replace(regexp_replace(regexp_extract(exam_text, '(?i)B\s*B\s*[:; ]\s*([0-9.,]+)', 1), '[.,]+$', ''), ',', '.'), '[0-9]*\.?[0-9]+') THEN TRY_CAST(replace(regexp_replace(regexp_extract(exam_text, '(?i)B\s*B\s*[:; ]\s*([0-9.,]+)', 1), '[.,]+$', ''), ',', '.') AS DOUBLE) END AS weight_kg, CASE WHEN regexp_full_match(replace(regexp_replace(regexp_extract(exam_text, '(?i)T\s*B\s*[:; ]\s*([0-9.,]+)', 1), '[.,]+$', ''), ',', '.'), '[0-9]*\.?[0-9]+') THEN TRY_CAST(replace(regexp_replace(regexp_extract(exam_text, '(?i)T\s*B\s*[:; ]\s*([0-9.,]+)', 1), '[.,]+$', ''), ',', '.') AS DOUBLE) END AS height_cm FROM r WHERE exam_text IS NOT NULL
) x ON x.source = l.source AND x.row_idx = l.row_idx
GROUP BY l.source
