-- clean_headerless_registers: DuckDB statement of what the Spark job returns, used as its check.
WITH bad AS (SELECT DISTINCT source, sheet_idx FROM sheet_cells WHERE error IS NOT NULL),
rd AS (SELECT c.* FROM sheet_cells c ANTI JOIN bad USING (source, sheet_idx) WHERE c.error IS NULL), hl AS (SELECT source, sheet_idx, row_idx, cells[1] AS nik_raw, cells[2] AS name_raw, cells[3] AS age_raw, cells[13] AS sex_raw,
    cells[14] AS village_raw, cells[17] AS notes_raw, cells[18] AS exam_raw
  FROM rd WHERE contains(source, '/register_id_first/') AND NOT coalesce(upper(regexp_replace(cells[1], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'NIK', false)), dim AS (
    SELECT upper(regexp_replace(village_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS name_key,
           arg_max(village_id, entry_idx) AS village_id,
           arg_max(district_id, entry_idx) AS district_id,
           arg_max(district_name, entry_idx) AS district_name,
           count(*) AS n_candidates
    FROM village_codes
    WHERE regexp_replace(village_id, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND upper(regexp_replace(village_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) <> ''
    GROUP BY 1
),
f AS (SELECT *, coalesce(regexp_full_match(regexp_replace(age_raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]+'), false) AS hit FROM hl),
s AS (SELECT source, bool_or(hit) AS anyhit FROM f GROUP BY 1),
k AS (SELECT f.* FROM f JOIN s USING (source) WHERE hit OR NOT anyhit)
SELECT k.source, k.row_idx, nullif(regexp_replace(regexp_replace(k.nik_raw, '\.0$', ''), '[^0-9]', '', 'g'), '') AS national_id, CASE WHEN upper(regexp_replace(translate(k.name_raw, chr(13) || chr(10) || chr(9), '   '), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('', 'NAN', 'NONE') THEN NULL ELSE upper(regexp_replace(translate(k.name_raw, chr(13) || chr(10) || chr(9), '   '), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) END AS name, CASE WHEN regexp_extract(k.age_raw, '([0-9]+)', 1) <> '' THEN nullif(TRY_CAST(regexp_extract(k.age_raw, '([0-9]+)', 1) AS INTEGER), 0) END AS age_years,
  CASE WHEN upper(regexp_replace(k.sex_raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('L', 'LAKI-LAKI', 'LAKI - LAKI', 'LAKI', 'LAKI2', 'PRIA', '1') THEN '1' WHEN upper(regexp_replace(k.sex_raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('P', 'PEREMPUAN', 'WANITA', 'W', '2') THEN '2' END AS sex_code, CASE WHEN regexp_full_match(replace(regexp_replace(regexp_extract(k.exam_raw, '(?i)B\s*B\s*[:; ]\s*([0-9.,]+)', 1), '[.,]+$', ''), ',', '.'), '[0-9]*\.?[0-9]+') THEN TRY_CAST(replace(regexp_replace(regexp_extract(k.exam_raw, '(?i)B\s*B\s*[:; ]\s*([0-9.,]+)', 1), '[.,]+$', ''), ',', '.') AS DOUBLE) END AS weight_kg, CASE WHEN regexp_full_match(replace(regexp_replace(regexp_extract(k.exam_raw, '(?i)T\s*B\s*[:; ]\s*([0-9.,]+)', 1), '[.,]+$', ''), ',', '.'), '[0-9]*\.?[0-9]+') THEN TRY_CAST(replace(regexp_replace(regexp_extract(k.exam_raw, '(?i)T\s*B\s*[:; ]\s*([0-9.,]+)', 1), '[.,]+$', ''), ',', '.') AS DOUBLE) END AS height_cm, dim.village_id, dim.district_id
FROM k LEFT JOIN village_aliases a ON a.alias = nullif(lower(regexp_replace(k.village_raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '')
    LEFT JOIN dim ON dim.name_key = upper(coalesce(a.village_name, nullif(lower(regexp_replace(k.village_raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), ''))) WHERE dim.village_id IS NOT NULL
