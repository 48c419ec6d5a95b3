-- filter_numeric_age_rows: DuckDB statement of what the Spark job returns, used as its check.
WITH r AS (SELECT DISTINCT ON (source, row_idx) * FROM visit_register), f AS (SELECT source, row_idx, age_text, coalesce(regexp_full_match(regexp_replace(age_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]+'), false) AS hit FROM r),
s AS (SELECT source, bool_or(hit) AS anyhit FROM f GROUP BY source)
SELECT f.source, f.row_idx, f.age_text FROM f JOIN s USING (source) WHERE hit OR NOT anyhit
