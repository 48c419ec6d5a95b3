-- resolve_facility_names: DuckDB statement of what the Spark job returns, used as its check.
SELECT p.program, p.facility_code, upper(regexp_replace(f.name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS facility_name
FROM program_config p LEFT JOIN facility_codes f ON f.code = p.facility_code
