-- escape_formula_cells: DuckDB statement of what the Spark job returns, used as its check.
WITH r AS (SELECT DISTINCT ON (source, row_idx) * FROM visit_register)
SELECT source, row_idx, CASE WHEN starts_with(regexp_replace(patient_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '=') THEN '''' || patient_name ELSE patient_name END AS patient_name_safe FROM r
