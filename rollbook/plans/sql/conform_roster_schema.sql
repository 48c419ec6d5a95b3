-- conform_roster_schema: DuckDB statement of what the Spark job returns, used as its check.
WITH r AS (SELECT DISTINCT ON (source, row_idx) * FROM visit_register)
SELECT r.source, r.row_idx, p.layout, r.insurance_no, r.phone_text, r.birth_date_text, r.address, r.exam_text, r.notes_text
FROM r LEFT JOIN program_config p ON p.program = r.program
