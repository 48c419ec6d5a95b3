-- scrub_control_characters: DuckDB statement of what the Spark job returns, used as its check.
WITH r AS (SELECT DISTINCT ON (source, row_idx) * FROM visit_register)
SELECT source, row_idx, translate(patient_name, chr(13) || chr(10) || chr(9), '   ') AS patient_name, translate(address, chr(13) || chr(10) || chr(9), '   ') AS address, translate(notes_text, chr(13) || chr(10) || chr(9), '   ') AS notes_text, translate(exam_text, chr(13) || chr(10) || chr(9), '   ') AS exam_text FROM r
