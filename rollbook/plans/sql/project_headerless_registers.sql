-- project_headerless_registers: DuckDB statement of what the Spark job returns, used as its check.
WITH bad AS (SELECT DISTINCT source, sheet_idx FROM sheet_cells WHERE error IS NOT NULL),
rd AS (SELECT c.* FROM sheet_cells c ANTI JOIN bad USING (source, sheet_idx) WHERE c.error IS NULL), hl AS (SELECT source, sheet_idx, row_idx, cells[1] AS nik_raw, cells[2] AS name_raw, cells[3] AS age_raw, cells[13] AS sex_raw,
    cells[14] AS village_raw, cells[17] AS notes_raw, cells[18] AS exam_raw
  FROM rd WHERE contains(source, '/register_id_first/') AND NOT coalesce(upper(regexp_replace(cells[1], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'NIK', false))
SELECT * FROM hl
