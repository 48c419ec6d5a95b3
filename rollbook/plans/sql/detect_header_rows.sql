-- detect_header_rows: DuckDB statement of what the Spark job returns, used as its check.
WITH bad AS (SELECT DISTINCT source, sheet_idx FROM sheet_cells WHERE error IS NOT NULL),
rd AS (SELECT c.* FROM sheet_cells c ANTI JOIN bad USING (source, sheet_idx) WHERE c.error IS NULL), hits AS (SELECT source, sheet_idx, min(row_idx) FILTER (WHERE row_idx < 12 AND coalesce(contains(upper(array_to_string(cells, ' ')), 'NAMA') OR contains(upper(array_to_string(cells, ' ')), 'NIK') OR contains(upper(array_to_string(cells, ' ')), 'TANGGAL') OR contains(upper(array_to_string(cells, ' ')), 'ALAMAT') OR contains(upper(array_to_string(cells, ' ')), 'JK'), false)) AS h FROM rd GROUP BY 1, 2),
det AS (SELECT s.source, s.sheet_idx, CAST(coalesce(s.h, 5) AS BIGINT) AS header_row, list_transform(r.cells, lambda z: regexp_replace(z, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS headers
  FROM hits s LEFT JOIN rd r ON r.source = s.source AND r.sheet_idx = s.sheet_idx AND r.row_idx = coalesce(s.h, 5))
SELECT source, sheet_idx, header_row, headers FROM det
