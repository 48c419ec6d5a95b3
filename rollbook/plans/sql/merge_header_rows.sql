-- merge_header_rows: DuckDB statement of what the Spark job returns, used as its check.
WITH bad AS (SELECT DISTINCT source, sheet_idx FROM sheet_cells WHERE error IS NOT NULL),
rd AS (SELECT c.* FROM sheet_cells c ANTI JOIN bad USING (source, sheet_idx) WHERE c.error IS NULL),
m AS (SELECT source, sheet_idx, row_idx, cells FROM rd WHERE row_idx BETWEEN 7 AND 10),
n AS (SELECT source, sheet_idx, max(coalesce(len(cells), 0)) AS n FROM m GROUP BY 1, 2),
p AS (SELECT source, sheet_idx, unnest(generate_series(1, n)) AS pos FROM n WHERE n >= 1),
v AS (SELECT p.source, p.sheet_idx, p.pos, m.row_idx, regexp_replace(m.cells[p.pos], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS v FROM p JOIN m USING (source, sheet_idx) WHERE NOT (m.cells[p.pos] IS NULL OR regexp_replace(m.cells[p.pos], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = ''))
SELECT p.source, p.sheet_idx, CAST(p.pos AS INTEGER) AS pos,
  nullif(regexp_replace(string_agg(v.v, ' ' ORDER BY v.row_idx), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '') AS label
FROM p LEFT JOIN v USING (source, sheet_idx, pos) GROUP BY 1, 2, 3
