-- flatten_two_level_header: DuckDB statement of what the Spark job returns, used as its check.
WITH bad AS (SELECT DISTINCT source, sheet_idx FROM sheet_cells WHERE error IS NOT NULL),
rd AS (SELECT c.* FROM sheet_cells c ANTI JOIN bad USING (source, sheet_idx) WHERE c.error IS NULL),
t AS (SELECT source, sheet_idx, coalesce(cells, CAST([] AS VARCHAR[])) AS c FROM rd WHERE row_idx = 4),
b AS (SELECT source, sheet_idx, coalesce(cells, CAST([] AS VARCHAR[])) AS c FROM rd WHERE row_idx = 5),
tb AS (SELECT t.source, t.sheet_idx, t.c AS tc, b.c AS bc FROM t JOIN b USING (source, sheet_idx) WHERE greatest(len(t.c), len(b.c)) >= 1),
p AS (SELECT source, sheet_idx, tc, bc, unnest(generate_series(1, greatest(len(tc), len(bc)))) AS pos FROM tb),
cl AS (SELECT source, sheet_idx, pos, CASE WHEN tc[pos] IS NULL OR regexp_replace(tc[pos], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '' OR starts_with(regexp_replace(tc[pos], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'Unnamed') THEN NULL ELSE regexp_replace(tc[pos], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS tcl, CASE WHEN bc[pos] IS NULL OR regexp_replace(bc[pos], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '' OR starts_with(regexp_replace(bc[pos], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'Unnamed') THEN NULL ELSE regexp_replace(bc[pos], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS bcl FROM p),
f AS (SELECT *, last_value(tcl IGNORE NULLS) OVER (PARTITION BY source, sheet_idx ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tf FROM cl)
SELECT source, sheet_idx, CAST(pos AS INTEGER) AS pos, nullif(concat_ws(' ', tf, bcl), '') AS label FROM f
