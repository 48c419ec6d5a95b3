-- project_sheet_rows: DuckDB statement of what the Spark job returns, used as its check.
WITH bad AS (SELECT DISTINCT source, sheet_idx FROM sheet_cells WHERE error IS NOT NULL),
rd AS (SELECT c.* FROM sheet_cells c ANTI JOIN bad USING (source, sheet_idx) WHERE c.error IS NULL), hits AS (SELECT source, sheet_idx, min(row_idx) FILTER (WHERE row_idx < 12 AND coalesce(contains(upper(array_to_string(cells, ' ')), 'NAMA') OR contains(upper(array_to_string(cells, ' ')), 'NIK') OR contains(upper(array_to_string(cells, ' ')), 'TANGGAL') OR contains(upper(array_to_string(cells, ' ')), 'ALAMAT') OR contains(upper(array_to_string(cells, ' ')), 'JK'), false)) AS h FROM rd GROUP BY 1, 2),
det AS (SELECT s.source, s.sheet_idx, CAST(coalesce(s.h, 5) AS BIGINT) AS header_row, list_transform(r.cells, lambda z: regexp_replace(z, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS headers
  FROM hits s LEFT JOIN rd r ON r.source = s.source AND r.sheet_idx = s.sheet_idx AND r.row_idx = coalesce(s.h, 5)), bnd AS (SELECT *, CAST(list_position(list_transform(headers, lambda h: coalesce(contains(upper(h), 'NAMA'), false)), true) AS INTEGER) AS name_pos, CAST(list_position(list_transform(headers, lambda h: coalesce(contains(upper(h), 'NIK'), false)), true) AS INTEGER) AS nik_pos, CAST(list_position(list_transform(headers, lambda h: coalesce(contains(upper(h), 'ALAMAT'), false)), true) AS INTEGER) AS address_pos, CAST(list_position(list_transform(headers, lambda h: coalesce(regexp_replace(upper(h), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = 'JK', false)), true) AS INTEGER) AS sex_pos, CAST(list_position(list_transform(headers, lambda h: coalesce((contains(upper(h), 'TANGGAL') OR (contains(upper(h), 'TGL') AND contains(upper(h), 'LAHIR'))), false)), true) AS INTEGER) AS birth_pos FROM det), proj AS (SELECT r.source, r.sheet_idx, r.sheet_name, r.row_idx, r.cells[b.name_pos] AS name_raw, r.cells[b.nik_pos] AS nik_raw,
    r.cells[b.birth_pos] AS birth_raw, r.cells[b.address_pos] AS address_raw, r.cells[b.sex_pos] AS sex_raw
  FROM rd r JOIN bnd b USING (source, sheet_idx)
  WHERE len(list_filter([CASE WHEN name_pos IS NULL THEN 'name' END, CASE WHEN nik_pos IS NULL THEN 'nik' END, CASE WHEN birth_pos IS NULL THEN 'birth' END], lambda x: x IS NOT NULL)) = 0 AND r.row_idx > b.header_row),
projd AS (SELECT * FROM proj WHERE NOT ((name_raw IS NULL OR regexp_replace(name_raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AND (nik_raw IS NULL OR regexp_replace(nik_raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AND (birth_raw IS NULL OR regexp_replace(birth_raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')))
SELECT source, sheet_idx, row_idx, name_raw, nik_raw, birth_raw, address_raw, sex_raw FROM projd
