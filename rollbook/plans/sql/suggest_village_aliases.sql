-- Official village keys nearest by edit distance (at most 2) to each unmatched village key.
WITH r AS (SELECT DISTINCT ON (source, row_idx) * FROM visit_register),
k AS (
  SELECT upper(coalesce(a.village_name, v)) AS village_key
  FROM (SELECT nullif(lower(regexp_replace(village_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS v FROM r) t
  LEFT JOIN village_aliases a ON a.alias = t.v
),
dim AS (
  SELECT DISTINCT upper(regexp_replace(village_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS name_key
  FROM village_codes
  WHERE regexp_replace(village_id, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
    AND upper(regexp_replace(village_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) <> ''
),
u AS (
  SELECT village_key, count(*) AS rows FROM k
  WHERE village_key IS NOT NULL AND village_key <> '' AND village_key NOT IN (SELECT name_key FROM dim)
  GROUP BY 1
),
d AS (SELECT u.village_key, dim.name_key AS suggestion, levenshtein(u.village_key, dim.name_key) AS distance, u.rows FROM u, dim),
m AS (SELECT village_key, min(distance) AS md FROM d GROUP BY 1)
SELECT d.village_key, d.suggestion, CAST(d.distance AS INTEGER) AS distance, CAST(d.rows AS BIGINT) AS rows
FROM d JOIN m ON d.village_key = m.village_key AND d.distance = m.md
WHERE m.md <= 2
