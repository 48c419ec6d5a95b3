-- advance_send_offsets: DuckDB statement of what the Spark job returns, used as its check.
WITH req AS (
  SELECT l.source, l.ordinal,
    coalesce(l.status IN (200, 302) AND l.error IS NULL AND NOT coalesce(contains(lower(l.body), 'login'), false), false) AS ok
  FROM response_log l LEFT JOIN send_offsets o USING (source)
  WHERE l.kind = 'request' AND l.ordinal IS NOT NULL AND l.ordinal >= coalesce(o.last_row, 0)),
per AS (SELECT source, ordinal, bool_or(ok) AS ok FROM req GROUP BY 1, 2),
f AS (SELECT source, min(ordinal) FILTER (WHERE NOT ok) AS f FROM per GROUP BY 1),
best AS (SELECT per.source, max(per.ordinal) + 1 AS nxt FROM per JOIN f USING (source) WHERE per.ok AND (f.f IS NULL OR per.ordinal < f.f) GROUP BY 1),
src AS (SELECT source FROM send_offsets UNION SELECT source FROM response_log)
SELECT src.source, CAST(greatest(coalesce(o.last_row, 0), coalesce(best.nxt, 0)) AS BIGINT) AS last_row
FROM src LEFT JOIN send_offsets o USING (source) LEFT JOIN best USING (source)
