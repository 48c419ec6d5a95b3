-- duplicate_sends: DuckDB statement of what the Spark job returns, used as its check.
SELECT source, ordinal, count(*) AS accepted, count(DISTINCT run_id) AS runs, min(sent_at) AS first_at, max(sent_at) AS last_at
FROM response_log
WHERE kind = 'request' AND status = 200 AND error IS NULL AND NOT coalesce(contains(lower(body), 'login'), false)
GROUP BY 1, 2 HAVING count(*) >= 2
