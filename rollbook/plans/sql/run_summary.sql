-- run_summary: DuckDB statement of what the Spark job returns, used as its check.
WITH lab AS (
  SELECT *, error IS NOT NULL AS network_error,
    coalesce(error IS NOT NULL OR status IS NULL OR status IN (401, 403)
      OR coalesce(list_bool_or(list_transform(redirects, lambda x: contains(lower(x), 'login'))), false)
      OR (coalesce(contains(lower(body), 'login'), false) AND NOT coalesce(contains(lower(body), 'selamat datang di aplikasi skrining'), false))
      OR coalesce(contains(lower(body), 'session expired'), false)
      OR (coalesce(contains(lower(body), 'sesi'), false) AND coalesce(contains(lower(body), 'expired'), false)), false) AS expired,
    CASE WHEN kind IN ('login', 'relogin') THEN coalesce(status IN (200, 302), false)
      AND NOT (coalesce(status = 200, false) AND coalesce(contains(lower(body), 'login'), false) AND NOT coalesce(contains(lower(body), 'selamat datang di aplikasi skrining'), false)) END AS login_ok
  FROM response_log)
SELECT run_id,
  CAST(count_if(kind = 'request' AND NOT network_error) AS BIGINT) AS attempts,
  CAST(count_if(kind = 'request' AND network_error) AS BIGINT) AS network_errors,
  CAST(count_if(kind = 'request' AND NOT network_error AND expired) AS BIGINT) AS expiries,
  CAST(CASE WHEN arg_min(login_ok, sent_at) FILTER (WHERE kind = 'login') = false THEN 1 ELSE 0 END AS INTEGER) AS login_failed,
  CAST(count_if(kind = 'relogin' AND login_ok) AS BIGINT) AS relogin_ok,
  CAST(count_if(kind = 'relogin' AND NOT login_ok) AS BIGINT) AS relogin_failed
FROM lab GROUP BY run_id
