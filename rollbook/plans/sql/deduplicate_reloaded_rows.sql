-- deduplicate_reloaded_rows: DuckDB statement of what the Spark job returns, used as its check.
SELECT source, row_idx, any_value(nik) AS nik, any_value(loaded_at) AS loaded_at, count(*) AS copies FROM visit_register GROUP BY 1, 2
