-- unreadable_sheets: DuckDB statement of what the Spark job returns, used as its check.
SELECT source, sheet_idx, arg_min(sheet_name, error) AS sheet_name, min(error) AS error FROM sheet_cells WHERE error IS NOT NULL GROUP BY 1, 2
