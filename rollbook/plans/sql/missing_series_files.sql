-- Expected file numbers 4..11 absent from each batch folder of the residents series.
WITH s AS (
  SELECT DISTINCT regexp_extract(source, '^(.*)/[^/]*$', 1) AS batch,
         TRY_CAST(nullif(regexp_extract(source, '(?i)/DATA\s*([0-9]+)\.xlsx$', 1), '') AS INTEGER) AS file_no
  FROM visit_register WHERE program = 'residents'
), e AS (SELECT DISTINCT batch, unnest(range(4, 12)) AS file_no FROM s)
SELECT CAST(batch AS VARCHAR) AS batch, CAST(file_no AS INTEGER) AS file_no FROM e
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.batch = e.batch AND s.file_no = e.file_no)
