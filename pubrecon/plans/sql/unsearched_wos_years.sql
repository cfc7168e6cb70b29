-- New Dimensions records per institution and year, and whether a WoS export asked for that year.
WITH
-- @chain
, years AS (
  SELECT institution_id, publication_year, count(*) AS new_records, count(*) FILTER (ca_status = 'unknown') AS unknown_ca
  FROM supplemented GROUP BY ALL
)
SELECT institution_id, publication_year, new_records, unknown_ca,
  CASE WHEN publication_year IS NOT NULL THEN EXISTS (
    SELECT 1 FROM export_files f WHERE f.institution_id = y.institution_id AND f.database = 'WoS' AND y.publication_year BETWEEN f.year_from AND f.year_to
  ) END AS wos_searched
FROM years y
