-- Per institution and year: records, CA records and the change from the year before.
WITH
-- @chain
, y AS (
  SELECT institution_id, publication_year, count(*) AS records,
    count(*) FILTER (WHERE ca_status IN ('matched', 'inferred')) AS ca_records
  FROM combined WHERE publication_year IS NOT NULL GROUP BY 1, 2
)
SELECT y.institution_id, y.publication_year, y.records, y.ca_records, p.records AS prev_records, y.records - p.records AS change
FROM y LEFT JOIN y p ON p.institution_id = y.institution_id AND p.publication_year = y.publication_year - 1
