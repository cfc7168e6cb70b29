-- The rows of the four result files with their positions in record order.
WITH
-- @chain
, outputs AS (
  SELECT ca_status AS output, source_rank, exported_at, institution_id, database, export_id, row_num, article_title, doi, ca_status FROM unioned WHERE database = 'WoS'
  UNION ALL
  SELECT 'new', source_rank, exported_at, institution_id, database, export_id, row_num, article_title, doi, ca_status FROM unioned WHERE database = 'Dimensions'
  UNION ALL
  SELECT 'combined', source_rank, exported_at, institution_id, database, export_id, row_num, article_title, doi, ca_status FROM combined
)
SELECT output, row_number() OVER (PARTITION BY output ORDER BY institution_id, source_rank, exported_at, export_id, row_num) AS line,
  institution_id, database, export_id, row_num, article_title, doi, ca_status
FROM outputs
