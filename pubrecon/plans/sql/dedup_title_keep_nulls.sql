-- First row per institution, source and exact title; NULL titles all kept.
WITH
-- @chain
, typed AS (
  SELECT institution_id, 'WoS' AS database, export_id, row_num, article_title, exported_at FROM wos_typed
  UNION ALL
  SELECT institution_id, 'Dimensions', export_id, row_num, article_title, exported_at FROM dim_staged
  WHERE contains(upper(document_type), 'ARTICLE')
)
SELECT institution_id, database, export_id, row_num, article_title FROM typed
WHERE article_title IS NULL
UNION ALL
SELECT institution_id, database, export_id, row_num, article_title FROM typed
WHERE article_title IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY institution_id, database, article_title ORDER BY exported_at, export_id, row_num) = 1
