-- The step at which each staged row was dropped, or kept.
WITH
-- @chain
, all_rows AS (
  SELECT institution_id, 'WoS' AS database, export_id, row_num, document_type FROM wos_staged
  UNION ALL
  SELECT institution_id, 'Dimensions', export_id, row_num, document_type FROM dim_staged
)
SELECT r.institution_id, r.database, r.export_id, r.row_num,
  CASE
    WHEN r.database = 'WoS' AND r.document_type = 'Book Review' THEN 'book_review'
    WHEN r.database = 'WoS' AND NOT EXISTS (SELECT 1 FROM wos_typed t WHERE t.export_id = r.export_id AND t.row_num = r.row_num) THEN 'type'
    WHEN r.database = 'Dimensions' AND NOT coalesce(contains(upper(r.document_type), 'ARTICLE'), false) THEN 'type'
    WHEN r.database = 'WoS' AND NOT EXISTS (SELECT 1 FROM wos_first f WHERE f.export_id = r.export_id AND f.row_num = r.row_num) THEN 'title_duplicate'
    WHEN r.database = 'Dimensions' AND NOT EXISTS (SELECT 1 FROM dim_first f WHERE f.export_id = r.export_id AND f.row_num = r.row_num) THEN 'title_duplicate'
    WHEN r.database = 'Dimensions' AND NOT EXISTS (SELECT 1 FROM dim_new n WHERE n.export_id = r.export_id AND n.row_num = r.row_num) THEN 'known_doi'
    WHEN NOT EXISTS (SELECT 1 FROM combined c WHERE c.database = r.database AND c.export_id = r.export_id AND c.row_num = r.row_num) THEN 'title_key_duplicate'
    ELSE 'kept'
  END AS stage
FROM all_rows r
