-- Combined rows with the status after manual review.
WITH
-- @chain
, labels AS (SELECT DISTINCT * FROM review_labels)
, deciding AS (
  SELECT database, export_id, row_num, label_id, is_research_article, ca_institution_id,
    count(*) OVER (PARTITION BY database, export_id, row_num) AS labels
  FROM labels
  QUALIFY row_number() OVER (PARTITION BY database, export_id, row_num ORDER BY reviewed_at DESC, submitted_at DESC, label_id DESC) = 1
)
SELECT c.institution_id, c.database, c.export_id, c.row_num, c.ca_status,
  CASE WHEN d.label_id IS NULL THEN c.ca_status WHEN d.ca_institution_id = c.institution_id THEN 'confirmed' ELSE 'rejected' END AS final_status,
  d.is_research_article AS research_article,
  CAST(coalesce(d.labels, 0) AS BIGINT) AS labels
FROM combined c LEFT JOIN deciding d ON d.database = c.database AND d.export_id = c.export_id AND d.row_num = c.row_num
