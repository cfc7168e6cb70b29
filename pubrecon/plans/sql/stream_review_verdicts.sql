-- The deciding label of every labelled row.
WITH
-- @chain
, labels AS (SELECT DISTINCT * FROM review_labels)
SELECT database, export_id, row_num, label_id, is_research_article, ca_institution_id,
  count(*) OVER (PARTITION BY database, export_id, row_num) AS labels
FROM labels
QUALIFY row_number() OVER (PARTITION BY database, export_id, row_num ORDER BY reviewed_at DESC, submitted_at DESC, label_id DESC) = 1
