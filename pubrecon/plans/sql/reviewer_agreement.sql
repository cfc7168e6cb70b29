-- Rows judged by two or more labels, and whether they agree.
WITH
-- @chain
, labels AS (SELECT DISTINCT * FROM review_labels)
SELECT database, export_id, row_num, count(DISTINCT label_id) AS labels, count(DISTINCT reviewer) AS reviewers,
  count(DISTINCT is_research_article) = 1 AS article_agree,
  count(DISTINCT ca_institution_id) + max(CASE WHEN ca_institution_id IS NULL THEN 1 ELSE 0 END) = 1 AS ca_agree
FROM labels GROUP BY 1, 2, 3 HAVING count(DISTINCT label_id) >= 2
