-- Rows to check by hand, with the reason.
WITH
-- @chain
SELECT institution_id, 'WoS' AS database, export_id, row_num, 'unmatched' AS reason, article_title, doi,
  CAST(NULL AS VARCHAR) AS dimensions_url, ca_status
FROM curated WHERE ca_status = 'not_matched'
UNION ALL
SELECT institution_id, database, export_id, row_num, 'suspicious', article_title, doi, dimensions_url, ca_status
FROM combined WHERE suspicious = 1
UNION ALL
SELECT institution_id, database, export_id, row_num, 'unknown_ca', article_title, doi, dimensions_url, ca_status
FROM combined WHERE ca_status = 'unknown'
