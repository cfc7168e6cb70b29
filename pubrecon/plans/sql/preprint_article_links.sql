-- Each Dimensions preprint with the combined record of the same title key.
WITH
-- @chain
, preprints AS (
  SELECT *, replace(replace(replace(lower(article_title), '-', ''), '_', ''), '‐', '') AS title_key
  FROM dim_staged WHERE contains(upper(document_type), 'PREPRINT')
)
SELECT p.institution_id, p.export_id, p.row_num, lower(p.doi) AS preprint_doi, c.database AS article_database, c.export_id AS article_export_id,
  c.row_num AS article_row_num, c.doi AS article_doi, c.open_access, c.ca_status
FROM preprints p LEFT JOIN combined c ON c.institution_id = p.institution_id AND c.title_key = p.title_key
