-- Lower-cased DOI of every distinct row of both exports.
WITH
-- @chain
, raw_pair AS (
  SELECT DISTINCT 'WoS' AS database, export_id, row_num,
    CASE WHEN doi IN (SELECT t FROM null_tokens) THEN NULL ELSE doi END AS doi,
    CASE WHEN article_title IN (SELECT t FROM null_tokens) THEN NULL ELSE article_title END AS title
  FROM wos_records
  UNION ALL
  SELECT DISTINCT 'Dimensions', export_id, row_num,
    CASE WHEN doi IN (SELECT t FROM null_tokens) THEN NULL ELSE doi END,
    CASE WHEN title IN (SELECT t FROM null_tokens) THEN NULL ELSE title END
  FROM dim_records
), raw_keyed AS (
  SELECT *, replace(replace(replace(lower(title), '-', ''), '_', ''), '‐', '') AS title_key FROM raw_pair
)
SELECT database, export_id, row_num, lower(doi) AS doi_norm FROM raw_keyed
