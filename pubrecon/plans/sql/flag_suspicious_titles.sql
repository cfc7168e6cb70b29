-- The non-article flag of every row's title key.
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
SELECT database, export_id, row_num, CAST(coalesce(contains(title_key, 'editorial') OR contains(title_key, 'retract') OR contains(title_key, 'erratum') OR contains(title_key, 'letter') OR contains(title_key, 'reply') OR contains(title_key, 'letter to the editor') OR contains(title_key, 'editors'' notes') OR contains(title_key, 'front cover') OR contains(title_key, 'cover feature') OR contains(title_key, 'cover photo') OR contains(title_key, 'cover picture') OR contains(title_key, 'isbn') OR contains(title_key, 'Response to') OR contains(title_key, 'Titelbild'), false) AS INTEGER) AS suspicious FROM raw_keyed
