-- The non-article flag with terms compared ignoring case.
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
SELECT database, export_id, row_num, CAST(coalesce(contains(title_key, lower('editorial')) OR contains(title_key, lower('retract')) OR contains(title_key, lower('erratum')) OR contains(title_key, lower('letter')) OR contains(title_key, lower('reply')) OR contains(title_key, lower('letter to the editor')) OR contains(title_key, lower('editors'' notes')) OR contains(title_key, lower('front cover')) OR contains(title_key, lower('cover feature')) OR contains(title_key, lower('cover photo')) OR contains(title_key, lower('cover picture')) OR contains(title_key, lower('isbn')) OR contains(title_key, lower('Response to')) OR contains(title_key, lower('Titelbild')), false) AS INTEGER) AS suspicious FROM raw_keyed
