-- DOIs with two or more distinct title keys within an institution's exports.
WITH
-- @chain
, both_rows AS (
  SELECT institution_id, 'WoS' AS database, lower(doi) AS doi, article_title FROM wos_staged
  UNION ALL
  SELECT institution_id, 'Dimensions', lower(doi), article_title FROM dim_staged
)
SELECT institution_id, doi,
  count(DISTINCT replace(replace(replace(lower(article_title), '-', ''), '_', ''), '‐', '')) AS title_keys,
  count(*) AS n_rows, CAST(count(DISTINCT database) AS INTEGER) AS sources
FROM both_rows WHERE doi IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT replace(replace(replace(lower(article_title), '-', ''), '_', ''), '‐', '')) >= 2
