-- Per journal: distinct Dimensions articles by DOI, and those that any WoS export holds.
WITH
-- @chain
, articles AS (
  SELECT DISTINCT upper(regexp_replace(source_title, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS journal_key, nullif(regexp_replace(regexp_replace(lower(doi), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^https://doi\.org/', ''), '') AS doi_key
  FROM dim_staged WHERE contains(upper(document_type), 'ARTICLE')
), held AS (
  SELECT DISTINCT nullif(regexp_replace(regexp_replace(lower(doi), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^https://doi\.org/', ''), '') AS doi_key FROM wos_staged
)
SELECT journal_key, count(*) AS articles, count(*) FILTER (doi_key IN (SELECT doi_key FROM held WHERE doi_key IS NOT NULL)) AS in_wos, count(*) FILTER (doi_key IN (SELECT doi_key FROM held WHERE doi_key IS NOT NULL)) / count(*) AS share
FROM articles WHERE journal_key <> '' AND doi_key IS NOT NULL
GROUP BY journal_key
