-- DOIs in the combined results of two or more institutions.
WITH
-- @chain
, d AS (
  SELECT regexp_replace(doi, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') AS doi, institution_id, ca_status IN ('matched', 'inferred') AS ca
  FROM combined WHERE doi IS NOT NULL
)
SELECT doi, count(DISTINCT institution_id) AS institutions,
  list_sort(list(DISTINCT institution_id)) AS institution_ids,
  coalesce(list_sort(list(DISTINCT institution_id) FILTER (WHERE ca)), []) AS ca_holders
FROM d GROUP BY doi HAVING count(DISTINCT institution_id) >= 2
