-- The inferred count per institution.
WITH
-- @chain
, cur_counts AS (
  SELECT institution_id,
    count(*) FILTER (WHERE ca_status = 'matched') AS matched,
    count(*) FILTER (WHERE ca_status = 'not_matched') AS not_matched,
    count(doi) AS known_dois
  FROM curated GROUP BY institution_id
), new_counts AS (
  SELECT institution_id, count(*) AS new_records FROM supplemented GROUP BY institution_id
), comb_counts AS (
  SELECT institution_id, count(*) AS combined, sum(suspicious) AS suspicious,
    count(*) FILTER (WHERE ca_status = 'inferred' AND database = 'Dimensions') AS inferred,
    count(*) FILTER (WHERE ca_status = 'unknown') AS unresolved
  FROM combined GROUP BY institution_id
), summary AS (
  SELECT i.institution_id,
    CAST(coalesce(c.matched, 0) AS BIGINT) AS matched,
    CAST(coalesce(c.not_matched, 0) AS BIGINT) AS not_matched,
    CAST(coalesce(c.known_dois, 0) AS BIGINT) AS known_dois,
    CAST(coalesce(n.new_records, 0) AS BIGINT) AS new_records,
    CAST(coalesce(m.combined, 0) AS BIGINT) AS combined,
    CAST(coalesce(m.suspicious, 0) AS BIGINT) AS suspicious,
    CAST(coalesce(m.inferred, 0) AS BIGINT) AS inferred,
    CAST(coalesce(m.unresolved, 0) AS BIGINT) AS unresolved
  FROM institutions i
  LEFT JOIN cur_counts c ON c.institution_id = i.institution_id
  LEFT JOIN new_counts n ON n.institution_id = i.institution_id
  LEFT JOIN comb_counts m ON m.institution_id = i.institution_id
)
SELECT institution_id, inferred FROM summary
