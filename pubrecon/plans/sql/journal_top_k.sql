-- The ten journals with most combined records per institution.
WITH
-- @chain
, journal_counts AS (
  SELECT institution_id, upper(regexp_replace(source_title, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')) AS journal_key, count(*) AS records,
    count(*) FILTER (WHERE ca_status IN ('matched', 'inferred')) AS ca_records
  FROM combined WHERE source_title IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY institution_id ORDER BY records DESC, journal_key) AS INTEGER) AS top_rank
  FROM journal_counts
)
SELECT institution_id, top_rank, journal_key, records, ca_records FROM ranked WHERE top_rank <= 10
