-- Journals holding at least one percent of all export rows with a journal (exact counts).
WITH
-- @chain
, raw AS (
  SELECT DISTINCT 'WoS' AS database, export_id, row_num, source_title FROM wos_records
  UNION ALL
  SELECT DISTINCT 'Dimensions', export_id, row_num, source_title FROM dim_records
), journal_keys AS (
  SELECT upper(regexp_replace(CASE WHEN source_title IN (SELECT t FROM null_tokens) THEN NULL ELSE source_title END, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')) AS journal_key FROM raw
), counts AS (
  SELECT journal_key, count(*) AS n FROM journal_keys WHERE journal_key IS NOT NULL GROUP BY 1
)
SELECT journal_key, CAST(n AS DOUBLE) AS est_records FROM counts
WHERE n >= 0.01 * (SELECT sum(n) FROM counts)
