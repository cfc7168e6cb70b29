-- Combined records per institution, publisher and year, by status.
WITH
-- @chain
SELECT institution_id, upper(regexp_replace(publisher, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')) AS publisher_key, publication_year,
  count(*) AS records,
  count(*) FILTER (WHERE ca_status = 'matched') AS matched,
  count(*) FILTER (WHERE ca_status = 'not_matched') AS not_matched,
  count(*) FILTER (WHERE ca_status = 'inferred') AS inferred,
  count(*) FILTER (WHERE ca_status = 'unknown') AS unknown_ca,
  CAST(sum(suspicious) AS BIGINT) AS suspicious
FROM combined GROUP BY 1, 2, 3
