-- Email domains on curated WoS rows.
WITH
-- @chain
, parts AS (
  SELECT institution_id, export_id, row_num, ca_status, article_title,
    regexp_replace(unnest(string_split(email_addresses, ';')), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') AS part
  FROM curated WHERE email_addresses IS NOT NULL
), domains AS (
  SELECT DISTINCT institution_id, export_id, row_num, ca_status, article_title, lower(string_split(part, '@')[-1]) AS domain
  FROM parts WHERE part <> '' AND contains(part, '@')
)
SELECT institution_id, domain, count(*) AS n_rows, count(*) FILTER (WHERE ca_status = 'matched') AS matched_rows
FROM domains GROUP BY 1, 2
