-- Unmatched curated rows with an email subdomain of the institution.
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
, pats AS (SELECT institution_id, unnest(email_patterns) AS p FROM institutions)
SELECT d.institution_id, d.export_id, d.row_num, d.article_title, min(d.domain) AS domain
FROM domains d JOIN pats ON pats.institution_id = d.institution_id
WHERE d.ca_status = 'not_matched' AND ends_with(d.domain, '.' || lower(regexp_replace(pats.p, '^@', '')))
GROUP BY 1, 2, 3, 4
