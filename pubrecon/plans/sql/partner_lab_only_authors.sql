-- Unknown new Dimensions rows kept unknown only by partner-laboratory authors.
WITH
-- @chain
, cand AS (
  SELECT s.institution_id, s.export_id, s.row_num, s.addresses, i.partner_lab
  FROM supplemented s JOIN institutions i ON i.institution_id = s.institution_id
  WHERE s.ca_status = 'unknown' AND s.addresses IS NOT NULL AND i.partner_lab IS NOT NULL
), pieces AS (
  SELECT institution_id, export_id, row_num, partner_lab, unnest(string_split(addresses, ');')) AS piece FROM cand
), locs AS (
  SELECT p.institution_id, p.export_id, p.row_num, contains(regexp_extract(p.piece, '(.*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\((.*)', 2), p.partner_lab) AS lab,
    EXISTS (SELECT 1 FROM (SELECT unnest(affiliation_patterns) AS a FROM institutions i WHERE i.institution_id = p.institution_id)
            WHERE contains(regexp_extract(p.piece, '(.*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\((.*)', 2), a)) AS home
  FROM pieces p WHERE regexp_matches(p.piece, '(.*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\((.*)')
)
SELECT institution_id, export_id, row_num, CAST(count(*) FILTER (WHERE lab AND NOT home) AS INTEGER) AS lab_only
FROM locs GROUP BY 1, 2, 3
HAVING bool_and(home OR lab) AND count(*) FILTER (WHERE lab AND NOT home) > 0
