-- Unknown Dimensions rows whose corresponding-author column names an author at the institution.
WITH
-- @chain
, gap AS (
  SELECT * FROM combined WHERE database = 'Dimensions' AND ca_status = 'unknown' AND reprint_addresses IS NOT NULL
), names AS (
  SELECT export_id, row_num, n FROM (
    SELECT export_id, row_num, regexp_replace(unnest(string_split(reprint_addresses, ';')), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') AS n FROM gap
  ) WHERE n <> ''
), pieces AS (
  SELECT institution_id, export_id, row_num, unnest(string_split(addresses, ');')) AS piece FROM gap WHERE addresses IS NOT NULL
), parsed AS (
  SELECT institution_id, export_id, row_num,
    regexp_extract(piece, '(.*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\((.*)', 1) AS name, regexp_extract(piece, '(.*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\((.*)', 2) AS location
  FROM pieces WHERE regexp_matches(piece, '(.*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\((.*)')
), home AS (
  SELECT DISTINCT p.export_id, p.row_num FROM parsed p
  JOIN names n ON n.export_id = p.export_id AND n.row_num = p.row_num AND n.n = regexp_replace(p.name, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')
  WHERE EXISTS (SELECT 1 FROM (SELECT unnest(affiliation_patterns) AS a FROM institutions i WHERE i.institution_id = p.institution_id)
                WHERE contains(p.location, a))
)
SELECT g.institution_id, g.export_id, g.row_num,
  CAST((SELECT count(*) FROM names n WHERE n.export_id = g.export_id AND n.row_num = g.row_num) AS INTEGER) AS named,
  EXISTS (SELECT 1 FROM home h WHERE h.export_id = g.export_id AND h.row_num = g.row_num) AS ca_home
FROM gap g
