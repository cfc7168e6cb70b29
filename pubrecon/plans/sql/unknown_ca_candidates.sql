-- Local authors of Dimensions records without a known corresponding author, with their papers as one in WoS.
WITH
-- @chain
, parts AS (
  SELECT institution_id, export_id, row_num, unnest(string_split(reprint_addresses, ';')) AS part
  FROM combined WHERE database = 'WoS' AND ca_status = 'matched' AND reprint_addresses IS NOT NULL
), names AS (
  SELECT institution_id, export_id, row_num, split_part(part, '(corresponding author)', 1) AS name FROM parts p
  WHERE contains(part, '(corresponding author)') AND EXISTS (
    SELECT 1 FROM (SELECT unnest(reprint_patterns) AS r FROM institutions i WHERE i.institution_id = p.institution_id) WHERE contains(upper(part), upper(r))
  )
), papers AS (
  SELECT institution_id, CASE WHEN regexp_replace(regexp_extract(name, '^([^,]*),', 1), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND regexp_extract(name, '^[^,]*,[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}])', 1) <> '' THEN lower(regexp_replace(regexp_extract(name, '^([^,]*),', 1), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') || ' ' || regexp_extract(name, '^[^,]*,[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}])', 1)) END AS key, count(DISTINCT (export_id, row_num)) AS n FROM names GROUP BY ALL
), pieces AS (
  SELECT institution_id, export_id, row_num, unnest(string_split(addresses, ');')) AS piece, generate_subscripts(string_split(addresses, ');'), 1) - 1 AS pos
  FROM combined WHERE database = 'Dimensions' AND ca_status = 'unknown' AND addresses IS NOT NULL
), authors AS (
  SELECT institution_id, export_id, row_num, CAST(pos AS INTEGER) AS pos, regexp_extract(piece, '(.*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\((.*)', 1) AS name FROM pieces p
  WHERE regexp_matches(piece, '(.*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\((.*)') AND EXISTS (
    SELECT 1 FROM (SELECT unnest(affiliation_patterns) AS a FROM institutions i WHERE i.institution_id = p.institution_id) WHERE contains(regexp_extract(piece, '(.*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\((.*)', 2), a)
  )
)
SELECT a.institution_id, a.export_id, a.row_num, a.pos, regexp_replace(a.name, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS author, coalesce(k.n, 0) AS ca_papers
FROM authors a LEFT JOIN papers k ON k.institution_id = a.institution_id AND k.key = CASE WHEN regexp_replace(regexp_extract(a.name, '^([^,]*),', 1), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND regexp_extract(a.name, '^[^,]*,[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}])', 1) <> '' THEN lower(regexp_replace(regexp_extract(a.name, '^([^,]*),', 1), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') || ' ' || regexp_extract(a.name, '^[^,]*,[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}])', 1)) END
