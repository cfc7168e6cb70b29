-- Per secondary row: do all parsed author locations name the institution?
WITH
-- @chain
, all_pieces AS (
  SELECT institution_id, export_id, row_num,
    unnest(string_split(addresses, ');')) AS piece,
    generate_subscripts(string_split(addresses, ');'), 1) - 1 AS pos
  FROM dim_staged WHERE addresses IS NOT NULL
), parsed AS (
  SELECT institution_id, export_id, row_num, pos, piece,
    regexp_matches(piece, '(.*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\((.*)') AS parses,
    CASE WHEN regexp_matches(piece, '(.*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\((.*)') THEN regexp_extract(piece, '(.*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\((.*)', 1) END AS name,
    CASE WHEN regexp_matches(piece, '(.*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\((.*)') THEN regexp_extract(piece, '(.*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\((.*)', 2) END AS location
  FROM all_pieces
), located AS (
  SELECT p.*,
    CASE WHEN p.location IS NULL THEN NULL ELSE EXISTS (
      SELECT 1 FROM (SELECT unnest(affiliation_patterns) AS a FROM institutions i WHERE i.institution_id = p.institution_id)
      WHERE contains(p.location, a)) END AS matches
  FROM parsed p
), verdicts AS (
  SELECT export_id, row_num,
    bool_and(NOT parses OR matches) AS verdict,
    bool_and(parses AND matches) AS strict_verdict,
    CAST(count(*) AS INTEGER) AS pieces,
    CAST(count(*) FILTER (WHERE parses) AS INTEGER) AS parsed
  FROM located GROUP BY export_id, row_num
)
SELECT d.institution_id, d.export_id, d.row_num, v.verdict, v.pieces, v.parsed
FROM dim_staged d LEFT JOIN verdicts v ON v.export_id = d.export_id AND v.row_num = d.row_num
