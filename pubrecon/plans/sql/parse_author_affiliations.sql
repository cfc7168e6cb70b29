-- Name and location of each author piece.
WITH
-- @chain
, raw_aff AS (
  SELECT DISTINCT export_id, row_num, authors_affiliations AS a FROM dim_records
  WHERE authors_affiliations IS NOT NULL AND authors_affiliations NOT IN (SELECT t FROM null_tokens)
), raw_pieces AS (
  SELECT export_id, row_num, unnest(string_split(a, ');')) AS piece,
    CAST(generate_subscripts(string_split(a, ');'), 1) - 1 AS INTEGER) AS pos
  FROM raw_aff
)
SELECT export_id, row_num, pos,
  CASE WHEN regexp_matches(piece, '(.*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\((.*)') THEN regexp_extract(piece, '(.*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\((.*)', 1) END AS name,
  CASE WHEN regexp_matches(piece, '(.*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\((.*)') THEN regexp_extract(piece, '(.*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\((.*)', 2) END AS location
FROM raw_pieces
