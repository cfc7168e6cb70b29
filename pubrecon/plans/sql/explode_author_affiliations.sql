-- One row per author piece.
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
SELECT export_id, row_num, pos, piece FROM raw_pieces
