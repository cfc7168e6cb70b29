-- First row per institution and title key across both sources.
WITH
-- @chain
SELECT institution_id, database, export_id, row_num, title_key FROM combined
