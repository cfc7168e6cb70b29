-- Secondary rows whose DOI the curated primary rows lack.
WITH
-- @chain
SELECT institution_id, export_id, row_num, doi FROM dim_new
