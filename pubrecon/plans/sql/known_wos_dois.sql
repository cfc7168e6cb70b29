-- DOIs of the curated primary rows, repeats kept.
WITH
-- @chain
SELECT institution_id, doi, export_id, row_num FROM curated WHERE doi IS NOT NULL
