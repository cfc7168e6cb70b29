-- Each curated primary row on its side.
WITH
-- @chain
SELECT institution_id, export_id, row_num, ca_status AS side FROM curated
