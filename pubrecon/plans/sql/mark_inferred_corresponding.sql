-- The status of each new secondary row.
WITH
-- @chain
SELECT institution_id, export_id, row_num, ca_status FROM supplemented
