-- The staged rows a completed stream holds.
WITH
-- @chain
SELECT 'WoS' AS database, export_id, row_num, institution_id, file_rank FROM wos_staged
UNION ALL
SELECT 'Dimensions', export_id, row_num, institution_id, file_rank FROM dim_staged
