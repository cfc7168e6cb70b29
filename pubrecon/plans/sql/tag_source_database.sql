-- Every raw row with its database name.
WITH
-- @chain
SELECT 'WoS' AS database, export_id, row_num FROM wos_records
UNION ALL
SELECT 'Dimensions', export_id, row_num FROM dim_records
