-- Combined records by open-access designation and status.
WITH
-- @chain
SELECT institution_id, database, open_access, ca_status, count(*) AS records FROM combined GROUP BY 1, 2, 3, 4
