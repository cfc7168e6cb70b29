-- The ledger after a complete ingest: every file loaded with its distinct staged rows.
WITH
-- @chain
, staged AS (
  SELECT export_id, count(*) AS n FROM wos_staged GROUP BY 1
  UNION ALL
  SELECT export_id, count(*) FROM dim_staged GROUP BY 1
)
SELECT f.export_id, f.database, CAST(coalesce(s.n, 0) AS BIGINT) AS rows_staged, true AS loaded
FROM export_files f LEFT JOIN staged s ON s.export_id = f.export_id
