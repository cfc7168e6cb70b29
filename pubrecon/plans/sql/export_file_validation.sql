-- Per export file: rows, copies, gaps, the row cap and the banner.
WITH
-- @chain
, rec AS (
  SELECT 'WoS' AS database, export_id, row_num FROM wos_records
  UNION ALL
  SELECT 'Dimensions', export_id, row_num FROM dim_records
), stats AS (
  SELECT database, export_id, count(DISTINCT row_num) AS n_rows, count(*) - count(DISTINCT row_num) AS loaded_twice,
    max(row_num) AS max_row_num
  FROM rec GROUP BY 1, 2
)
SELECT f.export_id, f.database,
  CAST(coalesce(s.n_rows, 0) AS BIGINT) AS n_rows,
  CAST(coalesce(s.loaded_twice, 0) AS BIGINT) AS loaded_twice,
  s.max_row_num,
  CAST(coalesce(s.max_row_num - s.n_rows, 0) AS BIGINT) AS gaps,
  f.database = 'WoS' AND coalesce(s.n_rows, 0) > 1000 AS over_cap,
  CASE WHEN f.database = 'Dimensions' THEN f.banner IS NOT NULL ELSE f.banner IS NULL END AS banner_ok
FROM export_files f LEFT JOIN stats s ON s.export_id = f.export_id AND s.database = f.database
