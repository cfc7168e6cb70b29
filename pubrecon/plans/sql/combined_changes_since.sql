-- Records found in only one of two combined tables: from the files exported before 1 July 2022, and from all.
WITH before AS (
  WITH export_files AS (SELECT * FROM main.export_files WHERE exported_at < TIMESTAMPTZ '2022-07-01 00:00:00+00'),
-- @chain
  SELECT institution_id, database, export_id, row_num, doi, article_title, ca_status FROM combined
), after AS (
  WITH
-- @chain
  SELECT institution_id, database, export_id, row_num, doi, article_title, ca_status FROM combined
)
SELECT institution_id, database, export_id, row_num, 'added' AS change, doi, article_title, ca_status
FROM after a WHERE NOT EXISTS (SELECT 1 FROM before b WHERE (b.institution_id, b.database, b.export_id, b.row_num) = (a.institution_id, a.database, a.export_id, a.row_num))
UNION ALL
SELECT institution_id, database, export_id, row_num, 'removed', doi, article_title, ca_status
FROM before b WHERE NOT EXISTS (SELECT 1 FROM after a WHERE (b.institution_id, b.database, b.export_id, b.row_num) = (a.institution_id, a.database, a.export_id, a.row_num))
