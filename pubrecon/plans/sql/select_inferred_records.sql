-- Combined secondary rows with an inferred corresponding author.
WITH
-- @chain
SELECT institution_id, export_id, row_num, article_title, doi FROM combined
WHERE database = 'Dimensions' AND ca_status = 'inferred'
