-- Phrases of one to three title words found in records judged not to be articles.
WITH reviewed AS (
-- Combined rows with the status after manual review.
WITH
-- @chain
, labels AS (SELECT DISTINCT * FROM review_labels)
, deciding AS (
  SELECT database, export_id, row_num, label_id, is_research_article, ca_institution_id,
    count(*) OVER (PARTITION BY database, export_id, row_num) AS labels
  FROM labels
  QUALIFY row_number() OVER (PARTITION BY database, export_id, row_num ORDER BY reviewed_at DESC, submitted_at DESC, label_id DESC) = 1
)
SELECT c.institution_id, c.database, c.export_id, c.row_num, c.ca_status,
  CASE WHEN d.label_id IS NULL THEN c.ca_status WHEN d.ca_institution_id = c.institution_id THEN 'confirmed' ELSE 'rejected' END AS final_status,
  d.is_research_article AS research_article,
  CAST(coalesce(d.labels, 0) AS BIGINT) AS labels
FROM combined c LEFT JOIN deciding d ON d.database = c.database AND d.export_id = c.export_id AND d.row_num = c.row_num
), titles AS (
  WITH
-- @chain
  SELECT database, export_id, row_num, suspicious, list_filter(string_split_regex(title_key, '[^\p{L}\p{N}]+'), lambda w: w <> '') AS words
  FROM combined WHERE title_key IS NOT NULL
), held AS (
  SELECT DISTINCT database, export_id, row_num, suspicious, array_to_string(words[i:i + n - 1], ' ') AS phrase
  FROM titles, range(1, 4) AS l(n), unnest(range(1, len(words) + 2 - n)) AS p(i)
)
SELECT phrase, count(*) AS records, sum(suspicious)::BIGINT AS flagged, count(research_article) AS judged, count(*) FILTER (NOT research_article) AS non_articles,
  count(*) FILTER (NOT research_article) / count(research_article) AS share
FROM held h JOIN reviewed v ON (v.database, v.export_id, v.row_num) = (h.database, h.export_id, h.row_num)
GROUP BY phrase HAVING count(*) FILTER (NOT research_article) > 0
