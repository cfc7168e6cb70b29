-- Every combined record with the first evidence that settles its corresponding author.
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
), gap AS (
-- Unknown Dimensions rows whose corresponding-author column names an author at the institution.
WITH
-- @chain
, gap AS (
  SELECT * FROM combined WHERE database = 'Dimensions' AND ca_status = 'unknown' AND reprint_addresses IS NOT NULL
), names AS (
  SELECT export_id, row_num, n FROM (
    SELECT export_id, row_num, regexp_replace(unnest(string_split(reprint_addresses, ';')), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') AS n FROM gap
  ) WHERE n <> ''
), pieces AS (
  SELECT institution_id, export_id, row_num, unnest(string_split(addresses, ');')) AS piece FROM gap WHERE addresses IS NOT NULL
), parsed AS (
  SELECT institution_id, export_id, row_num,
    regexp_extract(piece, '(.*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\((.*)', 1) AS name, regexp_extract(piece, '(.*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\((.*)', 2) AS location
  FROM pieces WHERE regexp_matches(piece, '(.*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\((.*)')
), home AS (
  SELECT DISTINCT p.export_id, p.row_num FROM parsed p
  JOIN names n ON n.export_id = p.export_id AND n.row_num = p.row_num AND n.n = regexp_replace(p.name, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')
  WHERE EXISTS (SELECT 1 FROM (SELECT unnest(affiliation_patterns) AS a FROM institutions i WHERE i.institution_id = p.institution_id)
                WHERE contains(p.location, a))
)
SELECT g.institution_id, g.export_id, g.row_num,
  CAST((SELECT count(*) FROM names n WHERE n.export_id = g.export_id AND n.row_num = g.row_num) AS INTEGER) AS named,
  EXISTS (SELECT 1 FROM home h WHERE h.export_id = g.export_id AND h.row_num = g.row_num) AS ca_home
FROM gap g
), evidence AS (
  WITH
-- @chain
  SELECT nullif(regexp_replace(regexp_replace(lower(doi), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^https://doi\.org/', ''), '') AS doi_key, email_addresses, reprint_addresses FROM wos_staged
  WHERE email_addresses IS NOT NULL OR reprint_addresses IS NOT NULL
), records AS (
  WITH
-- @chain
  SELECT *, nullif(regexp_replace(regexp_replace(lower(doi), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^https://doi\.org/', ''), '') AS doi_key FROM combined
), seen AS (
  SELECT r.export_id, r.row_num, coalesce(bool_or(
    EXISTS (SELECT 1 FROM (SELECT unnest(email_patterns) AS p FROM institutions i WHERE i.institution_id = r.institution_id) WHERE contains(upper(e.email_addresses), upper(p)))
    OR EXISTS (SELECT 1 FROM (SELECT unnest(reprint_patterns) AS p FROM institutions i WHERE i.institution_id = r.institution_id) WHERE contains(upper(e.reprint_addresses), upper(p)))
  ), false) AS home
  FROM records r JOIN evidence e ON e.doi_key = r.doi_key WHERE r.database = 'Dimensions' GROUP BY ALL
)
SELECT r.institution_id, r.database, r.export_id, r.row_num, r.doi, r.article_title, r.ca_status,
  CASE WHEN v.final_status IN ('confirmed', 'rejected') THEN v.final_status = 'confirmed'
       WHEN r.ca_status <> 'unknown' THEN r.ca_status <> 'not_matched' WHEN s.home IS NOT NULL THEN s.home WHEN g.ca_home THEN true END AS is_home,
  CASE WHEN v.final_status IN ('confirmed', 'rejected') THEN 'review'
       WHEN r.ca_status <> 'unknown' THEN 'rule' WHEN s.home IS NOT NULL THEN 'wos' WHEN g.ca_home THEN 'named' ELSE 'none' END AS basis
FROM records r JOIN reviewed v ON (v.database, v.export_id, v.row_num) = (r.database, r.export_id, r.row_num)
LEFT JOIN seen s ON r.database = 'Dimensions' AND (s.export_id, s.row_num) = (r.export_id, r.row_num)
LEFT JOIN gap g ON r.database = 'Dimensions' AND (g.export_id, g.row_num) = (r.export_id, r.row_num)
