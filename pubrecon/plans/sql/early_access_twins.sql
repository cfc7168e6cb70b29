-- WoS title groups with several type-filtered rows.
WITH
-- @chain
, flagged AS (
  SELECT w.*,
    EXISTS (SELECT 1 FROM (SELECT unnest(email_patterns) AS p FROM institutions i WHERE i.institution_id = w.institution_id)
            WHERE contains(upper(w.email_addresses), upper(p)))
    OR EXISTS (SELECT 1 FROM (SELECT unnest(reprint_patterns) AS p FROM institutions i WHERE i.institution_id = w.institution_id)
            WHERE contains(upper(w.reprint_addresses), upper(p))) AS m
  FROM wos_typed w WHERE article_title IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY institution_id, article_title ORDER BY exported_at, export_id, row_num) AS rn
  FROM flagged
)
SELECT institution_id, article_title, count(*) AS n_rows, count(DISTINCT wos_id) AS wos_ids, count(DISTINCT doi) AS dois,
  max(export_id) FILTER (WHERE rn = 1) AS kept_export_id,
  max(row_num) FILTER (WHERE rn = 1) AS kept_row_num,
  NOT bool_or(m) FILTER (WHERE rn = 1) AND coalesce(bool_or(m) FILTER (WHERE rn > 1), false) AS lost_match
FROM ranked GROUP BY 1, 2 HAVING count(*) >= 2
