-- Matched curated rows by the kind of evidence.
WITH
-- @chain
, ev AS (
  SELECT c.institution_id, e.via_email, r.via_reprint FROM curated c
  JOIN wos_evidence e ON e.export_id = c.export_id AND e.row_num = c.row_num
  JOIN wos_reprint r ON r.export_id = c.export_id AND r.row_num = c.row_num
  WHERE c.ca_status = 'matched'
)
SELECT i.institution_id,
  (SELECT count(*) FROM ev WHERE ev.institution_id = i.institution_id AND via_email AND NOT via_reprint) AS email_only,
  (SELECT count(*) FROM ev WHERE ev.institution_id = i.institution_id AND NOT via_email AND via_reprint) AS reprint_only,
  (SELECT count(*) FROM ev WHERE ev.institution_id = i.institution_id AND via_email AND via_reprint) AS both_kinds
FROM institutions i
