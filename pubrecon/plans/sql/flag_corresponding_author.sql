-- Per staged primary row: is the corresponding author the institution's?
WITH
-- @chain
SELECT w.institution_id, w.export_id, w.row_num,
  EXISTS (SELECT 1 FROM (SELECT unnest(email_patterns) AS p FROM institutions i WHERE i.institution_id = w.institution_id)
          WHERE contains(upper(w.email_addresses), upper(p)))
  OR EXISTS (SELECT 1 FROM (SELECT unnest(reprint_patterns) AS p FROM institutions i WHERE i.institution_id = w.institution_id)
          WHERE contains(upper(w.reprint_addresses), upper(p))) AS is_matched
FROM wos_staged w
