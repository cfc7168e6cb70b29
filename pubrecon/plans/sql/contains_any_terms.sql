-- Per staged primary row: does the email cell contain an institution email pattern?
WITH
-- @chain
SELECT w.export_id, w.row_num,
  EXISTS (SELECT 1 FROM (SELECT unnest(email_patterns) AS p FROM institutions i WHERE i.institution_id = w.institution_id)
          WHERE contains(upper(w.email_addresses), upper(p))) AS hit
FROM wos_staged w
