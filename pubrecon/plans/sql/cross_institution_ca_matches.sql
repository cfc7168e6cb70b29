-- Curated WoS rows against every institution's evidence patterns.
WITH
-- @chain
, pairs AS (
  SELECT c.export_id, c.row_num, c.institution_id AS exporter_id, i.institution_id AS matched_id,
    coalesce(list_bool_or(list_transform(i.email_patterns, lambda p: coalesce(contains(upper(c.email_addresses), upper(p)), false))), false) AS via_email,
    coalesce(list_bool_or(list_transform(i.reprint_patterns, lambda p: coalesce(contains(upper(c.reprint_addresses), upper(p)), false))), false) AS via_reprint
  FROM curated c CROSS JOIN institutions i
)
SELECT * FROM pairs WHERE via_email OR via_reprint
