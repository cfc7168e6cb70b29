-- Distinct DOIs only in WoS, only in Dimensions and in both, per institution.
WITH
-- @chain
, a AS (SELECT DISTINCT institution_id, doi FROM curated WHERE doi IS NOT NULL),
b AS (SELECT DISTINCT institution_id, doi FROM dim_first WHERE doi IS NOT NULL),
counts AS (
  SELECT i.institution_id,
    (SELECT count(*) FROM a WHERE a.institution_id = i.institution_id
       AND NOT EXISTS (SELECT 1 FROM b WHERE b.institution_id = a.institution_id AND b.doi = a.doi)) AS wos_only,
    (SELECT count(*) FROM b WHERE b.institution_id = i.institution_id
       AND NOT EXISTS (SELECT 1 FROM a WHERE a.institution_id = b.institution_id AND a.doi = b.doi)) AS dim_only,
    (SELECT count(*) FROM a WHERE a.institution_id = i.institution_id
       AND EXISTS (SELECT 1 FROM b WHERE b.institution_id = a.institution_id AND b.doi = a.doi)) AS in_both
  FROM institutions i
)
SELECT institution_id, CAST(wos_only AS BIGINT) AS wos_only, CAST(dim_only AS BIGINT) AS dim_only, CAST(in_both AS BIGINT) AS in_both
FROM counts
