-- One publisher's combined records with the institution's corresponding author.
WITH
-- @chain
SELECT institution_id, database, export_id, row_num, doi, article_title, publication_year, open_access, ca_status, suspicious
FROM combined
WHERE upper(regexp_replace(publisher, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')) = upper('Meridian Academic Press') AND ca_status IN ('matched', 'inferred')
