-- The WoS master table: the latest export of each record per institution.
WITH
-- @chain
, ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY institution_id, wos_id ORDER BY exported_at DESC, export_id DESC, row_num DESC) AS rn,
    count(DISTINCT export_id) OVER (PARTITION BY institution_id, wos_id) AS exports
  FROM wos_staged
)
SELECT institution_id, wos_id, export_id AS source_export_id, row_num AS source_row_num, exports,
  authors, author_full_names, article_title, source_title, document_type, addresses, reprint_addresses,
  email_addresses, publisher, issn, eissn, journal_abbreviation, journal_iso_abbreviation, publication_year,
  doi, open_access
FROM ranked WHERE rn = 1
