-- Columns that changed between the first and last export of a WoS record.
WITH
-- @chain
, ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY institution_id, wos_id ORDER BY exported_at, export_id, row_num) AS rn_first,
    row_number() OVER (PARTITION BY institution_id, wos_id ORDER BY exported_at DESC, export_id DESC, row_num DESC) AS rn_last,
    count(DISTINCT export_id) OVER (PARTITION BY institution_id, wos_id) AS exports
  FROM wos_staged
)
SELECT f.institution_id, f.wos_id, f.exports,
  list_sort(list_filter([
    CASE WHEN f.addresses IS DISTINCT FROM l.addresses THEN 'addresses' END,
    CASE WHEN f.article_title IS DISTINCT FROM l.article_title THEN 'article_title' END,
    CASE WHEN f.author_full_names IS DISTINCT FROM l.author_full_names THEN 'author_full_names' END,
    CASE WHEN f.authors IS DISTINCT FROM l.authors THEN 'authors' END,
    CASE WHEN f.document_type IS DISTINCT FROM l.document_type THEN 'document_type' END,
    CASE WHEN f.doi IS DISTINCT FROM l.doi THEN 'doi' END,
    CASE WHEN f.eissn IS DISTINCT FROM l.eissn THEN 'eissn' END,
    CASE WHEN f.email_addresses IS DISTINCT FROM l.email_addresses THEN 'email_addresses' END,
    CASE WHEN f.issn IS DISTINCT FROM l.issn THEN 'issn' END,
    CASE WHEN f.journal_abbreviation IS DISTINCT FROM l.journal_abbreviation THEN 'journal_abbreviation' END,
    CASE WHEN f.journal_iso_abbreviation IS DISTINCT FROM l.journal_iso_abbreviation THEN 'journal_iso_abbreviation' END,
    CASE WHEN f.open_access IS DISTINCT FROM l.open_access THEN 'open_access' END,
    CASE WHEN f.publication_year IS DISTINCT FROM l.publication_year THEN 'publication_year' END,
    CASE WHEN f.publisher IS DISTINCT FROM l.publisher THEN 'publisher' END,
    CASE WHEN f.reprint_addresses IS DISTINCT FROM l.reprint_addresses THEN 'reprint_addresses' END,
    CASE WHEN f.source_title IS DISTINCT FROM l.source_title THEN 'source_title' END
  ], lambda x: x IS NOT NULL)) AS changed_columns
FROM ranked f JOIN ranked l ON l.institution_id = f.institution_id AND l.wos_id = f.wos_id AND l.rn_last = 1
WHERE f.rn_first = 1 AND f.exports >= 2
