-- Staged primary rows.
WITH
-- @chain
SELECT institution_id, export_id, row_num, file_rank, timezone('UTC', exported_at) AS exported_at, authors, author_full_names, article_title, source_title, document_type, addresses, reprint_addresses, email_addresses, publisher, issn, eissn, journal_abbreviation, journal_iso_abbreviation, publication_year, doi, wos_id, open_access
FROM wos_staged
