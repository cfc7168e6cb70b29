-- Curated primary rows with the corresponding-author status.
WITH
-- @chain
SELECT institution_id, export_id, row_num, authors, author_full_names, article_title, source_title, document_type, addresses, reprint_addresses, email_addresses, publisher, issn, eissn, journal_abbreviation, journal_iso_abbreviation, publication_year, doi, wos_id, open_access, ca_status
FROM curated
