-- Raw primary rows projected to the kept columns.
WITH
-- @chain
SELECT export_id, row_num, authors, author_full_names, article_title, source_title, document_type, addresses, reprint_addresses, email_addresses, publisher, issn, eissn, journal_abbreviation, journal_iso_abbreviation, publication_year, doi, wos_id, open_access FROM wos_records
