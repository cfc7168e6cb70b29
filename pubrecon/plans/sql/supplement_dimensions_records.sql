-- New secondary rows with the inferred or unknown status.
WITH
-- @chain
SELECT institution_id, export_id, row_num, doi, article_title, source_title, publisher, publication_year, open_access, document_type, author_full_names, reprint_addresses, addresses, dimensions_url, ca_status
FROM supplemented
