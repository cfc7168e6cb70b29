-- Staged secondary rows in the primary vocabulary.
WITH
-- @chain
SELECT institution_id, export_id, row_num, file_rank, timezone('UTC', exported_at) AS exported_at, doi, article_title, source_title, publisher, publication_year, open_access, document_type, author_full_names, reprint_addresses, addresses, dimensions_url
FROM dim_staged
