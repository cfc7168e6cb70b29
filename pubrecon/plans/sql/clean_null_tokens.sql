-- Per distinct raw row, the number of text cells holding a null token.
WITH
-- @chain
SELECT 'WoS' AS database, export_id, row_num, CAST(CAST(coalesce(authors IN (SELECT t FROM null_tokens), false) AS INTEGER) + CAST(coalesce(author_full_names IN (SELECT t FROM null_tokens), false) AS INTEGER) + CAST(coalesce(article_title IN (SELECT t FROM null_tokens), false) AS INTEGER) + CAST(coalesce(source_title IN (SELECT t FROM null_tokens), false) AS INTEGER) + CAST(coalesce(document_type IN (SELECT t FROM null_tokens), false) AS INTEGER) + CAST(coalesce(addresses IN (SELECT t FROM null_tokens), false) AS INTEGER) + CAST(coalesce(reprint_addresses IN (SELECT t FROM null_tokens), false) AS INTEGER) + CAST(coalesce(email_addresses IN (SELECT t FROM null_tokens), false) AS INTEGER) + CAST(coalesce(publisher IN (SELECT t FROM null_tokens), false) AS INTEGER) + CAST(coalesce(issn IN (SELECT t FROM null_tokens), false) AS INTEGER) + CAST(coalesce(eissn IN (SELECT t FROM null_tokens), false) AS INTEGER) + CAST(coalesce(journal_abbreviation IN (SELECT t FROM null_tokens), false) AS INTEGER) + CAST(coalesce(journal_iso_abbreviation IN (SELECT t FROM null_tokens), false) AS INTEGER) + CAST(coalesce(doi IN (SELECT t FROM null_tokens), false) AS INTEGER) + CAST(coalesce(wos_id IN (SELECT t FROM null_tokens), false) AS INTEGER) + CAST(coalesce(open_access IN (SELECT t FROM null_tokens), false) AS INTEGER) AS INTEGER) AS cells_nulled
FROM (SELECT DISTINCT * FROM wos_records)
UNION ALL
SELECT 'Dimensions', export_id, row_num, CAST(CAST(coalesce(doi IN (SELECT t FROM null_tokens), false) AS INTEGER) + CAST(coalesce(title IN (SELECT t FROM null_tokens), false) AS INTEGER) + CAST(coalesce(source_title IN (SELECT t FROM null_tokens), false) AS INTEGER) + CAST(coalesce(publisher IN (SELECT t FROM null_tokens), false) AS INTEGER) + CAST(coalesce(open_access IN (SELECT t FROM null_tokens), false) AS INTEGER) + CAST(coalesce(publication_type IN (SELECT t FROM null_tokens), false) AS INTEGER) + CAST(coalesce(authors IN (SELECT t FROM null_tokens), false) AS INTEGER) + CAST(coalesce(corresponding_authors IN (SELECT t FROM null_tokens), false) AS INTEGER) + CAST(coalesce(authors_affiliations IN (SELECT t FROM null_tokens), false) AS INTEGER) + CAST(coalesce(dimensions_url IN (SELECT t FROM null_tokens), false) AS INTEGER) AS INTEGER)
FROM (SELECT DISTINCT * FROM dim_records)
