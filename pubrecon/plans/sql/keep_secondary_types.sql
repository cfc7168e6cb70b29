-- Staged secondary rows typed as an article.
WITH
-- @chain
SELECT export_id, row_num, document_type FROM dim_staged WHERE contains(upper(document_type), 'ARTICLE')
