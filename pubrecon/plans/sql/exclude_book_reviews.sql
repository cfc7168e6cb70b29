-- Staged primary rows except exact Book Review.
WITH
-- @chain
SELECT export_id, row_num, document_type FROM wos_staged
WHERE document_type IS NULL OR document_type <> 'Book Review'
