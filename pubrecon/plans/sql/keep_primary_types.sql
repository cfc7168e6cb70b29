-- Staged primary rows typed as an article or a review.
WITH
-- @chain
SELECT export_id, row_num, document_type FROM wos_typed
