-- Common steps of the reconciliation, stated independently in DuckDB SQL.
-- Each query's own file ends this WITH list with its final SELECT.
-- Spreadsheet cell texts read as missing.
null_tokens(t) AS (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'), ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')),
wos_files AS (
  SELECT export_id, institution_id, exported_at,
         row_number() OVER (PARTITION BY institution_id ORDER BY exported_at, export_id) AS file_rank
  FROM export_files WHERE database = 'WoS'
),
dim_files AS (
  SELECT export_id, institution_id, exported_at,
         row_number() OVER (PARTITION BY institution_id ORDER BY exported_at, export_id) AS file_rank
  FROM export_files WHERE database = 'Dimensions'
),
wos_staged AS (
  SELECT f.institution_id, r.export_id, r.row_num, CAST(f.file_rank AS INTEGER) AS file_rank, f.exported_at,
    CASE WHEN r.authors IN (SELECT t FROM null_tokens) THEN NULL ELSE r.authors END AS authors,
    CASE WHEN r.author_full_names IN (SELECT t FROM null_tokens) THEN NULL ELSE r.author_full_names END AS author_full_names,
    CASE WHEN r.article_title IN (SELECT t FROM null_tokens) THEN NULL ELSE r.article_title END AS article_title,
    CASE WHEN r.source_title IN (SELECT t FROM null_tokens) THEN NULL ELSE r.source_title END AS source_title,
    CASE WHEN r.document_type IN (SELECT t FROM null_tokens) THEN NULL ELSE r.document_type END AS document_type,
    CASE WHEN r.addresses IN (SELECT t FROM null_tokens) THEN NULL ELSE r.addresses END AS addresses,
    CASE WHEN r.reprint_addresses IN (SELECT t FROM null_tokens) THEN NULL ELSE r.reprint_addresses END AS reprint_addresses,
    CASE WHEN r.email_addresses IN (SELECT t FROM null_tokens) THEN NULL ELSE r.email_addresses END AS email_addresses,
    CASE WHEN r.publisher IN (SELECT t FROM null_tokens) THEN NULL ELSE r.publisher END AS publisher,
    CASE WHEN r.issn IN (SELECT t FROM null_tokens) THEN NULL ELSE r.issn END AS issn,
    CASE WHEN r.eissn IN (SELECT t FROM null_tokens) THEN NULL ELSE r.eissn END AS eissn,
    CASE WHEN r.journal_abbreviation IN (SELECT t FROM null_tokens) THEN NULL ELSE r.journal_abbreviation END AS journal_abbreviation,
    CASE WHEN r.journal_iso_abbreviation IN (SELECT t FROM null_tokens) THEN NULL ELSE r.journal_iso_abbreviation END AS journal_iso_abbreviation,
    r.publication_year AS publication_year,
    CASE WHEN r.doi IN (SELECT t FROM null_tokens) THEN NULL ELSE r.doi END AS doi,
    CASE WHEN r.wos_id IN (SELECT t FROM null_tokens) THEN NULL ELSE r.wos_id END AS wos_id,
    CASE WHEN r.open_access IN (SELECT t FROM null_tokens) THEN NULL ELSE r.open_access END AS open_access
  FROM (SELECT DISTINCT * FROM wos_records) r JOIN wos_files f ON f.export_id = r.export_id
),
dim_staged AS (
  SELECT f.institution_id, r.export_id, r.row_num, CAST(f.file_rank AS INTEGER) AS file_rank, f.exported_at,
    CASE WHEN r.doi IN (SELECT t FROM null_tokens) THEN NULL ELSE r.doi END AS doi,
    CASE WHEN r.title IN (SELECT t FROM null_tokens) THEN NULL ELSE r.title END AS article_title,
    CASE WHEN r.source_title IN (SELECT t FROM null_tokens) THEN NULL ELSE r.source_title END AS source_title,
    CASE WHEN r.publisher IN (SELECT t FROM null_tokens) THEN NULL ELSE r.publisher END AS publisher,
    r.pub_year AS publication_year,
    CASE WHEN r.open_access IN (SELECT t FROM null_tokens) THEN NULL ELSE r.open_access END AS open_access,
    CASE WHEN r.publication_type IN (SELECT t FROM null_tokens) THEN NULL ELSE r.publication_type END AS document_type,
    CASE WHEN r.authors IN (SELECT t FROM null_tokens) THEN NULL ELSE r.authors END AS author_full_names,
    CASE WHEN r.corresponding_authors IN (SELECT t FROM null_tokens) THEN NULL ELSE r.corresponding_authors END AS reprint_addresses,
    CASE WHEN r.authors_affiliations IN (SELECT t FROM null_tokens) THEN NULL ELSE r.authors_affiliations END AS addresses,
    CASE WHEN r.dimensions_url IN (SELECT t FROM null_tokens) THEN NULL ELSE r.dimensions_url END AS dimensions_url
  FROM (SELECT DISTINCT * FROM dim_records) r JOIN dim_files f ON f.export_id = r.export_id
),
wos_typed AS (
  SELECT * REPLACE (lower(doi) AS doi) FROM wos_staged
  WHERE (document_type IS NULL OR document_type <> 'Book Review')
    AND (contains(upper(document_type), 'ARTICLE') OR contains(upper(document_type), 'REVIEW'))
),
wos_first AS (
  SELECT * FROM wos_typed
  QUALIFY row_number() OVER (PARTITION BY institution_id, article_title ORDER BY exported_at, export_id, row_num) = 1
),
wos_evidence AS (
  SELECT w.export_id, w.row_num,
    coalesce(bool_or(contains(upper(w.email_addresses), upper(e.p))), false) AS via_email
  FROM wos_first w JOIN (SELECT institution_id, unnest(email_patterns) AS p FROM institutions) e
    ON e.institution_id = w.institution_id
  GROUP BY w.export_id, w.row_num
),
wos_reprint AS (
  SELECT w.export_id, w.row_num,
    coalesce(bool_or(contains(upper(w.reprint_addresses), upper(e.p))), false) AS via_reprint
  FROM wos_first w JOIN (SELECT institution_id, unnest(reprint_patterns) AS p FROM institutions) e
    ON e.institution_id = w.institution_id
  GROUP BY w.export_id, w.row_num
),
curated AS (
  SELECT w.*,
    CASE WHEN coalesce(ev.via_email, false) OR coalesce(rp.via_reprint, false) THEN 'matched' ELSE 'not_matched' END AS ca_status
  FROM wos_first w
  LEFT JOIN wos_evidence ev ON ev.export_id = w.export_id AND ev.row_num = w.row_num
  LEFT JOIN wos_reprint rp ON rp.export_id = w.export_id AND rp.row_num = w.row_num
),
known AS (
  SELECT DISTINCT institution_id, doi FROM curated WHERE doi IS NOT NULL
),
dim_first AS (
  SELECT * FROM (SELECT * REPLACE (lower(doi) AS doi) FROM dim_staged WHERE contains(upper(document_type), 'ARTICLE'))
  QUALIFY row_number() OVER (PARTITION BY institution_id, article_title ORDER BY exported_at, export_id, row_num) = 1
),
dim_new AS (
  SELECT d.* FROM dim_first d
  WHERE d.doi IS NULL
     OR NOT EXISTS (SELECT 1 FROM known k WHERE k.institution_id = d.institution_id AND k.doi = d.doi)
),
dim_pieces AS (
  SELECT export_id, row_num, institution_id, unnest(string_split(addresses, ');')) AS piece
  FROM dim_new WHERE addresses IS NOT NULL
),
dim_piece_ok AS (
  SELECT p.export_id, p.row_num,
    NOT regexp_matches(p.piece, '(.*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\((.*)')
    OR EXISTS (
      SELECT 1 FROM (SELECT unnest(affiliation_patterns) AS a FROM institutions i WHERE i.institution_id = p.institution_id)
      WHERE contains(regexp_extract(p.piece, '(.*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\((.*)', 2), a)
    ) AS ok
  FROM dim_pieces p
),
dim_verdict AS (
  SELECT export_id, row_num, bool_and(ok) AS verdict FROM dim_piece_ok GROUP BY export_id, row_num
),
supplemented AS (
  SELECT d.*, CASE WHEN coalesce(v.verdict, false) THEN 'inferred' ELSE 'unknown' END AS ca_status
  FROM dim_new d LEFT JOIN dim_verdict v ON v.export_id = d.export_id AND v.row_num = d.row_num
),
unioned AS (
  SELECT 0 AS source_rank, 'WoS' AS database, institution_id, export_id, row_num, exported_at,
    authors, author_full_names, article_title, source_title, document_type, addresses, reprint_addresses,
    email_addresses, publisher, issn, eissn, journal_abbreviation, journal_iso_abbreviation, publication_year,
    doi, wos_id, open_access, CAST(NULL AS VARCHAR) AS dimensions_url, ca_status
  FROM curated
  UNION ALL
  SELECT 1, 'Dimensions', institution_id, export_id, row_num, exported_at,
    NULL, author_full_names, article_title, source_title, document_type, addresses, reprint_addresses,
    NULL, publisher, NULL, NULL, NULL, NULL, publication_year,
    doi, NULL, open_access, dimensions_url, ca_status
  FROM supplemented
),
keyed AS (
  SELECT *, replace(replace(replace(lower(article_title), '-', ''), '_', ''), '‐', '') AS title_key FROM unioned
),
combined AS (
  SELECT *,
    CAST(CASE WHEN title_key IS NOT NULL AND (
      contains(title_key, 'editorial') OR contains(title_key, 'retract') OR contains(title_key, 'erratum')
      OR contains(title_key, 'letter') OR contains(title_key, 'reply') OR contains(title_key, 'letter to the editor')
      OR contains(title_key, 'editors'' notes') OR contains(title_key, 'front cover') OR contains(title_key, 'cover feature')
      OR contains(title_key, 'cover photo') OR contains(title_key, 'cover picture') OR contains(title_key, 'isbn')
      OR contains(title_key, 'Response to') OR contains(title_key, 'Titelbild')) THEN 1 ELSE 0 END AS INTEGER) AS suspicious
  FROM keyed
  QUALIFY row_number() OVER (PARTITION BY institution_id, title_key ORDER BY source_rank, exported_at, export_id, row_num) = 1
)
