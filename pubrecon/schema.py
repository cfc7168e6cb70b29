"""Column vocabularies, null tokens and term lists shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

PRIMARY = "WoS"
SECONDARY = "Dimensions"

# The 17 kept primary-export columns, in export header order.
PRIMARY_COLUMNS = [
    "authors",
    "author_full_names",
    "article_title",
    "source_title",
    "document_type",
    "addresses",
    "reprint_addresses",
    "email_addresses",
    "publisher",
    "issn",
    "eissn",
    "journal_abbreviation",
    "journal_iso_abbreviation",
    "publication_year",
    "doi",
    "wos_id",
    "open_access",
]

# Vendor header of each primary column, as written in a full-record workbook.
PRIMARY_HEADERS = {
    "Authors": "authors",
    "Author Full Names": "author_full_names",
    "Article Title": "article_title",
    "Source Title": "source_title",
    "Document Type": "document_type",
    "Addresses": "addresses",
    "Reprint Addresses": "reprint_addresses",
    "Email Addresses": "email_addresses",
    "Publisher": "publisher",
    "ISSN": "issn",
    "eISSN": "eissn",
    "Journal Abbreviation": "journal_abbreviation",
    "Journal ISO Abbreviation": "journal_iso_abbreviation",
    "Publication Year": "publication_year",
    "DOI": "doi",
    "UT (Unique WOS ID)": "wos_id",
    "Open Access Designations": "open_access",
}

# The 11 kept secondary-export columns, in export header order, raw names.
SECONDARY_RAW_COLUMNS = [
    "doi",
    "title",
    "source_title",
    "publisher",
    "pub_year",
    "open_access",
    "publication_type",
    "authors",
    "corresponding_authors",
    "authors_affiliations",
    "dimensions_url",
]

# Vendor header of each secondary column.
SECONDARY_HEADERS = {
    "DOI": "doi",
    "Title": "title",
    "Source title": "source_title",
    "Publisher": "publisher",
    "PubYear": "pub_year",
    "Open Access": "open_access",
    "Publication Type": "publication_type",
    "Authors": "authors",
    "Corresponding Authors": "corresponding_authors",
    "Authors Affiliations": "authors_affiliations",
    "Dimensions URL": "dimensions_url",
}

# Renames from the secondary vocabulary to the primary one; other kept columns keep their names.
SECONDARY_RENAMES = {
    "title": "article_title",
    "pub_year": "publication_year",
    "publication_type": "document_type",
    "authors": "author_full_names",
    "corresponding_authors": "reprint_addresses",
    "authors_affiliations": "addresses",
}

# The secondary columns after renaming, in export header order.
SECONDARY_COLUMNS = [SECONDARY_RENAMES.get(c, c) for c in SECONDARY_RAW_COLUMNS]

# Integer columns; every other kept column is a string.
INT_COLUMNS = {"publication_year", "pub_year"}

# Spreadsheet cell texts that mean "missing" (the pandas default list).
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Title terms that mark a likely non-article, compared as written against the lower-cased key.
SUSPICIOUS_TERMS = [
    "editorial",
    "retract",
    "erratum",
    "letter",
    "reply",
    "letter to the editor",
    "editors' notes",
    "front cover",
    "cover feature",
    "cover photo",
    "cover picture",
    "isbn",
    "Response to",
    "Titelbild",
]

# Primary document types dropped before the type filter, compared exactly.
PRIMARY_EXCLUDED_TYPES = ["Book Review"]
# Terms a kept primary document type must contain, ignoring case.
PRIMARY_TYPE_TERMS = ["Article", "Review"]
# Terms a kept secondary publication type must contain, ignoring case.
SECONDARY_TYPE_TERMS = ["Article"]

# Characters deleted from the lower-cased title to form the cross-source title key.
TITLE_KEY_STRIP = "-_‐"

# Status of the corresponding author of a reconciled row.
MATCHED = "matched"
NOT_MATCHED = "not_matched"
INFERRED = "inferred"
UNKNOWN = "unknown"
CA_STATUSES = [MATCHED, NOT_MATCHED, INFERRED, UNKNOWN]

# Ordering columns: the primary source first, then file export time, file id and row.
ORDER_COLUMNS = ["source_rank", "exported_at", "export_id", "row_num"]


def _field(name: str) -> T.StructField:
    return T.StructField(name, T.IntegerType() if name in INT_COLUMNS else T.StringType(), True)


PRIMARY_SCHEMA = T.StructType(
    [T.StructField("export_id", T.LongType()), T.StructField("row_num", T.LongType())]
    + [_field(c) for c in PRIMARY_COLUMNS]
)

SECONDARY_RAW_SCHEMA = T.StructType(
    [T.StructField("export_id", T.LongType()), T.StructField("row_num", T.LongType())]
    + [_field(c) for c in SECONDARY_RAW_COLUMNS]
)

STAGE_KEYS = [
    T.StructField("institution_id", T.LongType()),
    T.StructField("export_id", T.LongType()),
    T.StructField("row_num", T.LongType()),
    T.StructField("file_rank", T.IntegerType()),
    T.StructField("exported_at", T.TimestampType()),
]

# Staged (ingested) primary rows: file keys, then the 17 columns.
STAGED_PRIMARY_SCHEMA = T.StructType(STAGE_KEYS + [_field(c) for c in PRIMARY_COLUMNS])
# Staged secondary rows: file keys, then the 11 columns renamed to the primary vocabulary.
STAGED_SECONDARY_SCHEMA = T.StructType(STAGE_KEYS + [_field(c) for c in SECONDARY_COLUMNS])

INSTITUTIONS_SCHEMA = T.StructType(
    [
        T.StructField("institution_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("email_patterns", T.ArrayType(T.StringType())),
        T.StructField("reprint_patterns", T.ArrayType(T.StringType())),
        T.StructField("affiliation_patterns", T.ArrayType(T.StringType())),
        T.StructField("partner_lab", T.StringType()),
    ]
)

EXPORT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("institution_id", T.LongType()),
        T.StructField("database", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("banner", T.StringType()),
        T.StructField("search_query", T.StringType()),
        T.StructField("year_from", T.IntegerType()),
        T.StructField("year_to", T.IntegerType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

# Columns of the combined table, in output order.
COMBINED_COLUMNS = (
    ["institution_id", "database", "export_id", "row_num"]
    + PRIMARY_COLUMNS
    + ["dimensions_url", "title_key", "ca_status", "suspicious"]
)
