"""Column -> Column building blocks (JVM-side expressions, no Python UDFs)."""

from pubrecon.functions.affiliations import all_affiliated, location_matches, parsed_pieces, split_pieces
from pubrecon.functions.evidence import is_corresponding
from pubrecon.functions.text import contains_any, flag_terms, normalize_doi, null_if_token, title_key

__all__ = [
    "all_affiliated",
    "contains_any",
    "flag_terms",
    "is_corresponding",
    "location_matches",
    "normalize_doi",
    "null_if_token",
    "parsed_pieces",
    "split_pieces",
    "title_key",
]
