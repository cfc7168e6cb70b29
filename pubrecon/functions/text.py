"""Column expressions on text cells: null tokens, DOIs, term tests and title keys.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pubrecon.schema import NULL_TOKENS, SUSPICIOUS_TERMS, TITLE_KEY_STRIP


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_if_token(c: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """NULL where the whole cell equals a null token (exact, case-sensitive, untrimmed).

    For a named column the test is one SQL expression, which builds faster than
    one literal per token.
    """
    if isinstance(c, str):
        name = "`" + c.replace("`", "``") + "`"
        listed = ", ".join(_sql_string(t) for t in tokens)
        return F.expr(f"CASE WHEN {name} IN ({listed}) THEN NULL ELSE {name} END")
    return F.when(c.isin(list(tokens)), F.lit(None)).otherwise(c)


def is_null_token(c: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """True where a non-NULL cell is a null token, false otherwise (never NULL)."""
    return F.coalesce(_col(c).isin(list(tokens)), F.lit(False))


def normalize_doi(c: Column | str) -> Column:
    """Lower-case a DOI; prefixes and white space are kept."""
    return F.lower(_col(c))


def contains_any(c: Column | str, terms: Sequence[str] | Column) -> Column:
    """Literal, case-insensitive substring test against any term; NULL text gives false.

    ``terms`` is a Python list or an array column (per-row patterns, e.g. an
    institution's evidence joined onto the row).
    """
    text = F.upper(_col(c))
    if isinstance(terms, Column):
        hit = F.exists(terms, lambda t: text.contains(F.upper(t)))
    else:
        if not terms:
            return F.lit(False)
        hit = None
        for t in terms:
            one = text.contains(t.upper())
            hit = one if hit is None else hit | one
    return F.coalesce(hit, F.lit(False))


def title_key(c: Column | str, strip: str = TITLE_KEY_STRIP) -> Column:
    """Cross-source title key: lower case, with every character of ``strip`` deleted."""
    return F.translate(F.lower(_col(c)), strip, "")


def flag_terms(c: Column | str, terms: Sequence[str] = SUSPICIOUS_TERMS, ignore_case: bool = False) -> Column:
    """1 if the text contains any term as a literal substring, else 0; NULL gives 0.

    Terms compare as written unless ``ignore_case``, in which case each term is
    lower-cased first (the text is expected to be a lower-cased title key).
    """
    text = _col(c)
    hit = None
    for t in terms:
        one = text.contains(t.lower() if ignore_case else t)
        hit = one if hit is None else hit | one
    return F.coalesce(hit, F.lit(False)).cast("int")


def trimmed_upper(c: Column | str) -> Column:
    """Outer white space removed, upper-cased: the key for journals and publishers."""
    return F.upper(strip_outer(c))


def strip_outer(c: Column | str) -> Column:
    """Remove outer white space (any Unicode white space, as Python's str.strip)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def doi_key(c: Column | str) -> Column:
    """The DOI on its own: lower case, no outer white space, no leading resolver address; NULL when nothing is left."""
    key = F.regexp_replace(strip_outer(F.lower(_col(c))), r"^https://doi\.org/", "")
    return F.when(key != "", key)
