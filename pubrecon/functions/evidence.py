"""Corresponding-author evidence in primary-export rows.

The patterns belong to the institution and arrive as array columns of a
broadcast join with the (fixed-size) institutions table, so one plan serves
every institution at once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pubrecon.functions.text import contains_any, strip_outer


def email_evidence(email: str = "email_addresses", patterns: str = "email_patterns") -> Column:
    return contains_any(email, F.col(patterns))


def reprint_evidence(reprint: str = "reprint_addresses", patterns: str = "reprint_patterns") -> Column:
    return contains_any(reprint, F.col(patterns))


def is_corresponding(
    email: str = "email_addresses",
    reprint: str = "reprint_addresses",
    email_patterns: str = "email_patterns",
    reprint_patterns: str = "reprint_patterns",
) -> Column:
    """True when the email or the reprint address names the institution; never NULL."""
    return email_evidence(email, email_patterns) | reprint_evidence(reprint, reprint_patterns)


def email_domains(email: str = "email_addresses") -> Column:
    """Distinct lower-cased domains (text after the last '@') of a ';'-separated email cell."""
    parts = F.transform(F.split(F.col(email), ";", -1), strip_outer)
    with_at = F.filter(parts, lambda p: (p != "") & p.contains("@"))
    return F.array_distinct(F.transform(with_at, lambda p: F.lower(F.substring_index(p, "@", -1))))


def name_key(name: Column) -> Column:
    """Family name and first initial, lower-cased: 'Doe, JK' and 'Doe, John K.' give 'doe j'. NULL if either is lacking."""
    family = strip_outer(F.regexp_extract(name, r"^([^,]*),", 1))
    initial = F.regexp_extract(name, r"(?U)^[^,]*,\s*(\S)", 1)
    return F.when((family != "") & (initial != ""), F.lower(F.concat(family, F.lit(" "), initial)))


def corresponding_names(reprint: Column, patterns: Column) -> Column:
    """Names that a reprint address marks as corresponding authors at a place that one of ``patterns`` names."""
    marker = "(corresponding author)"
    home = F.filter(F.split(reprint, ";", -1), lambda part: part.contains(marker) & contains_any(part, patterns))
    return F.transform(home, lambda part: F.substring_index(part, marker, 1))
