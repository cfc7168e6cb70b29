"""Author-affiliation parsing for secondary-export records.

An affiliation string looks like ``Name (Place; Place); Name (Place)``. It is
split into author pieces at every ``);``, and each piece is parsed with the
greedy rule ``(.*)\\s\\((.*)``: the location is the text after the last white
space followed by ``(`` on the first line that has one. The record-level
verdict ("every parsed author sits at the institution") is computed with
higher-order array functions, so it stays one JVM expression per row and needs
no explode, shuffle or regroup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?d): only \n ends a line for '.', (?U): \s is any Unicode white space. Tried at line starts only
# (?m), so a long piece without a bracket costs one pass.
PIECE_PATTERN = r"(?dUm)^(.*)\s\((.*)"
PIECE_SEPARATOR = r"\);"


def split_pieces(c: Column | str) -> Column:
    """Split at every ``);`` (removed); empty pieces are kept, nothing is trimmed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.split(c, PIECE_SEPARATOR, -1)


def piece_parses(piece: Column) -> Column:
    return piece.rlike(PIECE_PATTERN)


def piece_name(piece: Column) -> Column:
    """The name part of a piece, NULL when the piece does not parse."""
    return F.when(piece_parses(piece), F.regexp_extract(piece, PIECE_PATTERN, 1))


def piece_location(piece: Column) -> Column:
    """The location part of a piece, NULL when the piece does not parse."""
    return F.when(piece_parses(piece), F.regexp_extract(piece, PIECE_PATTERN, 2))


def location_matches(location: Column, patterns: Column) -> Column:
    """Case-sensitive regular-expression search for any pattern; NULL location gives NULL."""
    return F.when(location.isNotNull(), F.coalesce(F.exists(patterns, lambda p: F.rlike(location, p)), F.lit(False)))


def location_contains(location: Column, text: Column) -> Column:
    """Case-sensitive literal substring test; NULL gives NULL."""
    return location.contains(text)


def all_affiliated(addresses: Column | str, patterns: Column, require_parsed: bool = False) -> Column:
    """Per record: does every parsed author location contain one of ``patterns``?

    Patterns compare as literal, case-sensitive substrings.

    NULL when ``addresses`` is NULL. Pieces that do not parse are ignored, so a
    record with no parseable piece is true, unless ``require_parsed``, in which
    case any unparseable piece makes the verdict false.
    """
    addresses = F.col(addresses) if isinstance(addresses, str) else addresses

    def piece_ok(p: Column) -> Column:
        loc = F.regexp_extract(p, PIECE_PATTERN, 2)
        matched = F.coalesce(F.exists(patterns, lambda a: loc.contains(a)), F.lit(False))
        if require_parsed:
            return piece_parses(p) & matched
        return ~piece_parses(p) | matched

    return F.when(addresses.isNotNull(), F.forall(split_pieces(addresses), piece_ok))


def count_pieces(addresses: Column | str) -> Column:
    addresses = F.col(addresses) if isinstance(addresses, str) else addresses
    return F.when(addresses.isNotNull(), F.size(split_pieces(addresses)))


def count_parsed(addresses: Column | str) -> Column:
    addresses = F.col(addresses) if isinstance(addresses, str) else addresses
    return F.when(addresses.isNotNull(), F.size(F.filter(split_pieces(addresses), piece_parses)))


def parsed_pieces(addresses: Column | str) -> Column:
    """Array of structs (pos, piece, name, location) for every piece of the string."""
    addresses = F.col(addresses) if isinstance(addresses, str) else addresses
    return F.transform(
        split_pieces(addresses),
        lambda p, i: F.struct(
            i.alias("pos"), p.alias("piece"), piece_name(p).alias("name"), piece_location(p).alias("location")
        ),
    )
