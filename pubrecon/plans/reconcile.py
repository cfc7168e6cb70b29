"""The reconciliation: curate the primary export, supplement it from the
secondary one, combine both and report.

Every institution is processed on its own (``institution_id`` leads every
partition key) but by one plan for all institutions. The institutions table is
fixed in size (one row per institution, it does not grow with the exports); it
is broadcast by hint after a check of its estimated size.

Shuffles of the combined job: the per-source title windows, the anti join on
DOI (broadcast when the known-DOI side measures small) and the cross-source
title-key window. Each window keeps one row per key with a partial limit
before its shuffle, which keeps hot titles cheap.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubrecon.functions.affiliations import all_affiliated
from pubrecon.functions.evidence import is_corresponding
from pubrecon.functions.text import flag_terms, normalize_doi, title_key
from pubrecon.operators.dedup import keep_first
from pubrecon.operators.filters import exclude_values, keep_containing
from pubrecon.operators.joins import broadcast_if_small, known_keys, new_records
from pubrecon.operators.union import union_sources
from pubrecon.schema import (
    COMBINED_COLUMNS,
    INFERRED,
    MATCHED,
    NOT_MATCHED,
    PRIMARY,
    PRIMARY_COLUMNS,
    PRIMARY_EXCLUDED_TYPES,
    PRIMARY_TYPE_TERMS,
    SECONDARY,
    SECONDARY_COLUMNS,
    SECONDARY_TYPE_TERMS,
    STAGED_PRIMARY_SCHEMA,
    STAGED_SECONDARY_SCHEMA,
    SUSPICIOUS_TERMS,
    TITLE_KEY_STRIP,
    UNKNOWN,
)

CURATED_COLUMNS = ["institution_id", "export_id", "row_num", *PRIMARY_COLUMNS, "ca_status"]
SUPPLEMENT_COLUMNS = ["institution_id", "export_id", "row_num", *SECONDARY_COLUMNS, "ca_status"]
ORDER_KEEP = ["source_rank", "exported_at", "export_id", "row_num"]
#: The order of rows in written files.
RECORD_ORDER = ["institution_id", *ORDER_KEEP]


def patterns(institutions: DataFrame, *columns: str) -> DataFrame:
    """Institution evidence patterns, broadcast when small: the table has one fixed row per institution."""
    return broadcast_if_small(institutions.select("institution_id", *columns))


def type_filter_primary(
    staged: DataFrame,
    excluded_types: Sequence[str] = PRIMARY_EXCLUDED_TYPES,
    type_terms: Sequence[str] = PRIMARY_TYPE_TERMS,
) -> DataFrame:
    """Drop exact excluded types (NULL passes), then keep types containing a term (NULL fails)."""
    return keep_containing(exclude_values(staged, "document_type", excluded_types), "document_type", type_terms)


def type_filter_secondary(staged: DataFrame, type_terms: Sequence[str] = SECONDARY_TYPE_TERMS) -> DataFrame:
    return keep_containing(staged, "document_type", type_terms)


def first_per_title(df: DataFrame, source_rank: int, null_keys: str = "collapse") -> DataFrame:
    """First row per (institution, exact title) in record order; adds ``source_rank``."""
    ranked = df.withColumn("source_rank", F.lit(source_rank))
    return keep_first(ranked, ["institution_id", "article_title"], ORDER_KEEP, null_keys=null_keys)


def curate_primary(
    staged: DataFrame,
    institutions: DataFrame,
    excluded_types: Sequence[str] = PRIMARY_EXCLUDED_TYPES,
    type_terms: Sequence[str] = PRIMARY_TYPE_TERMS,
    null_keys: str = "collapse",
) -> DataFrame:
    """Curated primary rows with ``ca_status`` matched / not_matched.

    Order of steps matters: lower-case DOI, type filter, first row per title,
    then the evidence flag, so a dropped twin's evidence is lost. Output keeps
    the ordering columns (``source_rank``, ``exported_at``) for later steps.
    """
    df = staged.withColumn("doi", normalize_doi("doi"))
    df = first_per_title(type_filter_primary(df, excluded_types, type_terms), 0, null_keys)
    df = df.join(patterns(institutions, "email_patterns", "reprint_patterns"), "institution_id", "left")
    status = F.when(is_corresponding(), F.lit(MATCHED)).otherwise(F.lit(NOT_MATCHED))
    return df.withColumn("ca_status", status).drop("email_patterns", "reprint_patterns")


def filtered_secondary(
    staged: DataFrame, type_terms: Sequence[str] = SECONDARY_TYPE_TERMS, null_keys: str = "collapse"
) -> DataFrame:
    """Secondary rows after lower-casing DOI, the type filter and first row per title."""
    df = staged.withColumn("doi", normalize_doi("doi"))
    return first_per_title(type_filter_secondary(df, type_terms), 1, null_keys)


def infer_corresponding(df: DataFrame, institutions: DataFrame, require_parsed: bool = False) -> DataFrame:
    """``ca_status`` inferred when every parsed author location matches the institution, else unknown."""
    df = df.join(patterns(institutions, "affiliation_patterns"), "institution_id", "left")
    verdict = F.coalesce(all_affiliated("addresses", F.col("affiliation_patterns"), require_parsed), F.lit(False))
    return df.withColumn("ca_status", F.when(verdict, F.lit(INFERRED)).otherwise(F.lit(UNKNOWN))).drop(
        "affiliation_patterns"
    )


def supplement_secondary(
    staged: DataFrame,
    curated: DataFrame,
    institutions: DataFrame,
    type_terms: Sequence[str] = SECONDARY_TYPE_TERMS,
    null_keys: str = "collapse",
    require_parsed: bool = False,
) -> DataFrame:
    """New secondary rows (DOI unknown to the curated primary rows) with ``ca_status`` inferred / unknown."""
    df = filtered_secondary(staged, type_terms, null_keys)
    fresh = new_records(df, known_keys(curated, "doi"), "doi")
    return infer_corresponding(fresh, institutions, require_parsed)


def empty_staged(spark: SparkSession, secondary: bool) -> DataFrame:
    """A typed empty staged table, standing in for an absent source."""
    return spark.createDataFrame([], STAGED_SECONDARY_SCHEMA if secondary else STAGED_PRIMARY_SCHEMA)


@dataclass
class Result:
    """Lazy frames of one reconciliation.

    ``curated`` holds every curated primary row, split into ``matched`` and
    ``unmatched``; ``known_dois`` their non-null DOIs; ``new`` the secondary rows
    whose DOI was unknown; ``combined`` the final table, one row per title key.
    """

    curated: DataFrame
    matched: DataFrame
    unmatched: DataFrame
    known_dois: DataFrame
    new: DataFrame
    union: DataFrame
    combined: DataFrame
    strip: str = TITLE_KEY_STRIP
    ignore_case: bool = False


def combine(union: DataFrame, strip: str = TITLE_KEY_STRIP, ignore_case: bool = False) -> DataFrame:
    """First row per (institution, title key) in record order, primary first, with the non-article flag."""
    keyed = union.withColumn("title_key", title_key("article_title", strip))
    kept = keep_first(keyed, ["institution_id", "title_key"], ORDER_KEEP)
    return kept.withColumn("suspicious", flag_terms("title_key", SUSPICIOUS_TERMS, ignore_case))


def reconcile(
    primary: DataFrame | None,
    secondary: DataFrame | None,
    institutions: DataFrame,
    null_keys: str = "collapse",
    require_parsed: bool = False,
    strip: str = TITLE_KEY_STRIP,
    ignore_case: bool = False,
) -> Result:
    """Reconcile staged primary and secondary rows; either may be ``None`` (absent)."""
    spark = institutions.sparkSession
    primary = primary if primary is not None else empty_staged(spark, secondary=False)
    secondary = secondary if secondary is not None else empty_staged(spark, secondary=True)
    curated = curate_primary(primary, institutions, null_keys=null_keys)
    new = supplement_secondary(secondary, curated, institutions, null_keys=null_keys, require_parsed=require_parsed)
    union = union_sources(curated.withColumn("database", F.lit(PRIMARY)), new.withColumn("database", F.lit(SECONDARY)))
    combined = combine(union, strip, ignore_case)
    return Result(
        curated=curated,
        matched=curated.filter(F.col("ca_status") == MATCHED),
        unmatched=curated.filter(F.col("ca_status") == NOT_MATCHED),
        known_dois=known_keys(curated, "doi", by=("institution_id", "export_id", "row_num")),
        new=new,
        union=union,
        combined=combined,
        strip=strip,
        ignore_case=ignore_case,
    )


def combined_output(combined: DataFrame) -> DataFrame:
    """The combined table in its published column order."""
    return combined.select(*COMBINED_COLUMNS)


SUMMARY_COUNTS = ["matched", "not_matched", "known_dois", "new_records", "combined", "suspicious", "inferred", "unresolved"]


def count_keys(union: DataFrame, strip: str = TITLE_KEY_STRIP) -> DataFrame:
    """Per (institution, title key): rows at each stage, and the database and status of the row that is kept.

    ``union`` holds the curated and new rows. The aggregate combines map-side, so a hot title key costs
    one row per task.
    """
    keyed = union.withColumn("title_key", title_key("article_title", strip))
    is_wos = F.col("database") == PRIMARY
    return keyed.groupBy("institution_id", "title_key").agg(
        F.sum((is_wos & (F.col("ca_status") == MATCHED)).cast("long")).alias("matched"),
        F.sum((is_wos & (F.col("ca_status") == NOT_MATCHED)).cast("long")).alias("not_matched"),
        F.sum((is_wos & F.col("doi").isNotNull()).cast("long")).alias("known_dois"),
        F.sum((~is_wos).cast("long")).alias("new_records"),
        F.min_by(F.struct("database", "ca_status"), F.struct(*[F.col(c) for c in ORDER_KEEP])).alias("win"),
    )


def sum_counts(per_key: DataFrame, institutions: DataFrame, ignore_case: bool = False) -> DataFrame:
    """One row of stage counts per institution of ``institutions`` from :func:`count_keys`, zeros where it has no rows."""
    win_db, win_status = F.col("win.database"), F.col("win.ca_status")
    sums = per_key.groupBy("institution_id").agg(
        F.sum("matched").alias("matched"),
        F.sum("not_matched").alias("not_matched"),
        F.sum("known_dois").alias("known_dois"),
        F.sum("new_records").alias("new_records"),
        F.count(F.lit(1)).alias("combined"),
        F.sum(flag_terms("title_key", SUSPICIOUS_TERMS, ignore_case)).alias("suspicious"),
        F.sum(((win_status == INFERRED) & (win_db == SECONDARY)).cast("long")).alias("inferred"),
        F.sum((win_status == UNKNOWN).cast("long")).alias("unresolved"),
    )
    ids = institutions.select("institution_id")
    return ids.join(sums, "institution_id", "left").select(
        "institution_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in SUMMARY_COUNTS]
    )


def summarize(result: Result, institutions: DataFrame) -> DataFrame:
    """One row of stage counts per institution, from one pass over the union of curated and new rows."""
    return sum_counts(count_keys(result.union, result.strip), institutions, result.ignore_case)


STAGES = [("matched", "matched"), ("not_matched", "not_matched"), ("known_dois", "known_dois"), ("new", "new_records"), ("combined", "combined")]


def stage_counts(summary: DataFrame) -> DataFrame:
    """Long form of the stage counts: one row per (institution, stage)."""
    stack = ", ".join(f"'{name}', {col}" for name, col in STAGES)
    return summary.selectExpr("institution_id", f"stack({len(STAGES)}, {stack}) as (stage, n)")


def review_queue(result: Result) -> DataFrame:
    """Rows a person checks by hand, each with its reason.

    ``unmatched``: curated primary rows without institutional evidence (also
    those later dropped from the combined table); ``suspicious``: combined rows
    flagged as likely non-articles; ``unknown_ca``: combined rows whose
    corresponding author is still unknown. The combined table is read once:
    each of its rows carries the array of its reasons, exploded.
    """
    cols = ["institution_id", "database", "export_id", "row_num", "reason", "article_title", "doi", "dimensions_url", "ca_status"]
    unmatched = result.unmatched.select(
        "institution_id",
        F.lit(PRIMARY).alias("database"),
        "export_id",
        "row_num",
        F.lit("unmatched").alias("reason"),
        "article_title",
        "doi",
        F.lit(None).cast("string").alias("dimensions_url"),
        "ca_status",
    )
    reasons = F.filter(
        F.array(
            F.when(F.col("suspicious") == 1, F.lit("suspicious")),
            F.when(F.col("ca_status") == UNKNOWN, F.lit("unknown_ca")),
        ),
        lambda r: r.isNotNull(),
    )
    flagged = result.combined.filter((F.col("suspicious") == 1) | (F.col("ca_status") == UNKNOWN))
    flagged = flagged.withColumn("reason", F.explode(reasons)).select(*cols)
    return unmatched.unionByName(flagged)
