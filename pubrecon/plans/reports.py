"""Reports over the reconciled result: publishing profiles, overlaps and data-quality checks.

Each job takes ``(spark, root)`` like those in :mod:`pubrecon.plans.publications`
and returns a lazy DataFrame. Groupings lead with ``institution_id`` and use
aggregates with a partial (map-side) step, so a hot key such as the mega-journal
is combined before any row moves. The institutions table is fixed in size (one
row per institution) and is the only side broadcast by hint, after a check of
its estimated size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubrecon.functions.affiliations import PIECE_PATTERN, piece_parses, split_pieces
from pubrecon.functions.evidence import email_domains, email_evidence, reprint_evidence
from pubrecon.functions.text import contains_any, strip_outer, title_key, trimmed_upper
from pubrecon.operators.joins import broadcast_if_small
from pubrecon.plans.publications import run_reconcile, staged_primary, staged_secondary
from pubrecon.plans.reconcile import (
    filtered_secondary,
    patterns,
    type_filter_primary,
)
from pubrecon.schema import (
    INFERRED,
    MATCHED,
    NOT_MATCHED,
    PRIMARY,
    PRIMARY_COLUMNS,
    PRIMARY_EXCLUDED_TYPES,
    PRIMARY_TYPE_TERMS,
    SECONDARY,
    SECONDARY_TYPE_TERMS,
    UNKNOWN,
)
from pubrecon.sources.tables import Tables

DEFAULT_PUBLISHER = "Meridian Academic Press"
TOP_K = 10
WOS_ROW_CAP = 1000


def _count_if(cond: Column) -> Column:
    return F.sum(F.coalesce(cond, F.lit(False)).cast("long"))


def _per_institution(t: Tables, counts: DataFrame, columns: list[str]) -> DataFrame:
    """One row per institution of the table, zeros where ``counts`` has none."""
    ids = t.institutions.select("institution_id")
    return ids.join(counts, "institution_id", "left").select(
        "institution_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in columns]
    )


def is_ca(status: str = "ca_status") -> Column:
    """The corresponding author is the institution's, read from WoS or inferred."""
    return F.col(status).isin(MATCHED, INFERRED)


# ---- publishing profile -------------------------------------------------------


def publisher_output_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Combined records per institution, publisher and year, by corresponding-author status."""
    c = run_reconcile(spark, root).combined.withColumn("publisher_key", trimmed_upper("publisher"))
    st = F.col("ca_status")
    return c.groupBy("institution_id", "publisher_key", "publication_year").agg(
        F.count(F.lit(1)).alias("records"),
        _count_if(st == MATCHED).alias("matched"),
        _count_if(st == NOT_MATCHED).alias("not_matched"),
        _count_if(st == INFERRED).alias("inferred"),
        _count_if(st == UNKNOWN).alias("unknown_ca"),
        F.sum("suspicious").cast("long").alias("suspicious"),
    )


def publisher_ca_records(spark: SparkSession, root: str, publisher: str = DEFAULT_PUBLISHER) -> DataFrame:
    """One publisher's combined records whose corresponding author is the institution's."""
    c = run_reconcile(spark, root).combined
    c = c.filter((F.upper(strip_outer("publisher")) == F.upper(F.lit(publisher))) & is_ca())
    return c.select(
        "institution_id", "database", "export_id", "row_num", "doi", "article_title",
        "publication_year", "open_access", "ca_status", "suspicious",
    )


def open_access_by_ca_status(spark: SparkSession, root: str) -> DataFrame:
    """Combined records by open-access designation (as exported) and corresponding-author status."""
    c = run_reconcile(spark, root).combined
    return c.groupBy("institution_id", "database", "open_access", "ca_status").agg(F.count(F.lit(1)).alias("records"))


def journal_top_k(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Per institution, the ``k`` journals with most combined records.

    Counting first collapses every journal to one row per institution (partial
    aggregation tames the mega-journal); the top-k window then runs on those
    few rows, with a partial limit before its shuffle.
    """
    c = run_reconcile(spark, root).combined.filter(F.col("source_title").isNotNull())
    counts = c.groupBy("institution_id", trimmed_upper("source_title").alias("journal_key")).agg(
        F.count(F.lit(1)).alias("records"), _count_if(is_ca()).alias("ca_records")
    )
    w = Window.partitionBy("institution_id").orderBy(F.col("records").desc(), F.col("journal_key").asc())
    ranked = counts.withColumn("top_rank", F.row_number().over(w).cast("int")).filter(F.col("top_rank") <= k)
    return ranked.select("institution_id", "top_rank", "journal_key", "records", "ca_records")


# ---- overlaps and conflicts ---------------------------------------------------


def source_overlap_by_doi(spark: SparkSession, root: str) -> DataFrame:
    """Distinct DOIs per institution found only in WoS, only in Dimensions, or in both.

    WoS DOIs are those of curated rows; Dimensions DOIs those after the type
    filter and title deduplication, before known DOIs are removed.
    """
    t = Tables(spark, root)
    r = run_reconcile(spark, root, secondary=False)
    a = r.curated.select("institution_id", "doi").where(F.col("doi").isNotNull()).distinct().withColumn("in_a", F.lit(True))
    b = (
        filtered_secondary(staged_secondary(t, distinct=False))
        .select("institution_id", "doi")
        .where(F.col("doi").isNotNull())
        .distinct()
        .withColumn("in_b", F.lit(True))
    )
    both = a.join(b, ["institution_id", "doi"], "full_outer")
    counts = both.groupBy("institution_id").agg(
        _count_if(F.col("in_a") & F.col("in_b").isNull()).alias("wos_only"),
        _count_if(F.col("in_b") & F.col("in_a").isNull()).alias("dim_only"),
        _count_if(F.col("in_a") & F.col("in_b")).alias("in_both"),
    )
    return _per_institution(t, counts, ["wos_only", "dim_only", "in_both"])


def _staged_both(t: Tables) -> DataFrame:
    cols = ["institution_id", "export_id", "row_num", "exported_at", "article_title", "document_type", "doi"]
    w = staged_primary(t).select(*cols).withColumn("database", F.lit(PRIMARY))
    d = staged_secondary(t).select(*cols).withColumn("database", F.lit(SECONDARY))
    return w.unionByName(d)


def doi_title_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """DOIs that carry two or more distinct title keys within one institution's exports."""
    rows = _staged_both(Tables(spark, root)).select(
        "institution_id", "database", F.lower("doi").alias("doi"), title_key("article_title").alias("title_key")
    )
    g = rows.where(F.col("doi").isNotNull()).groupBy("institution_id", "doi").agg(
        F.countDistinct("title_key").alias("title_keys"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("database").cast("int").alias("sources"),
    )
    return g.filter(F.col("title_keys") >= 2).select("institution_id", "doi", "title_keys", "n_rows", "sources")


def shared_papers_across_institutions(spark: SparkSession, root: str) -> DataFrame:
    """DOIs in the combined results of two or more institutions, and which hold the corresponding author.

    Per DOI the sets hold at most one entry per institution, a fixed bound.
    """
    c = run_reconcile(spark, root).combined.select(
        strip_outer("doi").alias("doi"), "institution_id", is_ca().alias("ca")
    ).where(F.col("doi").isNotNull())
    per = c.groupBy("doi", "institution_id").agg(F.max(F.col("ca").cast("int")).alias("ca"))
    g = per.groupBy("doi").agg(
        F.count(F.lit(1)).alias("institutions"),
        F.array_sort(F.collect_list("institution_id")).alias("institution_ids"),
        F.array_sort(F.collect_list(F.when(F.col("ca") == 1, F.col("institution_id")))).alias("ca_holders"),
    )
    return g.filter(F.col("institutions") >= 2).select("doi", "institutions", "institution_ids", "ca_holders")


# ---- losses along the way -----------------------------------------------------


def _is_first(rows: DataFrame, keys: list[str], order: list[str], active: Column) -> DataFrame:
    """Add ``_first``: among ``active`` rows, is this row the first in ``order`` for its ``keys``?

    The winner per key is an aggregate (combined map-side, so a hot title costs
    one row per task) joined back null-safely; no window has to hold a whole
    key group in one task. ``order`` must be unique per row.
    """
    winners = rows.filter(active).groupBy(*keys).agg(F.min(F.struct(*order)).alias("_win"))
    r, w = rows.alias("_r"), winners.alias("_w")
    cond = [F.col(f"_r.{k}").eqNullSafe(F.col(f"_w.{k}")) for k in keys]
    j = r.join(w, cond, "left").select("_r.*", F.col("_w._win").alias("_win"))
    return j.withColumn("_first", F.coalesce(F.struct(*order) == F.col("_win"), F.lit(False))).drop("_win")


def dropped_record_audit(spark: SparkSession, root: str) -> DataFrame:
    """For every staged row of both exports, the step that dropped it, or 'kept'.

    One plan over both sources: the type tests are row expressions, each title
    step keeps the first row per key (an aggregate joined back), and the
    known-DOI test is one left join. Rows marked 'kept' are exactly the
    combined table.
    """
    t = Tables(spark, root)
    rows = _staged_both(t).withColumn("doi", F.lower("doi"))
    rows = rows.withColumn("source_rank", F.when(F.col("database") == PRIMARY, 0).otherwise(1))
    doc = F.col("document_type")
    is_wos = F.col("database") == PRIMARY
    book = is_wos & F.coalesce(doc.isin(PRIMARY_EXCLUDED_TYPES), F.lit(False))
    typed = F.when(is_wos, contains_any(doc, PRIMARY_TYPE_TERMS)).otherwise(contains_any(doc, SECONDARY_TYPE_TERMS))
    rows = rows.withColumn("stage", F.when(book, "book_review").when(~typed, "type"))
    order = ["source_rank", "exported_at", "export_id", "row_num"]
    open_rows = F.col("stage").isNull()

    rows = _is_first(rows, ["institution_id", "database", "article_title"], order, open_rows)
    rows = rows.withColumn("stage", F.when(open_rows & ~F.col("_first"), F.lit("title_duplicate")).otherwise(F.col("stage")))
    known = (
        rows.filter(is_wos & F.col("stage").isNull() & F.col("doi").isNotNull())
        .select("institution_id", "doi")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    rows = rows.drop("_first").join(known, ["institution_id", "doi"], "left")
    rows = rows.withColumn(
        "stage", F.when(open_rows & ~is_wos & F.col("known").isNotNull(), F.lit("known_doi")).otherwise(F.col("stage"))
    )
    rows = rows.withColumn("title_key", title_key("article_title"))
    rows = _is_first(rows, ["institution_id", "title_key"], order, F.col("stage").isNull())
    rows = rows.withColumn(
        "stage",
        F.when(F.col("stage").isNull(), F.when(F.col("_first"), F.lit("kept")).otherwise(F.lit("title_key_duplicate"))).otherwise(
            F.col("stage")
        ),
    )
    return rows.select("institution_id", "database", "export_id", "row_num", "stage")


def early_access_twins(spark: SparkSession, root: str) -> DataFrame:
    """WoS title groups of two or more type-filtered rows, the row kept and whether evidence was lost.

    One aggregate per (institution, title): the kept row is the minimum in
    record order, so no window or join is needed.
    """
    t = Tables(spark, root)
    rows = type_filter_primary(staged_primary(t)).filter(F.col("article_title").isNotNull())
    rows = rows.join(patterns(t.institutions, "email_patterns", "reprint_patterns"), "institution_id", "left")
    rows = rows.withColumn("is_matched", email_evidence() | reprint_evidence())
    order = F.struct("exported_at", "export_id", "row_num")
    g = rows.groupBy("institution_id", "article_title").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("wos_id").alias("wos_ids"),
        F.countDistinct(F.lower("doi")).alias("dois"),
        F.min_by(F.struct("export_id", "row_num", "is_matched"), order).alias("kept"),
        _count_if(F.col("is_matched")).alias("matched_rows"),
    )
    g = g.filter(F.col("n_rows") >= 2)
    return g.select(
        "institution_id",
        "article_title",
        "n_rows",
        "wos_ids",
        "dois",
        F.col("kept.export_id").alias("kept_export_id"),
        F.col("kept.row_num").alias("kept_row_num"),
        (~F.col("kept.is_matched") & (F.col("matched_rows") > 0)).alias("lost_match"),
    )


def reexport_changes(spark: SparkSession, root: str) -> DataFrame:
    """For WoS records exported in two or more files, the columns that differ between first and last export."""
    rows = staged_primary(Tables(spark, root))
    compared = sorted(c for c in PRIMARY_COLUMNS if c != "wos_id")
    order = F.struct("exported_at", "export_id", "row_num")
    values = F.struct(*compared)
    g = rows.groupBy("institution_id", "wos_id").agg(
        F.countDistinct("export_id").alias("exports"),
        F.min_by(values, order).alias("first"),
        F.max_by(values, order).alias("last"),
    )
    g = g.filter(F.col("exports") >= 2)
    changed = F.array(
        *[F.when(~F.col(f"first.{c}").eqNullSafe(F.col(f"last.{c}")), F.lit(c)) for c in compared]
    )
    return g.select("institution_id", "wos_id", "exports", F.filter(changed, lambda x: x.isNotNull()).alias("changed_columns"))


def export_file_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: distinct rows, rows loaded twice, row-number gaps, the 1,000-row cap and the banner.

    Records are first counted per (file, row) and then per file, both with
    partial aggregation, so a file loaded many times costs no more shuffle.
    """
    t = Tables(spark, root)

    def per_file(records: DataFrame, database: str) -> DataFrame:
        per_row = records.groupBy("export_id", "row_num").agg(F.count(F.lit(1)).alias("copies"))
        return per_row.groupBy("export_id").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.col("copies") - 1).alias("loaded_twice"),
            F.max("row_num").alias("max_row_num"),
        ).withColumn("database", F.lit(database))

    stats = per_file(t.wos_records.select("export_id", "row_num"), PRIMARY).unionByName(
        per_file(t.dim_records.select("export_id", "row_num"), SECONDARY)
    )
    files = t.export_files.select("export_id", "database", "banner")
    j = files.join(stats, ["export_id", "database"], "left")
    n = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    return j.select(
        "export_id",
        "database",
        n.alias("n_rows"),
        F.coalesce(F.col("loaded_twice"), F.lit(0)).cast("long").alias("loaded_twice"),
        F.col("max_row_num"),
        F.coalesce(F.col("max_row_num") - n, F.lit(0)).cast("long").alias("gaps"),
        ((F.col("database") == PRIMARY) & (n > WOS_ROW_CAP)).alias("over_cap"),
        F.when(F.col("database") == SECONDARY, F.col("banner").isNotNull())
        .otherwise(F.col("banner").isNull())
        .alias("banner_ok"),
    )


# ---- corresponding-author evidence ----------------------------------------------


def email_domain_profile(spark: SparkSession, root: str) -> DataFrame:
    """Email domains on curated WoS rows and how often each sits on a matched row."""
    c = run_reconcile(spark, root, secondary=False).curated.filter(F.col("email_addresses").isNotNull())
    d = c.select("institution_id", "ca_status", F.explode(email_domains()).alias("domain"))
    return d.groupBy("institution_id", "domain").agg(
        F.count(F.lit(1)).alias("n_rows"), _count_if(F.col("ca_status") == MATCHED).alias("matched_rows")
    )


def missed_subdomain_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Unmatched curated WoS rows with an email domain under an institution email pattern."""
    t = Tables(spark, root)
    c = run_reconcile(spark, root, secondary=False).curated.filter(F.col("ca_status") == NOT_MATCHED)
    c = c.join(patterns(t.institutions, "email_patterns"), "institution_id", "left")
    suffixes = F.transform("email_patterns", lambda p: F.concat(F.lit("."), F.lower(F.regexp_replace(p, "^@", ""))))
    hits = F.filter(email_domains(), lambda d: F.exists(suffixes, lambda s: F.lower(d).endswith(s)))
    c = c.withColumn("hits", hits).filter(F.size("hits") > 0)
    return c.select("institution_id", "export_id", "row_num", "article_title", F.array_min("hits").alias("domain"))


def _evidence(curated: DataFrame, institutions: DataFrame) -> DataFrame:
    df = curated.join(patterns(institutions, "email_patterns", "reprint_patterns"), "institution_id", "left")
    return df.withColumn("via_email", email_evidence()).withColumn("via_reprint", reprint_evidence())


def ca_evidence_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Matched curated WoS rows by the evidence that matched: email only, reprint only, or both."""
    t = Tables(spark, root)
    c = run_reconcile(spark, root, secondary=False).curated.filter(F.col("ca_status") == MATCHED)
    e = _evidence(c, t.institutions)
    counts = e.groupBy("institution_id").agg(
        _count_if(F.col("via_email") & ~F.col("via_reprint")).alias("email_only"),
        _count_if(~F.col("via_email") & F.col("via_reprint")).alias("reprint_only"),
        _count_if(F.col("via_email") & F.col("via_reprint")).alias("both_kinds"),
    )
    return _per_institution(t, counts, ["email_only", "reprint_only", "both_kinds"])


def cross_institution_ca_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every (curated WoS row, listed institution) pair whose evidence patterns the row contains.

    The institutions table is fixed (one row per institution, it does not grow
    with the exports), so it is broadcast and tested against each row with the
    match condition; only matching pairs are emitted, and no shuffle is needed.
    """
    t = Tables(spark, root)
    c = run_reconcile(spark, root, secondary=False).curated.select(
        "export_id", "row_num", F.col("institution_id").alias("exporter_id"), "email_addresses", "reprint_addresses"
    )
    inst = broadcast_if_small(
        t.institutions.select(F.col("institution_id").alias("matched_id"), "email_patterns", "reprint_patterns")
    )
    via_email = contains_any("email_addresses", F.col("email_patterns"))
    via_reprint = contains_any("reprint_addresses", F.col("reprint_patterns"))
    j = c.join(inst, via_email | via_reprint, "inner")
    return j.select(
        "export_id", "row_num", "exporter_id", "matched_id", via_email.alias("via_email"), via_reprint.alias("via_reprint")
    )


def _parsed(addresses: Column) -> Column:
    """Array of (name, location) structs for the pieces that parse."""
    pieces = F.filter(split_pieces(addresses), piece_parses)
    return F.transform(
        pieces,
        lambda p: F.struct(
            F.regexp_extract(p, PIECE_PATTERN, 1).alias("name"), F.regexp_extract(p, PIECE_PATTERN, 2).alias("location")
        ),
    )


def _at_institution(location: Column, patterns_col: Column) -> Column:
    return F.coalesce(F.exists(patterns_col, lambda a: location.contains(a)), F.lit(False))


def named_at_home(combined: DataFrame, institutions: DataFrame) -> DataFrame:
    """Of combined Dimensions rows left unknown, the names in their corresponding-author column and whether one is local."""
    c = combined.filter((F.col("database") == SECONDARY) & (F.col("ca_status") == UNKNOWN) & F.col("reprint_addresses").isNotNull())
    c = c.join(patterns(institutions, "affiliation_patterns"), "institution_id", "left")
    names = F.filter(F.transform(F.split("reprint_addresses", ";", -1), strip_outer), lambda n: n != "")
    c = c.withColumn("names", names).withColumn("parsed", F.when(F.col("addresses").isNotNull(), _parsed(F.col("addresses"))))
    home = F.exists(
        F.coalesce(F.col("parsed"), F.array().cast("array<struct<name:string,location:string>>")),
        lambda p: F.array_contains(F.col("names"), strip_outer(p["name"]))
        & _at_institution(p["location"], F.col("affiliation_patterns")),
    )
    return c.select("institution_id", "export_id", "row_num", F.size("names").cast("int").alias("named"), home.alias("ca_home"))


def dimensions_ca_column_gap(spark: SparkSession, root: str) -> DataFrame:
    """Combined Dimensions rows left unknown whose own corresponding-author column names an author at the institution."""
    return named_at_home(run_reconcile(spark, root).combined, Tables(spark, root).institutions)


def partner_lab_only_authors(spark: SparkSession, root: str) -> DataFrame:
    """Unknown new Dimensions rows whose only non-institution authors name the partner laboratory."""
    t = Tables(spark, root)
    s = run_reconcile(spark, root).new.filter((F.col("ca_status") == UNKNOWN) & F.col("addresses").isNotNull())
    s = s.join(broadcast_if_small(t.institutions.select("institution_id", "affiliation_patterns", "partner_lab")), "institution_id")
    s = s.filter(F.col("partner_lab").isNotNull())
    locs = F.transform(_parsed(F.col("addresses")), lambda p: p["location"])

    def home(loc: Column) -> Column:
        return _at_institution(loc, F.col("affiliation_patterns"))

    def lab(loc: Column) -> Column:
        return loc.contains(F.col("partner_lab"))

    s = s.withColumn("locs", locs)
    ok = F.forall("locs", lambda loc: home(loc) | lab(loc))
    lab_only = F.size(F.filter("locs", lambda loc: lab(loc) & ~home(loc)))
    s = s.filter(ok).withColumn("lab_only", lab_only.cast("int")).filter(F.col("lab_only") > 0)
    return s.select("institution_id", "export_id", "row_num", "lab_only")


# ---- further publishing views -----------------------------------------------------


def ca_share_by_journal(spark: SparkSession, root: str) -> DataFrame:
    """Per institution and journal: combined records, those with the institution's corresponding author, and the share."""
    c = run_reconcile(spark, root).combined.filter(F.col("source_title").isNotNull())
    g = c.groupBy("institution_id", trimmed_upper("source_title").alias("journal_key")).agg(
        F.count(F.lit(1)).alias("records"), _count_if(is_ca()).alias("ca_records")
    )
    return g.withColumn("ca_share", (F.col("ca_records") / F.col("records")).cast("double"))


def year_over_year_output(spark: SparkSession, root: str) -> DataFrame:
    """Per institution and publication year: combined and CA records, with the change from the year before.

    The window runs over the per-year counts (a handful of rows per
    institution), not over records.
    """
    c = run_reconcile(spark, root).combined.filter(F.col("publication_year").isNotNull())
    g = c.groupBy("institution_id", "publication_year").agg(
        F.count(F.lit(1)).alias("records"), _count_if(is_ca()).alias("ca_records")
    )
    w = Window.partitionBy("institution_id").orderBy("publication_year")
    prev_year = F.lag("publication_year").over(w)
    prev = F.when(prev_year == F.col("publication_year") - 1, F.lag("records").over(w))
    return g.select(
        "institution_id",
        "publication_year",
        "records",
        "ca_records",
        prev.alias("prev_records"),
        (F.col("records") - prev).alias("change"),
    )
