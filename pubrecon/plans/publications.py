"""Batch jobs over the export tables under one folder, one per published result.

Each job takes ``(spark, root)``, where ``root`` holds ``wos_records``,
``dim_records``, ``export_files``, ``institutions`` and ``review_labels`` as
Parquet, and returns a lazy DataFrame.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubrecon.functions.affiliations import (
    all_affiliated,
    count_parsed,
    count_pieces,
    location_matches,
    parsed_pieces,
    split_pieces,
)
from pubrecon.functions.evidence import is_corresponding
from pubrecon.functions.text import contains_any, flag_terms, normalize_doi, title_key
from pubrecon.operators.conform import clean_null_tokens, conform_primary, conform_secondary, count_null_tokens, tag_source
from pubrecon.operators.dedup import distinct_rows, keep_first
from pubrecon.operators.filters import exclude_values
from pubrecon.operators.joins import attach, known_keys, may_match, new_records
from pubrecon.operators.union import union_sources
from pubrecon.plans.reconcile import (
    CURATED_COLUMNS,
    RECORD_ORDER,
    SUPPLEMENT_COLUMNS,
    Result,
    ORDER_KEEP,
    combine,
    combined_output,
    curate_primary,
    filtered_secondary,
    patterns,
    reconcile,
    review_queue,
    stage_counts as stage_counts_of,
    summarize,
    supplement_secondary,
    type_filter_primary,
    type_filter_secondary,
)
from pubrecon.schema import (
    COMBINED_COLUMNS,
    INFERRED,
    MATCHED,
    NOT_MATCHED,
    PRIMARY,
    PRIMARY_COLUMNS,
    PRIMARY_EXCLUDED_TYPES,
    SECONDARY,
    SECONDARY_RAW_COLUMNS,
    SUSPICIOUS_TERMS,
)
from pubrecon.sources.ingest import ingest_primary, ingest_secondary, quarantined
from pubrecon.session import work_dir
from pubrecon.sources.changes import matching
from pubrecon.sources.csv import numbered_rows, output_files, read_csv, write_csv
from pubrecon.sources.layout import CA_COLUMN, combined_layout, curated_layout
from pubrecon.sources.incremental import ExportIngest, WosMaster, master_view
from pubrecon.sources.tables import Tables

INGEST_PRIMARY_COLUMNS = ["institution_id", "export_id", "row_num", "file_rank", "exported_at", *PRIMARY_COLUMNS]


def staged_primary(t: Tables, distinct: bool = True) -> DataFrame:
    return ingest_primary(t.wos_records, t.export_files, distinct=distinct)


def staged_secondary(t: Tables, distinct: bool = True) -> DataFrame:
    return ingest_secondary(t.dim_records, t.export_files, distinct=distinct)


def run_reconcile(
    spark: SparkSession,
    root: str,
    primary: bool = True,
    secondary: bool = True,
    **options,
) -> Result:
    """The reconciliation over the tables under ``root``; a source can be left out."""
    t = Tables(spark, root)
    # Rows loaded twice are whole copies; the per-source title step keeps one of them.
    p = staged_primary(t, distinct=False) if primary else None
    s = staged_secondary(t, distinct=False) if secondary else None
    return reconcile(p, s, t.institutions, **options)


# ---- ingest -----------------------------------------------------------------


def write_staged(t: Tables, database: str, out: str) -> DataFrame:
    """Write one source's staged rows and its quarantine under ``out``; returns the staged table read back.

    The quarantine holds the raw rows whose export file is unknown or of the other database.
    """
    staged, records, name = (staged_primary(t), t.wos_records, "wos") if database == PRIMARY else (staged_secondary(t), t.dim_records, "dimensions")
    for prefix, df in (("staged", staged), ("quarantine", quarantined(records, t.export_files, database))):
        df.write.mode("errorifexists").parquet(posixpath.join(out, f"{prefix}_{name}"))
    return t.spark.read.parquet(posixpath.join(out, f"staged_{name}"))


def ingest_wos_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Staged primary rows: distinct file rows, null tokens as NULL, file order attached.

    Written to ``staged_wos`` under ``out`` (a new folder under the shared checkpoint folder when not
    given), beside ``quarantine_wos`` with the raw rows of unknown or wrong files.
    """
    return write_staged(Tables(spark, root), PRIMARY, out or work_dir(spark, "staged"))


def ingest_dimensions_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Staged secondary rows, renamed to the primary vocabulary, null tokens as NULL; written like the primary ones."""
    return write_staged(Tables(spark, root), SECONDARY, out or work_dir(spark, "staged"))


def conform_primary_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw primary rows projected to the key columns and the 17 kept columns."""
    return conform_primary(Tables(spark, root).wos_records)


def conform_secondary_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw secondary rows projected to the 11 kept columns, renamed."""
    return conform_secondary(Tables(spark, root).dim_records)


def tag_source_database(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row of both exports with its constant database name."""
    t = Tables(spark, root)
    w = tag_source(t.wos_records.select("export_id", "row_num"), PRIMARY)
    d = tag_source(t.dim_records.select("export_id", "row_num"), SECONDARY)
    return w.unionByName(d).select("database", "export_id", "row_num")


def _distinct_raw(t: Tables) -> tuple[DataFrame, DataFrame]:
    return distinct_rows(t.wos_records), distinct_rows(t.dim_records)


def clean_null_tokens_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct raw row, the number of text cells that are null tokens."""
    w, d = _distinct_raw(Tables(spark, root))
    wc = [c for c in PRIMARY_COLUMNS if c != "publication_year"]
    dc = [c for c in SECONDARY_RAW_COLUMNS if c != "pub_year"]
    return w.select(F.lit(PRIMARY).alias("database"), "export_id", "row_num", count_null_tokens(w, columns=wc).alias("cells_nulled")).unionByName(
        d.select(F.lit(SECONDARY).alias("database"), "export_id", "row_num", count_null_tokens(d, columns=dc).alias("cells_nulled"))
    )


def _cleaned_raw_pair(t: Tables, column_w: str, column_d: str) -> DataFrame:
    """(database, export_id, row_num, value) over distinct rows of both exports, null tokens cleaned."""
    w, d = _distinct_raw(t)
    w = clean_null_tokens(w.select("export_id", "row_num", F.col(column_w).alias("value")), columns=["value"])
    d = clean_null_tokens(d.select("export_id", "row_num", F.col(column_d).alias("value")), columns=["value"])
    return w.withColumn("database", F.lit(PRIMARY)).unionByName(d.withColumn("database", F.lit(SECONDARY)))


def normalize_doi_job(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased DOI of every distinct row of both exports."""
    df = _cleaned_raw_pair(Tables(spark, root), "doi", "doi")
    return df.select("database", "export_id", "row_num", normalize_doi("value").alias("doi_norm"))


def title_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Cross-source title key of every distinct row of both exports."""
    df = _cleaned_raw_pair(Tables(spark, root), "article_title", "title")
    return df.select("database", "export_id", "row_num", title_key("value").alias("title_key"))


def flag_suspicious_titles(spark: SparkSession, root: str, ignore_case: bool = False) -> DataFrame:
    """The non-article flag of every row's title key (rows are flagged, never removed)."""
    df = title_key_job(spark, root)
    return df.select("database", "export_id", "row_num", flag_terms("title_key", SUSPICIOUS_TERMS, ignore_case).alias("suspicious"))


def flag_suspicious_ignore_case(spark: SparkSession, root: str) -> DataFrame:
    """The non-article flag with terms compared ignoring case."""
    return flag_suspicious_titles(spark, root, ignore_case=True)


# ---- filters and flags ------------------------------------------------------


def exclude_book_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Staged primary rows except exact 'Book Review'."""
    df = exclude_values(staged_primary(Tables(spark, root)), "document_type", PRIMARY_EXCLUDED_TYPES)
    return df.select("export_id", "row_num", "document_type")


def keep_primary_types(spark: SparkSession, root: str) -> DataFrame:
    """Staged primary rows typed as an article or a review (exact 'Book Review' excluded)."""
    return type_filter_primary(staged_primary(Tables(spark, root))).select("export_id", "row_num", "document_type")


def keep_secondary_types(spark: SparkSession, root: str) -> DataFrame:
    """Staged secondary rows whose publication type contains 'article'."""
    return type_filter_secondary(staged_secondary(Tables(spark, root))).select("export_id", "row_num", "document_type")


def flag_corresponding_author(spark: SparkSession, root: str) -> DataFrame:
    """Per staged primary row: does its email or reprint address name the exporting institution?"""
    t = Tables(spark, root)
    df = staged_primary(t).join(patterns(t.institutions, "email_patterns", "reprint_patterns"), "institution_id", "left")
    return df.select("institution_id", "export_id", "row_num", is_corresponding().alias("is_matched"))


def contains_any_terms(spark: SparkSession, root: str) -> DataFrame:
    """Per staged primary row: does the email cell contain any of the institution's email patterns?"""
    t = Tables(spark, root)
    df = staged_primary(t).join(patterns(t.institutions, "email_patterns"), "institution_id", "left")
    return df.select("export_id", "row_num", contains_any("email_addresses", F.col("email_patterns")).alias("hit"))


# ---- per-source stages ------------------------------------------------------


def curated_rows(spark: SparkSession, root: str) -> DataFrame:
    """Curated primary rows per institution with ca_status matched / not_matched."""
    return run_reconcile(spark, root, secondary=False).curated.select(*CURATED_COLUMNS)


def stage_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as Parquet to the new folder ``path`` and read back, so that several outputs share one computation."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def curate_wos_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The curated primary rows, also written as one CSV output per status, in record order.

    The outputs are folders named for the status under ``out`` (a new folder
    under the shared checkpoint folder when not given).
    """
    out = out or work_dir(spark, "curated")
    curated = stage_once(run_reconcile(spark, root, secondary=False).curated, posixpath.join(out, "_curated"))
    for status in (MATCHED, NOT_MATCHED):
        rows = curated.filter(F.col("ca_status") == status).sort(*RECORD_ORDER)
        write_csv(rows.select(*CURATED_COLUMNS), posixpath.join(out, status), ordered=True)
    return curated.select(*CURATED_COLUMNS)


def split_matched_unmatched(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each curated primary row once, on the side given by its ca_status; writes both sides under ``out``."""
    return curate_wos_records(spark, root, out).select(
        "institution_id", "export_id", "row_num", F.col("ca_status").alias("side")
    )


def known_wos_dois(spark: SparkSession, root: str) -> DataFrame:
    """Non-null DOIs of the curated primary rows, one per row (repeats kept)."""
    return run_reconcile(spark, root, secondary=False).known_dois.select("institution_id", "doi", "export_id", "row_num")


def new_dimensions_records(spark: SparkSession, root: str) -> DataFrame:
    """Filtered, title-deduplicated secondary rows whose DOI the curated primary rows lack."""
    t = Tables(spark, root)
    curated = run_reconcile(spark, root, secondary=False).curated
    df = filtered_secondary(staged_secondary(t, distinct=False))
    return new_records(df, known_keys(curated, "doi"), "doi").select("institution_id", "export_id", "row_num", "doi")


def supplement_dimensions_records(spark: SparkSession, root: str) -> DataFrame:
    """New secondary rows with ca_status inferred / unknown."""
    return run_reconcile(spark, root).new.select(*SUPPLEMENT_COLUMNS)


def mark_inferred_corresponding(spark: SparkSession, root: str) -> DataFrame:
    """ca_status of each new secondary row."""
    return run_reconcile(spark, root).new.select("institution_id", "export_id", "row_num", "ca_status")


def union_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """All curated primary rows and all new secondary rows, stacked by name."""
    cols = [c for c in COMBINED_COLUMNS if c not in ("title_key", "suspicious")]
    return run_reconcile(spark, root).union.select(*cols)


# ---- dedup variants ---------------------------------------------------------


def _dedup_per_source(spark: SparkSession, root: str, null_keys: str) -> DataFrame:
    t = Tables(spark, root)
    cols = ["institution_id", "database", "export_id", "row_num", "article_title"]
    w = type_filter_primary(staged_primary(t, distinct=False)).withColumn("database", F.lit(PRIMARY))
    d = type_filter_secondary(staged_secondary(t, distinct=False)).withColumn("database", F.lit(SECONDARY))
    both = w.select(*cols, "exported_at").unionByName(d.select(*cols, "exported_at"))
    kept = keep_first(both, ["institution_id", "database", "article_title"], ["exported_at", "export_id", "row_num"], null_keys=null_keys)
    return kept.select(*cols)


def dedup_title_per_source(spark: SparkSession, root: str) -> DataFrame:
    """First type-filtered row per (institution, source, exact title); NULL titles are one group."""
    return _dedup_per_source(spark, root, "collapse")


def dedup_title_keep_nulls(spark: SparkSession, root: str) -> DataFrame:
    """As the per-source title deduplication, but every NULL-title row is kept."""
    return _dedup_per_source(spark, root, "keep")


def dedup_title_key_across(spark: SparkSession, root: str) -> DataFrame:
    """First row per (institution, title key) across both sources, primary first."""
    return run_reconcile(spark, root).combined.select("institution_id", "database", "export_id", "row_num", "title_key")


# ---- author affiliations ----------------------------------------------------


def _secondary_with_patterns(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return staged_secondary(t).join(patterns(t.institutions, "affiliation_patterns"), "institution_id", "left")


def all_authors_affiliated(spark: SparkSession, root: str) -> DataFrame:
    """Per staged secondary row: does every parsed author location match the institution?"""
    df = _secondary_with_patterns(spark, root)
    return df.select(
        "institution_id",
        "export_id",
        "row_num",
        all_affiliated("addresses", F.col("affiliation_patterns")).alias("verdict"),
        count_pieces("addresses").alias("pieces"),
        count_parsed("addresses").alias("parsed"),
    )


def all_authors_affiliated_strict(spark: SparkSession, root: str) -> DataFrame:
    """The author-location verdict where every piece must parse."""
    df = _secondary_with_patterns(spark, root)
    return df.select(
        "institution_id", "export_id", "row_num",
        all_affiliated("addresses", F.col("affiliation_patterns"), require_parsed=True).alias("verdict"),
    )


def _distinct_affiliations(spark: SparkSession, root: str) -> DataFrame:
    d = distinct_rows(Tables(spark, root).dim_records.select("export_id", "row_num", "authors_affiliations"))
    return clean_null_tokens(d, columns=["authors_affiliations"]).where(F.col("authors_affiliations").isNotNull())


def split_affiliations(spark: SparkSession, root: str) -> DataFrame:
    """Author pieces of every non-null affiliation string."""
    return _distinct_affiliations(spark, root).select("export_id", "row_num", split_pieces("authors_affiliations").alias("pieces"))


def explode_author_affiliations(spark: SparkSession, root: str) -> DataFrame:
    """One row per (record, piece position)."""
    df = _distinct_affiliations(spark, root)
    return df.select("export_id", "row_num", F.posexplode(split_pieces("authors_affiliations")).alias("pos", "piece"))


def parse_author_affiliations(spark: SparkSession, root: str) -> DataFrame:
    """Name and location of every author piece (both NULL where the piece does not parse)."""
    df = _distinct_affiliations(spark, root)
    p = df.select("export_id", "row_num", F.explode(parsed_pieces("authors_affiliations")).alias("p"))
    return p.select("export_id", "row_num", F.col("p.pos").cast("int").alias("pos"), "p.name", "p.location")


def location_matches_job(spark: SparkSession, root: str) -> DataFrame:
    """Per parsed piece: does its location match one of the institution's affiliation patterns?"""
    df = _secondary_with_patterns(spark, root).where(F.col("addresses").isNotNull())
    p = df.select("export_id", "row_num", "affiliation_patterns", F.explode(parsed_pieces("addresses")).alias("p"))
    return p.select(
        "export_id", "row_num", F.col("p.pos").cast("int").alias("pos"),
        location_matches(F.col("p.location"), F.col("affiliation_patterns")).alias("matches"),
    )


def attach_author_verdict(spark: SparkSession, root: str) -> DataFrame:
    """The verdict computed on exploded author rows and joined back to each record, one to one.

    Explodes to (record, position) rows, aggregates per record and left-joins
    the verdict back; the pipeline itself uses the equal array form, which needs
    no shuffle.
    """
    df = _secondary_with_patterns(spark, root)
    keys = ["export_id", "row_num"]
    rows = df.where(F.col("addresses").isNotNull()).select(
        *keys, "affiliation_patterns", F.explode(parsed_pieces("addresses")).alias("p")
    )
    ok = F.coalesce(F.exists("affiliation_patterns", lambda a: F.col("p.location").contains(a)), F.col("p.location").isNull())
    verdicts = rows.groupBy(*keys).agg(F.bool_and(ok).alias("verdict"))
    return attach(df.select("institution_id", *keys), verdicts, keys).select("institution_id", *keys, "verdict")


# ---- combined result and reports ---------------------------------------------


def combined_rows(spark: SparkSession, root: str) -> DataFrame:
    """The combined table: one row per institution and cleaned title, primary preferred, flagged."""
    return combined_output(run_reconcile(spark, root).combined)


def reconcile_publications(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The combined table, also written as CSV with a UTF-8 byte-order mark, in record order.

    The CSV output is the folder ``combined`` under ``out`` (a new folder under the shared checkpoint
    folder when not given).
    """
    out = out or work_dir(spark, "combined")
    combined = stage_once(run_reconcile(spark, root).combined, posixpath.join(out, "_combined"))
    write_csv(combined_output(combined.sort(*RECORD_ORDER)), posixpath.join(out, "combined"), bom=True, ordered=True)
    return combined_output(combined)


def optional_source_reconcile(spark: SparkSession, root: str, primary: bool = True, secondary: bool = True) -> DataFrame:
    """The combined table with either source (or both) left out."""
    return combined_output(run_reconcile(spark, root, primary=primary, secondary=secondary).combined)


def reconcile_without_secondary(spark: SparkSession, root: str) -> DataFrame:
    return optional_source_reconcile(spark, root, secondary=False)


def reconcile_without_primary(spark: SparkSession, root: str) -> DataFrame:
    return optional_source_reconcile(spark, root, primary=False)


def reconcile_without_sources(spark: SparkSession, root: str) -> DataFrame:
    return optional_source_reconcile(spark, root, primary=False, secondary=False)


def select_inferred_records(spark: SparkSession, root: str) -> DataFrame:
    """Combined secondary rows whose corresponding author was inferred."""
    c = run_reconcile(spark, root).combined
    c = c.filter((F.col("database") == SECONDARY) & (F.col("ca_status") == INFERRED))
    return c.select("institution_id", "export_id", "row_num", "article_title", "doi")


def reconcile_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row of stage counts per institution."""
    return summarize(run_reconcile(spark, root), Tables(spark, root).institutions)


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows at each stage per institution, long form."""
    return stage_counts_of(reconcile_summary(spark, root))


def count_suspicious(spark: SparkSession, root: str) -> DataFrame:
    """Combined rows flagged as likely non-articles, per institution."""
    return reconcile_summary(spark, root).select("institution_id", "suspicious")


def count_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Combined Dimensions rows with an inferred institutional corresponding author, per institution."""
    return reconcile_summary(spark, root).select("institution_id", "inferred")


def count_unresolved(spark: SparkSession, root: str) -> DataFrame:
    """Combined rows whose corresponding author is still unknown, per institution (0 when none)."""
    return reconcile_summary(spark, root).select("institution_id", "unresolved")


def manual_review_queue(spark: SparkSession, root: str) -> DataFrame:
    """Rows to check by hand, with their reasons."""
    return review_queue(run_reconcile(spark, root))


# ---- incremental ingest and the WoS master table -------------------------------


def upsert_wos_reexports(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The WoS master table keyed by (institution, WoS id), the latest export of each record winning.

    Merges the staged rows into the persistent table under ``store`` (a new
    folder under the shared checkpoint folder when not given) and returns it.
    """
    store = store or work_dir(spark, "wos_master")
    master = WosMaster(spark, store)
    return master_view(master.merge(staged_primary(Tables(spark, root))))


def resume_export_ingest(spark: SparkSession, root: str, store: str | None = None, max_batches: int | None = None) -> DataFrame:
    """Stage all export files restartably under ``store`` and return the per-file ledger."""
    t = Tables(spark, root)
    store = store or work_dir(spark, "export_ingest")
    return ExportIngest(spark, store).run(t.wos_records, t.dim_records, t.export_files, max_batches=max_batches)


# ---- CSV outputs ----------------------------------------------------------------


def write_curated_csv(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the matched and not_matched curated rows as two CSV outputs and read them back.

    The curated rows are staged once as Parquet under ``out`` so both outputs
    come from one computation.
    """
    schema = curate_wos_records(spark, root, out).schema
    matched, not_matched = (read_csv(spark, posixpath.join(out, status), schema, ordered=True) for status in (MATCHED, NOT_MATCHED))
    return matched.unionByName(not_matched)


def write_csv_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Curated rows written as one CSV per status, then read back with the same schema."""
    return write_curated_csv(spark, root, out or work_dir(spark, "curated_csv"))


def write_combined_csv(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the combined table as CSV starting with a UTF-8 byte-order mark; list the files written."""
    combined = stage_once(run_reconcile(spark, root).combined, work_dir(spark, "combined"))
    write_csv(combined_output(combined.sort(*RECORD_ORDER)), out, bom=True, ordered=True)
    return output_files(spark, out)


def write_csv_bom(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The combined table as CSV with a byte-order mark; one row per written file."""
    return write_combined_csv(spark, root, out or work_dir(spark, "combined_csv"))


def stage_exports(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the staged tables of both exports and their quarantines under ``out``; returns the row count of each."""
    t = Tables(spark, root)
    for database in (PRIMARY, SECONDARY):
        write_staged(t, database, out)
    names = ["staged_wos", "staged_dimensions", "quarantine_wos", "quarantine_dimensions"]
    counts = [spark.read.parquet(posixpath.join(out, name)).select(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows")) for name in names]
    return union_sources(*counts)


def result_tables(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Curated primary rows, new secondary rows and the combined table, each computed once and staged under ``out``.

    Each step reads the tables staged before it. All keep the columns of the record order.
    """
    t = Tables(spark, root)
    curated = stage_once(curate_primary(staged_primary(t, distinct=False), t.institutions), posixpath.join(out, "curated"))
    new = stage_once(supplement_secondary(staged_secondary(t, distinct=False), curated, t.institutions), posixpath.join(out, "new"))
    both = union_sources(tag_source(curated, PRIMARY), tag_source(new, SECONDARY))
    return curated, new, combine_staged(both, posixpath.join(out, "later_titles"))


def combine_staged(union: DataFrame, path: str) -> DataFrame:
    """The rows of :func:`combine`, for a ``union`` of staged tables with one row per source and exact title.

    Which rows come later than another of their title key is found from narrow columns and staged at ``path``.
    They are few, so that the other rows, with all their columns, stay where they are.
    """
    row = ["institution_id", "source_rank", "article_title"]
    keyed = union.withColumn("title_key", title_key("article_title"))
    order = Window.partitionBy("institution_id", "title_key").orderBy(*[F.col(c).asc_nulls_last() for c in ORDER_KEEP])
    later = keyed.select(*RECORD_ORDER, "article_title", "title_key").withColumn("place", F.row_number().over(order))
    later = stage_once(later.where("place > 1").select(*row), path)
    keyed = may_match(keyed, later, row, "in_doubt")
    kept = keyed.where("not in_doubt").unionByName(matching(keyed.where("in_doubt"), later, row, "left_anti")).drop("in_doubt")
    return kept.withColumn("suspicious", flag_terms("title_key", SUSPICIOUS_TERMS))


def publish_result_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the four result files as CSV in record order; returns what they hold, numbered by line.

    ``matched`` and ``not_matched`` hold the curated WoS rows by status, ``new`` the new Dimensions records,
    ``combined`` the combined table after a byte-order mark: folders under ``out`` (a new folder under the
    shared checkpoint folder when not given). ``line`` counts an output's data rows over all its files.
    """
    out = out or work_dir(spark, "result_files")
    curated, new, combined = result_tables(spark, root, posixpath.join(out, "_staged"))
    outputs = {
        "matched": (curated.filter(F.col("ca_status") == MATCHED), CURATED_COLUMNS, PRIMARY),
        "not_matched": (curated.filter(F.col("ca_status") == NOT_MATCHED), CURATED_COLUMNS, PRIMARY),
        "new": (new, SUPPLEMENT_COLUMNS, SECONDARY),
        "combined": (combined, COMBINED_COLUMNS, None),
    }
    written = []
    for name, (df, columns, database) in outputs.items():
        path = posixpath.join(out, name)
        write_csv(df.sort(*RECORD_ORDER).select(*columns), path, bom=name == "combined", ordered=True)
        read = [c for c in ("institution_id", "database", "export_id", "row_num", "article_title", "doi", "ca_status") if c in columns]
        lines = numbered_rows(spark, path, df.select(*columns).schema, read, posixpath.join(out, "_staged", f"{name}_lines"))
        written.append((tag_source(lines, database) if database else lines).withColumn("output", F.lit(name)))
    return union_sources(*written).select("output", "line", "institution_id", "database", "export_id", "row_num", "article_title", "doi", "ca_status")


def write_published_files(spark: SparkSession, root: str, out: str, ca_column: str = CA_COLUMN) -> DataFrame:
    """Write the four published files in the spreadsheet layout and record order under ``out``; list the files.

    ``matched`` and ``unmatched`` hold the curated WoS rows by status, ``new`` the new Dimensions records;
    ``combined`` holds the combined table and starts with a UTF-8 byte-order mark.
    """
    curated, new, combined = result_tables(spark, root, posixpath.join(out, "_staged"))
    new = union_sources(tag_source(new, SECONDARY), spark.createDataFrame([], combined.schema)).withColumns({"title_key": title_key("article_title"), "suspicious": flag_terms("title_key", SUSPICIOUS_TERMS)})
    outputs = {
        "matched": (curated.filter(F.col("ca_status") == MATCHED), curated_layout),
        "unmatched": (curated.filter(F.col("ca_status") == NOT_MATCHED), curated_layout),
        "new": (new, combined_layout),
        "combined": (combined, combined_layout),
    }
    listed = []
    for name, (df, layout) in outputs.items():
        path = posixpath.join(out, name)
        write_csv(layout(df.sort(*RECORD_ORDER), ca_column), path, bom=name == "combined", ordered=True)
        listed.append(output_files(spark, path))
    return union_sources(*listed)
