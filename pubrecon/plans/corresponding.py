"""Help with corresponding authors that the reconciliation leaves open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubrecon.functions.affiliations import parsed_pieces
from pubrecon.functions.evidence import corresponding_names, is_corresponding, name_key
from pubrecon.functions.text import doi_key, strip_outer
from pubrecon.plans.publications import run_reconcile, stage_once, staged_primary, staged_secondary
from pubrecon.plans.reconcile import ORDER_KEEP, filtered_secondary, infer_corresponding, patterns
from pubrecon.plans.reports import named_at_home
from pubrecon.plans.reviews import apply_verdicts
from pubrecon.schema import INFERRED, MATCHED, NOT_MATCHED, PRIMARY, SECONDARY, UNKNOWN
from pubrecon.session import work_dir
from pubrecon.sources.tables import Tables


def unknown_ca_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Local authors of each Dimensions record without a known corresponding author, with their record in WoS.

    ``ca_papers`` is the number of the institution's WoS papers whose reprint address names a corresponding
    author there with the same family name and initial.
    """
    t = Tables(spark, root)
    combined = run_reconcile(spark, root).combined.join(patterns(t.institutions, "reprint_patterns", "affiliation_patterns"), "institution_id")
    known = combined.where((F.col("database") == PRIMARY) & (F.col("ca_status") == MATCHED))
    keys = F.array_distinct(F.transform(corresponding_names(F.col("reprint_addresses"), F.col("reprint_patterns")), name_key))
    papers = known.select("institution_id", F.explode(keys).alias("key")).where("key is not null").groupBy("institution_id", "key").agg(F.count(F.lit(1)).alias("ca_papers"))
    open_records = combined.where((F.col("database") == SECONDARY) & (F.col("ca_status") == UNKNOWN))
    local = F.filter(parsed_pieces("addresses"), lambda p: F.exists("affiliation_patterns", lambda a: p["location"].contains(a)))
    authors = open_records.select("institution_id", "export_id", "row_num", F.explode(local).alias("p"))
    authors = authors.select("institution_id", "export_id", "row_num", F.col("p.pos").cast("int").alias("pos"), strip_outer("p.name").alias("author"), name_key(F.col("p.name")).alias("key"))
    return authors.join(papers, ["institution_id", "key"], "left").select("institution_id", "export_id", "row_num", "pos", "author", F.coalesce("ca_papers", F.lit(0)).cast("long").alias("ca_papers"))


def match_paid(paid: DataFrame, combined: DataFrame) -> DataFrame:
    """Find a publisher's list of paid articles in the combined table; a payment names the corresponding author's institution.

    ``paid`` has ``paid_id``, ``institution_id`` and ``doi`` (titles in such lists are too messy to decide a
    match). One row per paid row, with the first record of that institution and DOI. ``outcome`` is
    ``no_doi``, ``missing`` (not in the table), ``known`` (the status was known before) or ``settled``.
    """
    records = combined.withColumn("doi_key", doi_key("doi")).where("doi_key is not null")
    found = F.struct("database", "export_id", "row_num", "ca_status")
    first = records.groupBy("institution_id", "doi_key").agg(F.min_by(found, F.struct(*ORDER_KEEP)).alias("record"))
    rows = paid.select("paid_id", "institution_id", doi_key("doi").alias("doi_key")).join(first, ["institution_id", "doi_key"], "left")
    outcome = (
        F.when(F.col("doi_key").isNull(), "no_doi").when(F.col("record").isNull(), "missing").when(F.col("record.ca_status").isin(MATCHED, INFERRED), "known").otherwise("settled")
    )
    return rows.select("paid_id", "institution_id", "doi_key", "record.*", outcome.alias("outcome"))


def final_corresponding_authors(spark: SparkSession, root: str) -> DataFrame:
    """Every combined record with the best evidence for or against a local corresponding author.

    ``basis`` names the first that applies: a ``review`` verdict, the reconciliation's own ``rule``, any
    ``wos`` row of the same DOI (also of other institutions and types, which curation dropped), or a local
    author ``named`` in the record's corresponding-author column. With ``none``, ``is_home`` is NULL and
    the record needs a manual lookup.
    """
    t = Tables(spark, root)
    combined = stage_once(run_reconcile(spark, root).combined, work_dir(spark, "combined"))
    key = ["database", "export_id", "row_num"]
    reviewed = apply_verdicts(combined, t.review_labels).select(*key, "final_status")

    evidence = staged_primary(t, distinct=False).select(doi_key("doi").alias("doi_key"), "email_addresses", "reprint_addresses")
    evidence = evidence.where("doi_key is not null and (email_addresses is not null or reprint_addresses is not null)")
    unknown = combined.where(F.col("ca_status") == UNKNOWN).select("institution_id", *key, doi_key("doi").alias("doi_key"))
    unknown = unknown.join(patterns(t.institutions, "email_patterns", "reprint_patterns"), "institution_id", "left")
    in_wos = unknown.join(evidence, "doi_key").groupBy(*key).agg(F.bool_or(is_corresponding()).alias("wos_home"))
    named = named_at_home(combined, t.institutions).where("ca_home").select(F.lit(SECONDARY).alias("database"), "export_id", "row_num", "ca_home")

    rows = combined.join(reviewed, key).join(in_wos, key, "left").join(named, key, "left")
    steps = [
        ("review", F.col("final_status").isin("confirmed", "rejected"), F.col("final_status") == "confirmed"),
        ("rule", F.col("ca_status") != UNKNOWN, F.col("ca_status") != NOT_MATCHED),
        ("wos", F.col("wos_home").isNotNull(), F.col("wos_home")),
        ("named", F.col("ca_home").isNotNull(), F.col("ca_home")),
    ]
    found = F.coalesce(*[F.when(applies, F.struct(home.alias("is_home"), F.lit(basis).alias("basis"))) for basis, applies, home in steps])
    return rows.select("institution_id", *key, "doi", "article_title", "ca_status", found["is_home"].alias("is_home"), F.coalesce(found["basis"], F.lit("none")).alias("basis"))


def backtest_inferred_authors(spark: SparkSession, root: str) -> DataFrame:
    """How well "all authors are local" predicts a local corresponding author, per institution.

    The rule is applied to Dimensions articles that WoS also holds, where WoS names the author.
    """
    t = Tables(spark, root)
    curated = run_reconcile(spark, root, secondary=False).curated
    wos = curated.where("doi is not null").groupBy("institution_id", "doi").agg(F.bool_or(F.col("ca_status") == MATCHED).alias("wos_home"))
    rows = infer_corresponding(filtered_secondary(staged_secondary(t, distinct=False)), t.institutions).withColumn("rule_home", F.col("ca_status") == INFERRED)
    counts = rows.join(wos, ["institution_id", "doi"]).groupBy("institution_id").agg(
        F.count(F.lit(1)).alias("compared"), F.count_if("rule_home").alias("rule_home"), F.count_if("wos_home").alias("wos_home"), F.count_if(F.col("rule_home") & F.col("wos_home")).alias("both_home")
    )
    every = t.institutions.select("institution_id").join(counts, "institution_id", "left").fillna(0)
    shares = {"right_share": "rule_home", "found_share": "wos_home"}
    return every.withColumns({name: F.col("both_home") / F.nullif(F.col(of), F.lit(0)) for name, of in shares.items()})
