"""Record linkage: connected works across both sources, and near-duplicate titles.

Neither job compares all pairs of rows. Works are connected through shared
keys (DOI, WoS id, title key) as connected components of the row-key graph; near-duplicate titles are found by an exact prefix-filtering
similarity join whose candidates share a rare word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubrecon.functions.affiliations import all_affiliated
from pubrecon.functions.evidence import is_corresponding
from pubrecon.functions.text import strip_outer, title_key
from pubrecon.operators.components import connected_components
from pubrecon.operators.conform import tag_source
from pubrecon.operators.union import union_sources
from pubrecon.plans.publications import run_reconcile, stage_once, staged_primary, staged_secondary
from pubrecon.plans.reconcile import patterns, type_filter_primary, type_filter_secondary
from pubrecon.schema import INFERRED, MATCHED, NOT_MATCHED, PRIMARY, SECONDARY, UNKNOWN
from pubrecon.session import work_dir
from pubrecon.sources.tables import Tables

NODE = ["database", "export_id", "row_num"]
# Jaccard threshold as a fraction, kept in integers so the tests are exact.
SIM_NUM, SIM_DEN = 4, 5


def _order(database: Column) -> Column:
    """Record order as one comparable struct: WoS first, then file time, file and row."""
    rank = F.when(database == PRIMARY, F.lit(0)).otherwise(F.lit(1))
    return F.struct(rank.alias("source_rank"), F.col("exported_at"), F.col("export_id"), F.col("row_num"))


def connected_labels(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Minimum label of each node's connected component in a node-key graph.

    ``edges`` holds (institution_id, node, key) and ``nodes`` (institution_id,
    node, label) with ``node`` and ``label`` comparable and unique. Every key
    links its nodes to the smallest of them (a grouped minimum, combined
    map-side), which keeps a key shared by a third of all rows linear.
    """
    keyed = edges.join(nodes, ["institution_id", "node"])
    first = keyed.groupBy("institution_id", "key").agg(F.min("label").alias("first"))
    links = keyed.join(first, ["institution_id", "key"]).select(
        F.struct("institution_id", "label").alias("a"), F.struct("institution_id", F.col("first").alias("label")).alias("b")
    )
    found = connected_components(links).select(F.col("node.*"), F.col("component.label").alias("component"))
    return nodes.join(found, ["institution_id", "label"], "left").select(
        "institution_id", "node", F.coalesce("component", "label").alias("label")
    )


def work_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each type-filtered row with the first row of its cluster of rows describing the same work.

    Rows link when they share a non-null DOI (lower case, outer white space
    removed), WoS id or title key, within one institution; clusters are the
    connected components.
    """
    t = Tables(spark, root)
    cols = ["institution_id", "export_id", "row_num", "exported_at", "article_title", "doi"]
    w = type_filter_primary(staged_primary(t)).select(*cols, "wos_id").withColumn("database", F.lit(PRIMARY))
    d = type_filter_secondary(staged_secondary(t)).select(*cols, F.lit(None).cast("string").alias("wos_id"))
    d = d.withColumn("database", F.lit(SECONDARY))
    rows = w.unionByName(d).withColumn("node", _order(F.col("database")))
    keys = F.filter(
        F.array(
            F.when(F.col("doi").isNotNull(), F.concat(F.lit("d:"), strip_outer(F.lower("doi")))),
            F.when(F.col("wos_id").isNotNull(), F.concat(F.lit("w:"), F.col("wos_id"))),
            F.when(F.col("article_title").isNotNull(), F.concat(F.lit("t:"), title_key("article_title"))),
        ),
        lambda k: k.isNotNull(),
    )
    edges = rows.select("institution_id", "node", F.explode(keys).alias("key"))
    labels = connected_labels(edges, rows.select("institution_id", "node", F.col("node").alias("label")))
    sizes = labels.groupBy("institution_id", "label").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = labels.join(sizes, ["institution_id", "label"])
    rep = F.col("label")
    return out.select(
        "institution_id",
        F.when(F.col("node.source_rank") == 0, F.lit(PRIMARY)).otherwise(F.lit(SECONDARY)).alias("database"),
        F.col("node.export_id").alias("export_id"),
        F.col("node.row_num").alias("row_num"),
        F.when(rep["source_rank"] == 0, F.lit(PRIMARY)).otherwise(F.lit(SECONDARY)).alias("rep_database"),
        rep["export_id"].alias("rep_export_id"),
        rep["row_num"].alias("rep_row_num"),
        "cluster_size",
    )


#: The columns of a merged record, each taken from the first row that has a value.
MERGED = ["article_title", "source_title", "document_type", "publisher", "publication_year", "doi", "open_access", "author_full_names", "reprint_addresses", "email_addresses", "wos_id", "dimensions_url"]


def merge_work_records(spark: SparkSession, root: str) -> DataFrame:
    """One complete record per work: each column's first value in record order over all rows of the work.

    A work keeps the corresponding-author evidence of all its rows, also of those that title deduplication
    would drop. Everything is one aggregate per work, combined before the shuffle, so a work of many
    rows costs a task no more than others.
    """
    t = Tables(spark, root)
    w = type_filter_primary(staged_primary(t)).join(patterns(t.institutions, "email_patterns", "reprint_patterns"), "institution_id", "left")
    d = type_filter_secondary(staged_secondary(t)).join(patterns(t.institutions, "affiliation_patterns"), "institution_id", "left")
    w = tag_source(w.withColumn("matched", is_corresponding()), PRIMARY)
    d = tag_source(d.withColumn("inferred", all_affiliated("addresses", F.col("affiliation_patterns"))), SECONDARY)
    rows = union_sources(w, d).select("institution_id", *NODE, "exported_at", *MERGED, "matched", "inferred").withColumn("doi", F.lower("doi"))
    rows = rows.withColumn("order", _order(F.col("database")))
    works = work_clusters(spark, root).select(*NODE, "rep_database", "rep_export_id", "rep_row_num")
    has_wos = F.bool_or(F.col("database") == PRIMARY)
    status = F.when(F.bool_or("matched"), MATCHED).when(has_wos, NOT_MATCHED).when(F.bool_or("inferred"), INFERRED).otherwise(UNKNOWN)
    return rows.join(works, NODE).groupBy("institution_id", "rep_database", "rep_export_id", "rep_row_num").agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("order"))).alias(c) for c in MERGED],
        status.alias("ca_status"),
        F.count(F.lit(1)).alias("n_rows"),
        (has_wos.cast("int") + F.bool_or(F.col("database") == SECONDARY).cast("int")).alias("sources"),
    )


def title_words(key: Column) -> Column:
    """Distinct words of a title key: split at every character that is not a letter or digit."""
    return F.array_distinct(F.filter(F.split(key, r"[^\p{L}\p{N}]+", -1), lambda w: w != ""))


#: How titles are indexed: pairs whose smaller set has from the first to below the second number of words
#: meet under the third number of words at a time. More words together meet fewer other titles, but very long
#: titles have too many ways to choose them.
TITLE_BANDS = [(1, 2, 1), (2, 3, 2), (3, 5, 3), (5, 20, 5), (20, 40, 3), (40, None, 1)]


def choices(words: Column, k: int) -> Column:
    """Every way to choose ``k`` of ``words`` in their order, each as one string."""

    def choose(start: Column, k: int, chosen: list[Column]) -> Column:
        rest = F.slice(words, start, F.size(words))
        if k == 1:
            return F.transform(rest, lambda w: F.concat_ws(" ", *chosen, w))
        return F.flatten(F.transform(rest, lambda w, i: choose(start + i + 1, k - 1, [*chosen, w])))

    return choose(F.lit(1), k, [])


def title_pair_keys(words: Column, n: Column) -> Column:
    """Index keys of a title, given its distinct words from rare to common: similar titles share at least one.

    Of two sets with a similarity of 0.8 or more, the first ``n - ceil(0.8 n) + k`` words of each hold at
    least ``k`` words of both. So titles meet under ``k`` of these, which few others hold together.
    """
    differ = n - F.floor((n * SIM_NUM + (SIM_DEN - 1)) / SIM_DEN)
    keys = []
    for low, high, k in TITLE_BANDS:
        fits = (n >= low) if high is None else (n >= low) & (n * SIM_NUM < high * SIM_DEN)
        own = choices(F.slice(words, 1, (differ + k).cast("int")), k)
        keys.append(F.when(fits, own).otherwise(F.array().cast("array<string>")))
    return F.concat(*keys)


def word_bits(words: Column) -> Column:
    """A 64-bit number in which every word sets one bit. Two sets differ in at least as many words as their numbers do in bits."""
    bit = lambda w: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(w), F.lit(64)).cast("int"))
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseOR(bit(w)))


def title_pair_candidates(recs: DataFrame) -> DataFrame:
    """Pairs of titles (``institution_id, a_id, b_id``, the first in record order) that share an index key and fit in size.

    Titles that meet but differ in too many words are told apart by their :func:`word_bits` on the spot,
    so that nearly all pairs that leave the join are similar.
    """
    words = recs.select("institution_id", "id", "ord", "n", F.explode("words").alias("word"))
    freq = words.groupBy("institution_id", "word").agg(F.count(F.lit(1)).alias("df"))
    ranked = words.join(freq, ["institution_id", "word"]).groupBy("institution_id", "id", "ord", "n").agg(F.sort_array(F.collect_list(F.struct("df", "word")))["word"].alias("words"))
    ranked = ranked.withColumn("bits", word_bits(F.col("words")))
    keyed = ranked.select("institution_id", "id", "ord", "n", "bits", F.explode(title_pair_keys(F.col("words"), F.col("n"))).alias("key")).withColumn("key", F.xxhash64("key"))
    # a title has many keys, so its table looks small enough to broadcast when its keys are not
    a, b = keyed.alias("a"), keyed.alias("b").hint("merge")
    fit = (F.col("b.n") * SIM_DEN >= F.col("a.n") * SIM_NUM) & (F.col("a.n") * SIM_DEN >= F.col("b.n") * SIM_NUM)
    differ = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits")))
    fit = fit & (differ * (SIM_DEN + SIM_NUM) <= (F.col("a.n") + F.col("b.n")) * (SIM_DEN - SIM_NUM))
    met = a.join(b, (F.col("a.institution_id") == F.col("b.institution_id")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.ord") < F.col("b.ord")) & fit)
    return met.select(F.col("a.institution_id").alias("institution_id"), F.col("a.id").alias("a_id"), F.col("b.id").alias("b_id")).distinct()


def title_sets(combined: DataFrame) -> DataFrame:
    """The distinct title words of combined records, with their number ``n``; titles without a word are left out."""
    return combined.filter(F.col("title_key").isNotNull()).select(
        "institution_id",
        F.struct(F.col("database"), F.col("export_id"), F.col("row_num")).alias("id"),
        _order(F.col("database")).alias("ord"),
        title_words(F.col("title_key")).alias("words"),
    ).withColumn("n", F.size("words")).filter(F.col("n") > 0)


def near_duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of combined records whose title word sets have Jaccard similarity of at least 0.8.

    Candidates share rare words (:func:`title_pair_keys`), and each is verified on its full word sets.
    """
    recs = stage_once(title_sets(run_reconcile(spark, root).combined), work_dir(spark, "title_sets"))
    cand = title_pair_candidates(recs)
    ra = recs.select("institution_id", F.col("id").alias("a_id"), F.col("words").alias("a_words"))
    rb = recs.select("institution_id", F.col("id").alias("b_id"), F.col("words").alias("b_words"))
    pairs = cand.join(ra, ["institution_id", "a_id"]).join(rb, ["institution_id", "b_id"])
    inter = F.size(F.array_intersect("a_words", "b_words"))
    union = F.size(F.array_union("a_words", "b_words"))
    pairs = pairs.withColumn("inter", inter).withColumn("union", union).filter(
        F.col("inter") * SIM_DEN >= F.col("union") * SIM_NUM
    )
    return pairs.select(
        "institution_id",
        F.col("a_id.database").alias("a_database"),
        F.col("a_id.export_id").alias("a_export_id"),
        F.col("a_id.row_num").alias("a_row_num"),
        F.col("b_id.database").alias("b_database"),
        F.col("b_id.export_id").alias("b_export_id"),
        F.col("b_id.row_num").alias("b_row_num"),
        (F.col("inter") / F.col("union")).cast("double").alias("similarity"),
    )
