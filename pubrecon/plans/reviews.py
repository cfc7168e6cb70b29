"""Manual review: sampling the queue, deciding verdicts and merging them into the result.

A verdict names one export row by (database, export_id, row_num). Rows of the
label table that repeat a label_id are copies of one submission. The deciding
verdict of a row is the latest by ``reviewed_at``, then ``submitted_at``, then
``label_id``, whatever order the labels arrived in, so it is an aggregate
(``max_by``) rather than a window and combines before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubrecon.plans.publications import run_reconcile, stage_once
from pubrecon.plans.reconcile import review_queue
from pubrecon.session import work_dir
from pubrecon.sources.changes import update_to
from pubrecon.sources.tables import Tables

ROW_KEY = ["database", "export_id", "row_num"]
SAMPLE_SIZE = 50
SAMPLE_SEED = 17


def distinct_labels(labels: DataFrame) -> DataFrame:
    """One row per label_id (a label submitted twice repeats its whole row)."""
    return labels.dropDuplicates(["label_id"])


def deciding_labels(labels: DataFrame) -> DataFrame:
    """Per labelled row: the deciding label's id, article status and institution, and the label count."""
    d = distinct_labels(labels)
    order = F.struct("reviewed_at", "submitted_at", "label_id")
    g = d.groupBy(*ROW_KEY).agg(
        F.max_by(F.struct("label_id", "is_research_article", "ca_institution_id"), order).alias("win"),
        F.count(F.lit(1)).alias("labels"),
    )
    return g.select(
        *ROW_KEY,
        F.col("win.label_id").alias("label_id"),
        F.col("win.is_research_article").alias("is_research_article"),
        F.col("win.ca_institution_id").alias("ca_institution_id"),
        "labels",
    )


def apply_verdicts(combined: DataFrame, labels: DataFrame) -> DataFrame:
    """Combined rows with the final status after review; labels of other rows are ignored."""
    v = deciding_labels(labels)
    j = combined.join(v, ROW_KEY, "left")
    final = (
        F.when(F.col("label_id").isNull(), F.col("ca_status"))
        .when(F.col("ca_institution_id") == F.col("institution_id"), F.lit("confirmed"))
        .otherwise(F.lit("rejected"))
    )
    return j.select(
        "institution_id",
        *ROW_KEY,
        "ca_status",
        final.alias("final_status"),
        F.col("is_research_article").alias("research_article"),
        F.coalesce(F.col("labels"), F.lit(0)).cast("long").alias("labels"),
    )


def apply_review_verdicts(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The combined table with each row's final corresponding-author and article status after review.

    Kept in the persistent table at ``table`` (a new one under the shared checkpoint folder when not
    given): a run appends the rows whose status has changed, and running it again adds none.
    """
    t = Tables(spark, root)
    rows = stage_once(apply_verdicts(run_reconcile(spark, root).combined, t.review_labels), work_dir(spark, "reviewed"))
    return update_to(table or work_dir(spark, "final_status"), rows, ROW_KEY)


def reviewer_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Rows judged by two or more labels and whether the labels agree."""
    d = distinct_labels(Tables(spark, root).review_labels)
    ca = F.col("ca_institution_id")
    g = d.groupBy(*ROW_KEY).agg(
        F.count(F.lit(1)).alias("labels"),
        F.countDistinct("reviewer").alias("reviewers"),
        (F.min("is_research_article") == F.max("is_research_article")).alias("article_agree"),
        (F.countDistinct(ca) + F.max(ca.isNull().cast("int"))).alias("ca_values"),
    )
    return g.filter(F.col("labels") >= 2).select(
        *ROW_KEY, "labels", "reviewers", "article_agree", (F.col("ca_values") == 1).alias("ca_agree")
    )


def sample_per_group(df: DataFrame, groups: list[str], keys: list[str], k: int, seed: int) -> DataFrame:
    """Exactly min(k, n) rows of each group, a uniform choice that depends only on the seed.

    Each row gets a pseudo-random rank from a 64-bit hash of the seed and its
    key, and the ``k`` lowest ranks per group win. ``row_number() <= k`` is
    planned with a partial per-group limit before the shuffle, so even a group
    holding a third of all rows sends only ``k`` rows per task.
    """
    rank = F.xxhash64(F.lit(seed), *[F.col(c) for c in keys])
    w = Window.partitionBy(*groups).orderBy(rank, *[F.col(c) for c in keys])
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") <= k).drop("_pick")


def review_sample(spark: SparkSession, root: str, k: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """A seeded uniform sample of at most ``k`` review-queue rows per institution and reason."""
    q = review_queue(run_reconcile(spark, root))
    keys = ["institution_id", "database", "export_id", "row_num", "reason"]
    return sample_per_group(q, ["institution_id", "reason"], keys, k, seed)


def phrases(key: Column, longest: int = 3) -> Column:
    """Distinct runs of one to ``longest`` words of a title key; anything but letters and digits parts words."""
    words = F.filter(F.split(key, r"[^\p{L}\p{N}]+", -1), lambda w: w != "")

    def runs(words: Column, n: int) -> Column:
        return F.transform(words, lambda _, i: F.when(i + n <= F.size(words), F.array_join(F.slice(words, i + 1, n), " ")))

    # as the variable of a lambda, the words are split once per title and not for each run
    found = F.transform(F.array(words), lambda w: F.concat(*(runs(w, n) for n in range(1, longest + 1))))
    return F.array_compact(F.array_distinct(F.flatten(found)))


def non_article_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Title phrases of records that reviewers judged not to be articles, with all records that hold them.

    Phrases with a high ``share`` and many records not yet ``flagged`` are candidates for the list of
    suspicious terms. Only phrases of non-articles are counted over all titles.
    """
    combined = run_reconcile(spark, root).combined.select("institution_id", *ROW_KEY, "ca_status", "title_key", "suspicious")
    combined = stage_once(combined, work_dir(spark, "combined"))
    verdicts = apply_verdicts(combined, Tables(spark, root).review_labels).select(*ROW_KEY, "research_article")
    titles = combined.where("title_key is not null").select(*ROW_KEY, "suspicious", "title_key").join(verdicts, ROW_KEY)
    rows = titles.select("suspicious", "research_article", F.explode(phrases(F.col("title_key"))).alias("phrase"))
    found = rows.groupBy("phrase").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("suspicious").alias("flagged"),
        F.count("research_article").alias("judged"),
        F.count_if(~F.col("research_article")).alias("non_articles"),
    )
    return found.where("non_articles > 0").withColumn("share", F.try_divide("non_articles", "judged"))
