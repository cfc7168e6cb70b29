"""Learned scores that go beyond the fixed rules: article status and institutional corresponding author.

Both are Spark ML pipelines (feature extraction, distributed logistic
regression) trained and applied on the executors; no record passes through
the Spark driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubrecon.functions.affiliations import PIECE_PATTERN, piece_parses, split_pieces
from pubrecon.functions.text import flag_terms
from pubrecon.plans.publications import run_reconcile, staged_secondary
from pubrecon.plans.reconcile import filtered_secondary, patterns
from pubrecon.plans.reviews import ROW_KEY, deciding_labels
from pubrecon.schema import SECONDARY, SUSPICIOUS_TERMS, UNKNOWN
from pubrecon.sources.tables import Tables

HASH_FEATURES = 1 << 14
REG_PARAM = 0.02


WORD = r"[\p{L}\p{N}]+"
GAP = r"[^\p{L}\p{N}]+"


def with_doc_text(df: DataFrame) -> DataFrame:
    """One text per record: the whole title, its opening words once more, type, journal, source and the rule flags.

    Notices such as corrections, covers and replies mostly announce themselves in
    the first words of the title, so these count as features of their own.
    """
    key = F.coalesce(F.col("title_key"), F.lit(""))
    first = F.regexp_extract(key, rf"^{GAP[:-1]}*({WORD})", 1)
    opening = F.regexp_replace(F.regexp_extract(key, rf"^{GAP[:-1]}*({WORD}{GAP}{WORD})", 1), GAP, "_")
    doc_type = F.regexp_replace(F.lower(F.coalesce(F.col("document_type"), F.lit("none"))), "[^a-z]+", "_")
    return df.withColumn(
        "doc_text",
        F.concat_ws(
            " ",
            F.concat(F.lit("first_"), first),
            F.concat(F.lit("open_"), opening),
            F.concat(F.lit("type_"), doc_type),
            F.concat(F.lit("db_"), F.col("database")),
            F.concat(F.lit("sus_"), F.col("suspicious").cast("string")),
            F.concat(F.lit("susi_"), flag_terms(key, SUSPICIOUS_TERMS, ignore_case=True).cast("string")),
            F.concat(F.lit("journal_"), F.regexp_replace(F.lower(F.coalesce(F.col("source_title"), F.lit("none"))), GAP, "_")),
            key,
        ),
    )


def _text_features(out: str = "features") -> list:
    """Words and word pairs of the record text, hashed into one sparse vector."""
    return [
        RegexTokenizer(inputCol="doc_text", outputCol="words", pattern=r"[^\p{L}\p{N}_]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="tf_words", numFeatures=HASH_FEATURES),
        HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=HASH_FEATURES),
        VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol=out),
    ]


def labelled_combined(spark: SparkSession, root: str) -> DataFrame:
    """Combined rows with their deciding review label (NULL where none)."""
    t = Tables(spark, root)
    comb = run_reconcile(spark, root).combined
    return comb.join(deciding_labels(t.review_labels).select(*ROW_KEY, "label_id", "is_research_article"), ROW_KEY, "left")


def non_article_scores(rows: DataFrame, train: Column) -> DataFrame:
    """Fit on the labelled rows where ``train`` holds; add ``p_article`` to every row."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=REG_PARAM, elasticNetParam=0.0, maxIter=100, standardization=False)
    pipe = Pipeline(stages=[*_text_features(), lr])
    rows = with_doc_text(rows)
    fit_rows = rows.filter(train & F.col("is_research_article").isNotNull()).withColumn(
        "label", F.col("is_research_article").cast("double")
    )
    model = pipe.fit(fit_rows)
    scored = model.transform(rows)
    return scored.withColumn("p_article", vector_to_array("probability")[1].cast("double"))


def non_article_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each combined record is a research article, learned from review verdicts.

    Trained on rows whose deciding label has an even id; rows with odd ids stay
    held out for evaluation.
    """
    rows = labelled_combined(spark, root)
    scored = non_article_scores(rows, F.col("label_id") % 2 == 0)
    return scored.select("institution_id", *ROW_KEY, "p_article")


# ---- institutional corresponding author for Dimensions rows ------------------------

AUTHOR_FEATURES = ["n_pieces", "n_parsed", "home_share", "first_home", "last_home", "lab_share", "any_home", "unparsed_share"]


def _author_features(df: DataFrame) -> DataFrame:
    """Numeric features of a row's author affiliations against its institution's patterns."""
    pieces = F.coalesce(split_pieces("addresses"), F.array().cast("array<string>"))
    parsed = F.transform(F.filter(pieces, piece_parses), lambda p: F.regexp_extract(p, PIECE_PATTERN, 2))

    def home(loc: Column) -> Column:
        return F.coalesce(F.exists("affiliation_patterns", lambda a: loc.contains(a)), F.lit(False))

    def lab(loc: Column) -> Column:
        return F.coalesce(loc.contains(F.col("partner_lab")), F.lit(False))

    n = F.size("locs").cast("double")
    safe = F.greatest(n, F.lit(1.0))
    return (
        df.withColumn("locs", parsed)
        .withColumn("n_pieces", F.size(pieces).cast("double"))
        .withColumn("n_parsed", n)
        .withColumn("home_share", F.size(F.filter("locs", home)).cast("double") / safe)
        .withColumn("lab_share", F.size(F.filter("locs", lab)).cast("double") / safe)
        .withColumn("first_home", F.when(n > 0, home(F.element_at("locs", 1)).cast("double")).otherwise(0.0))
        .withColumn("last_home", F.when(n > 0, home(F.element_at("locs", -1)).cast("double")).otherwise(0.0))
        .withColumn("any_home", F.exists("locs", home).cast("double"))
        .withColumn("unparsed_share", (F.col("n_pieces") - n) / F.greatest(F.col("n_pieces"), F.lit(1.0)))
    )


def ca_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Dimensions rows with a known answer: a WoS twin by DOI names it, or a reviewer found it.

    A review verdict overrides the WoS evidence.
    """
    t = Tables(spark, root)
    r = run_reconcile(spark, root)
    dims = filtered_secondary(staged_secondary(t, distinct=False)).withColumn("database", F.lit(SECONDARY))
    wos = r.curated.where(F.col("doi").isNotNull()).groupBy("institution_id", "doi").agg(
        F.max((F.col("ca_status") == "matched").cast("double")).alias("wos_label")
    )
    lab = deciding_labels(t.review_labels).select(*ROW_KEY, "ca_institution_id", "label_id")
    j = dims.join(wos, ["institution_id", "doi"], "left").join(lab, ROW_KEY, "left")
    review = F.when(F.col("label_id").isNotNull(), (F.col("ca_institution_id") == F.col("institution_id")).cast("double"))
    j = j.withColumn("label", F.coalesce(F.coalesce(review, F.when(F.col("label_id").isNotNull(), F.lit(0.0))), F.col("wos_label")))
    return j.filter(F.col("label").isNotNull())


def ca_model_input(df: DataFrame, institutions: DataFrame) -> DataFrame:
    cols = patterns(institutions, "affiliation_patterns", "partner_lab")
    return _author_features(df.join(cols, "institution_id", "left"))


def ca_institution_predictor(spark: SparkSession, root: str) -> DataFrame:
    """For new Dimensions rows with unknown corresponding author: the probability that it is the institution's.

    Columns: institution_id, export_id, row_num, p_institution_ca, predicted
    (probability at least one half).
    """
    t = Tables(spark, root)
    train = ca_model_input(ca_training_rows(spark, root), t.institutions)
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=AUTHOR_FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )
    model = pipe.fit(train)
    unknown = run_reconcile(spark, root).new.filter(F.col("ca_status") == UNKNOWN)
    scored = model.transform(ca_model_input(unknown, t.institutions))
    p = vector_to_array("probability")[1].cast("double")
    return scored.select("institution_id", "export_id", "row_num", p.alias("p_institution_ca"), (p >= 0.5).alias("predicted"))
