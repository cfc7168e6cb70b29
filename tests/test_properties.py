"""Laws of the steps on the real tables: idempotent deduplication, equal verdict forms, disjoint stages."""

from pyspark.sql import functions as F

from pubrecon.operators.dedup import keep_first
from pubrecon.plans import publications as pub
from pubrecon.plans.reports import dropped_record_audit
from pubrecon.sources.tables import Tables
from tests.oracle import rows


def test_title_deduplication_is_idempotent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    once = pub.staged_primary(Tables(spark, root))
    once = keep_first(once.withColumn("source_rank", F.lit(0)), ["institution_id", "article_title"])
    twice = keep_first(once, ["institution_id", "article_title"])
    assert rows(once.collect()) == rows(twice.collect())


def test_array_and_exploded_verdicts_agree(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    a = pub.all_authors_affiliated(spark, root).select("export_id", "row_num", "verdict")
    b = pub.attach_author_verdict(spark, root).select("export_id", "row_num", "verdict")
    assert rows(a.collect()) == rows(b.collect())


def test_audit_kept_rows_are_the_combined_rows(spark, data_dir):
    root = f"{data_dir}/odd"
    audit = dropped_record_audit(spark, root).filter(F.col("stage") == "kept").select("database", "export_id", "row_num")
    combined = pub.reconcile_publications(spark, root).select("database", "export_id", "row_num")
    assert rows(audit.collect()) == rows(combined.collect())


def test_strict_verdict_implies_default_verdict(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    d = pub.all_authors_affiliated(spark, root).select("export_id", "row_num", F.col("verdict").alias("d"))
    s = pub.all_authors_affiliated_strict(spark, root).select("export_id", "row_num", F.col("verdict").alias("s"))
    assert d.join(s, ["export_id", "row_num"]).filter(F.col("s") & ~F.col("d")).count() == 0
