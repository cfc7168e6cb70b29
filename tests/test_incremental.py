"""Restartable ingest and the master table of re-exported WoS records."""

from pyspark.sql import functions as F

from pubrecon.plans.publications import ingest_dimensions_exports, ingest_wos_exports, upsert_wos_reexports
from pubrecon.schema import PRIMARY, SECONDARY
from pubrecon.sources.incremental import ExportIngest, WosMaster, master_view
from pubrecon.sources.ingest import ingest_primary
from pubrecon.sources.tables import Tables


def _same(a, b):
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.select(*a.columns).collect()))


def test_stop_and_restart_gives_the_same_staged_tables(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    t = Tables(spark, root)
    ing = ExportIngest(spark, str(tmp_path / "store"), batch_files=7)
    first = ing.run(t.wos_records, t.dim_records, t.export_files, max_batches=2)
    assert 0 < first.filter("loaded").count() < first.count()
    # A stop after a file's rows were committed but before its ledger entry: the file is redone.
    todo = ing.pending(t.export_files).limit(1)
    db = todo.first().database
    ing._stage(db, todo, t.wos_records if db == PRIMARY else t.dim_records, ing.next_batch(), "stopped")
    for _ in range(3):
        ing.run(t.wos_records, t.dim_records, t.export_files, max_batches=1)
    final = ing.run(t.wos_records, t.dim_records, t.export_files)
    assert final.filter(~F.col("loaded")).count() == 0
    _same(ingest_wos_exports(spark, root), ing.staged(PRIMARY, t.export_files))
    _same(ingest_dimensions_exports(spark, root), ing.staged(SECONDARY, t.export_files))
    staged = ing.staged(PRIMARY, t.export_files).groupBy("export_id").count()
    assert ing.staged(PRIMARY, t.export_files).count() == ing.staged(PRIMARY, t.export_files).dropDuplicates(["export_id", "row_num"]).count()
    ledger = final.filter(F.col("database") == PRIMARY).select("export_id", F.col("rows_staged").alias("count"))
    _same(staged, ledger.filter("count > 0"))


def test_ranks_follow_files_listed_later(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    t = Tables(spark, root)
    ing = ExportIngest(spark, str(tmp_path / "store"))
    middle = t.export_files.approxQuantile("export_id", [0.5], 0.0)[0]
    ing.run(t.wos_records, t.dim_records, t.export_files.filter(F.col("export_id") > middle))
    ing.run(t.wos_records, t.dim_records, t.export_files)
    _same(ingest_wos_exports(spark, root), ing.staged(PRIMARY, t.export_files))


def test_merging_files_one_group_at_a_time_equals_one_pass(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    t = Tables(spark, root)
    one_pass = upsert_wos_reexports(spark, root, store=str(tmp_path / "once"))
    staged = ingest_primary(t.wos_records, t.export_files)
    times = sorted(r[0] for r in staged.select("exported_at").distinct().collect())
    cut1, cut2 = times[len(times) // 3], times[2 * len(times) // 3]
    master = WosMaster(spark, str(tmp_path / "steps"))
    master.merge(staged.filter(F.col("exported_at") < cut1))
    mid = staged.filter((F.col("exported_at") >= cut1) & (F.col("exported_at") < cut2))
    master.merge(mid)
    master.merge(mid)
    master.merge(staged.filter(F.col("exported_at") >= cut2))
    _same(one_pass, master_view(master.table()))
    again = master_view(master.merge(staged.filter(F.col("exported_at") >= cut2)))
    _same(one_pass, again)


def test_stage_exports_writes_staged_and_quarantined_tables(spark, data_dir, tmp_path):
    from pubrecon.plans.publications import stage_exports

    root = f"{data_dir}/sf0.001"
    counts = {r.table: r.rows for r in stage_exports(spark, root, str(tmp_path / "staged")).collect()}
    assert counts["staged_wos"] == ingest_wos_exports(spark, root).count()
    assert counts["staged_dimensions"] == ingest_dimensions_exports(spark, root).count()
    t = Tables(spark, root)
    raw = t.wos_records.dropDuplicates(["export_id", "row_num"]).count()
    assert counts["staged_wos"] + t.wos_records.join(
        t.export_files.filter("database = 'WoS'").select("export_id"), "export_id", "left_anti"
    ).dropDuplicates(["export_id", "row_num"]).count() == raw
    assert counts["quarantine_wos"] >= 0


def test_verdicts_append_only_what_changed(spark, data_dir, tmp_path):
    from pubrecon.plans.publications import run_reconcile
    from pubrecon.plans.reviews import apply_review_verdicts, apply_verdicts

    root, table = f"{data_dir}/sf0.001", str(tmp_path / "final")
    t = Tables(spark, root)
    _same(apply_verdicts(run_reconcile(spark, root).combined, t.review_labels), apply_review_verdicts(spark, root, table))
    first = spark.read.parquet(table).count()
    again = apply_review_verdicts(spark, root, table)
    assert again.count() == first == spark.read.parquet(table).count()
    # one more verdict, made up: only its row is written
    row = again.first()
    label = t.review_labels.limit(1).withColumns({"label_id": F.lit(10**9), "database": F.lit(row.database), "export_id": F.lit(row.export_id), "row_num": F.lit(row.row_num), "reviewed_at": F.lit("2100-01-01").cast("timestamp")})
    for name in ("wos_records", "dim_records", "export_files", "institutions"):
        getattr(t, name).write.parquet(f"{tmp_path}/tables/{name}.parquet")
    t.review_labels.unionByName(label.select(*t.review_labels.columns)).write.parquet(f"{tmp_path}/tables/review_labels.parquet")
    later = apply_review_verdicts(spark, f"{tmp_path}/tables", table)
    assert later.count() == first and spark.read.parquet(table).count() == first + 1
