"""Streaming jobs end equal to their batch versions, for any arrival order and with restarts."""

import os
import random

import pyarrow.parquet as pq

from pubrecon.plans.publications import ingest_dimensions_exports, ingest_wos_exports, reconcile_publications, reconcile_summary
from pubrecon.plans.reviews import deciding_labels
from pubrecon.sources.tables import Tables
from pubrecon.streaming.reconcile import ReconcileStream
from pubrecon.streaming.verdicts import VerdictStream
from tests.oracle import rows


def _land(src: str, dst: str, name: str, parts: int, seed: int, upto: int | None = None, start: int = 0):
    """Write a table as ``parts`` shuffled chunk files, landing chunks ``start`` to ``upto``."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    folder = os.path.join(dst, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-len(order) // parts)
    for i in range(start, upto if upto is not None else parts):
        chunk = table.take(order[i * size : (i + 1) * size])
        pq.write_table(chunk, os.path.join(folder, f"chunk-{i:03d}.parquet"))


def _static(src: str, dst: str):
    for name in ["institutions", "export_files"]:
        pq.write_table(pq.read_table(os.path.join(src, f"{name}.parquet")), os.path.join(dst, f"{name}.parquet"))


def test_stream_reconcile_with_restart_equals_batch(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    dst = str(tmp_path / "landing")
    os.makedirs(dst)
    _static(src, dst)
    for name, seed in [("wos_records", 1), ("dim_records", 2)]:
        _land(src, dst, name, parts=6, seed=seed, upto=3)
    s = ReconcileStream(spark, dst, str(tmp_path / "state"), results=True, summary=True)
    s.run(max_files=1)
    for name, seed in [("wos_records", 1), ("dim_records", 2)]:
        _land(src, dst, name, parts=6, seed=seed, start=3)
    again = ReconcileStream(spark, dst, str(tmp_path / "state"), results=True, summary=True)
    again.run(max_files=2)
    assert rows(again.combined().collect()) == rows(reconcile_publications(spark, src).collect())
    assert rows(again.summary_table().collect()) == rows(reconcile_summary(spark, src).collect())
    staged_w = again.staged("WoS").select(*ingest_wos_exports(spark, src).columns)
    assert rows(staged_w.collect()) == rows(ingest_wos_exports(spark, src).collect())
    staged_d = again.staged("Dimensions").select(*ingest_dimensions_exports(spark, src).columns)
    assert rows(staged_d.collect()) == rows(ingest_dimensions_exports(spark, src).collect())


def test_records_wait_for_files_listed_later(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    dst = str(tmp_path / "landing")
    os.makedirs(dst)
    _static(src, dst)
    for name in ["wos_records", "dim_records"]:
        _land(src, dst, name, parts=1, seed=3)
    files = pq.read_table(os.path.join(src, "export_files.parquet"))
    pq.write_table(files.slice(files.num_rows // 3), os.path.join(dst, "export_files.parquet"))
    s = ReconcileStream(spark, dst, str(tmp_path / "state"), results=True, summary=True)
    s.run()
    assert s.staged("WoS").count() < ingest_wos_exports(spark, src).count()
    pq.write_table(files, os.path.join(dst, "export_files.parquet"))
    s.run()
    staged = s.staged("WoS").select(*ingest_wos_exports(spark, src).columns)
    assert rows(staged.collect()) == rows(ingest_wos_exports(spark, src).collect())
    assert rows(s.combined().collect()) == rows(reconcile_publications(spark, src).collect())
    assert rows(s.summary_table().collect()) == rows(reconcile_summary(spark, src).collect())


def test_verdicts_do_not_depend_on_arrival_order(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.01"
    dst = str(tmp_path / "labels")
    os.makedirs(dst)
    _land(src, dst, "review_labels", parts=5, seed=7)
    v = VerdictStream(spark, dst, str(tmp_path / "state"))
    v.run(max_files=1)
    expected = deciding_labels(Tables(spark, src).review_labels)
    assert rows(v.table().collect()) == rows(expected.collect())


def test_a_small_batch_writes_only_its_own_keys(spark, data_dir, tmp_path):
    src, dst = f"{data_dir}/sf0.01", str(tmp_path / "landing")
    os.makedirs(dst)
    _static(src, dst)
    for name in ("wos_records", "dim_records"):
        _land(src, dst, name, parts=200, seed=5, upto=1)
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        pq.write_table(table, os.path.join(dst, f"{name}.parquet", "all.parquet"))
    s = ReconcileStream(spark, dst, str(tmp_path / "state"), results=True, summary=True)
    s.run()
    before = s.combined().count()
    extra = table.slice(0, 1)  # one made-up record under a title that nothing else has
    extra = extra.set_column(extra.schema.get_field_index("row_num"), "row_num", [[10**6]])
    extra = extra.set_column(extra.schema.get_field_index("title"), "title", [["A Title Made Up for This Test"]])
    extra = extra.set_column(extra.schema.get_field_index("doi"), "doi", [["10.1/made-up"]])
    extra = extra.set_column(extra.schema.get_field_index("publication_type"), "publication_type", [["Article"]])
    pq.write_table(extra, os.path.join(dst, "dim_records.parquet", "late.parquet"))
    s.run()
    last = spark.read.parquet(s.path("combined")).where("change = (select max(change) from {log})".format(log="parquet.`" + s.path("combined") + "`"))
    assert [r.title_key for r in last.collect()] == ["a title made up for this test"]
    assert s.combined().count() == before + 1


def test_first_batch_is_written_without_selecting_rows(spark, data_dir, tmp_path, monkeypatch):
    def select(*_):
        raise AssertionError("the first batch holds all rows there are")

    monkeypatch.setattr(ReconcileStream, "recompute", select)
    s = ReconcileStream(spark, f"{data_dir}/sf0.001", str(tmp_path / "state"))
    s.run()
    assert rows(s.combined().collect()) == rows(reconcile_publications(spark, f"{data_dir}/sf0.001").collect())
