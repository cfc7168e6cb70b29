"""Files that jobs write: record order over all part files, one header, and what the jobs return."""

import csv
import glob
import io

import pytest
from pyspark.sql import functions as F

from pubrecon.plans import publications as pub
from pubrecon.plans.reconcile import combine
from pubrecon.schema import PRIMARY, SECONDARY
from pubrecon.sources.csv import BOM, numbered_rows, read_csv, write_csv
from pubrecon.sources.tables import Tables
from tests.golden import write_tables
from tests.oracle import duck, rows


def written(folder: str) -> list[list[str]]:
    """All lines of an output: its files in name order, read as one CSV."""
    text = "".join(open(p, encoding="utf-8", newline="").read() for p in sorted(glob.glob(folder + "/part-*")))
    return list(csv.reader(io.StringIO(text, newline="")))


def test_sorted_rows_keep_their_order_over_files(spark, tmp_path):
    made = [(i * 7919 % 1000, f"line one\nline {i}" if i % 5 == 0 else None) for i in range(1000)]  # made-up cells
    df = spark.createDataFrame(made, "id bigint, note string").repartition(7)
    out = str(tmp_path / "sorted")
    with_parts = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_csv(df.sort("id"), out, ordered=True)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", with_parts)
    assert len(glob.glob(out + "/part-*-c000.csv")) > 3
    lines = written(out)
    assert lines[0] == ["id", "note"] and [int(r[0]) for r in lines[1:]] == list(range(1000))
    numbered = numbered_rows(spark, out, df.schema, ["id"], str(tmp_path / "lines")).collect()
    assert {(r.line, r.id) for r in numbered} == {(i + 1, i) for i in range(1000)}
    assert rows(read_csv(spark, out, df.schema, ordered=True).collect()) == rows(made)


def test_result_files_hold_their_rows_in_record_order(spark, data_dir, tmp_path):
    root, out = f"{data_dir}/sf0.001", str(tmp_path / "files")
    result = pub.publish_result_files(spark, root, out).collect()
    con = duck(root)
    rank = {e: (t, e) for e, t in con.sql("SELECT export_id, exported_at FROM export_files").fetchall()}
    jobs = {"matched": pub.curated_rows, "not_matched": pub.curated_rows, "new": pub.supplement_dimensions_records, "combined": pub.combined_rows}
    for name, job in jobs.items():
        df = job(spark, root)
        expected = df.filter(F.col("ca_status") == name) if job is pub.curated_rows else df
        lines = written(f"{out}/{name}")
        header = lines[0]
        assert header[0].startswith(BOM) == (name == "combined")
        assert [h.removeprefix(BOM) for h in header] == expected.columns
        assert sum(BOM in cell for line in lines for cell in line) == (name == "combined")
        cells = [["" if v is None else str(v) for v in r] for r in expected.collect()]
        assert sorted(lines[1:]) == sorted(cells)
        at = {c: i for i, c in enumerate(expected.columns)}
        order = [(int(r[at["institution_id"]]), name == "new" or "database" in at and r[at["database"]] == SECONDARY, *rank[int(r[at["export_id"]])], int(r[at["row_num"]])) for r in lines[1:]]
        assert order == sorted(order)
        own = sorted((r for r in result if r.output == name), key=lambda r: r.line)
        assert [r.line for r in own] == list(range(1, len(lines)))
        assert [(str(r.export_id), str(r.row_num)) for r in own] == [(r[at["export_id"]], r[at["row_num"]]) for r in lines[1:]]
        assert {r.database for r in own} <= {"combined": {PRIMARY, SECONDARY}, "new": {SECONDARY}}.get(name, {PRIMARY})


def test_outputs_without_rows_have_a_header(spark, tmp_path):
    root = write_tables(spark, str(tmp_path / "tables"))
    nothing = str(tmp_path / "nothing")
    for name in ("wos_records", "dim_records", "export_files", "institutions"):
        table = getattr(Tables(spark, root), name)
        (table.where("false") if name.endswith("records") else table).write.parquet(f"{nothing}/{name}.parquet")
    assert pub.publish_result_files(spark, nothing, str(tmp_path / "files")).count() == 0
    for name in ("matched", "not_matched", "new", "combined"):
        assert len(written(f"{tmp_path}/files/{name}")) == 1


def test_reconciliation_writes_the_combined_table(spark, data_dir, tmp_path):
    root, out = f"{data_dir}/sf0.001", str(tmp_path / "out")
    result = pub.reconcile_publications(spark, root, out)
    assert rows(result.collect()) == rows(pub.combined_rows(spark, root).collect())
    lines = written(f"{out}/combined")
    assert lines[0][0] == BOM + "institution_id" and len(lines) == result.count() + 1
    assert rows(read_csv(spark, f"{out}/combined", result.schema, bom=True).collect()) == rows(result.collect())


@pytest.mark.parametrize("job, name, records", [(pub.ingest_wos_exports, "wos", "wos_records"), (pub.ingest_dimensions_exports, "dimensions", "dim_records")])
def test_ingest_writes_staged_rows_and_quarantine(spark, data_dir, tmp_path, job, name, records):
    root, out = f"{data_dir}/sf0.001", str(tmp_path / "out")
    t = Tables(spark, root)
    stray = getattr(t, records).limit(2).withColumn("export_id", F.lit(-5).cast("long"))  # rows of a file that is not listed
    for table in ("wos_records", "dim_records", "export_files"):
        df = getattr(t, table)
        (df.unionByName(stray) if table == records else df).write.parquet(f"{tmp_path}/tables/{table}.parquet")
    result = job(spark, f"{tmp_path}/tables", out)
    assert rows(result.collect()) == rows(job(spark, root).collect())
    assert rows(spark.read.parquet(f"{out}/staged_{name}").collect()) == rows(result.collect())
    assert {r.export_id for r in spark.read.parquet(f"{out}/quarantine_{name}").collect()} == {-5}


def test_combined_rows_found_from_narrow_columns_are_the_same(spark, tmp_path):
    titles = ["A study", "a study.", "A Study", None, "Other", "other", "Third"]  # made-up titles, several with one key
    made = [(i, rank, t, rank * 10 + k, k) for i in (1, None) for rank in (0, 1) for k, t in enumerate(titles)]
    union = spark.createDataFrame(made, "institution_id bigint, source_rank int, article_title string, export_id bigint, row_num bigint").withColumn("exported_at", F.lit("2022-01-01").cast("timestamp"))
    columns = [*union.columns, "title_key", "suspicious"]
    expected = combine(union).select(columns)
    assert expected.count() < union.count()
    assert rows(pub.combine_staged(union, str(tmp_path / "later")).select(columns).collect()) == rows(expected.collect())
