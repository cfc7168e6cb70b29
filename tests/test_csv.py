"""CSV outputs: exact round trips and the byte-order mark, checked on the raw bytes."""

import csv
import glob
import io
import os

from pubrecon.plans.publications import curate_wos_records, curated_rows, reconcile_publications, write_combined_csv
from pubrecon.sources.csv import BOM, HEADER_FILE, read_csv, write_csv
from tests.oracle import rows

# Made-up cells that stress quoting: quotes, commas, line breaks, outer spaces, NULL.
ODD = [
    (1, 'He said "hi", then left', "  padded  "),
    (2, "line one\nline two", None),
    (3, "ümlaut, ß and ‐ dash", "\ttab"),
    (4, None, '""'),
]


def test_odd_values_survive_a_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ODD, "id bigint, title string, note string")
    out = str(tmp_path / "odd")
    write_csv(df, out)
    back = read_csv(spark, out, df.schema)
    assert rows(back.collect()) == rows(df.collect())


def test_combined_csv_starts_with_one_mark(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    out = str(tmp_path / "combined")
    files = write_combined_csv(spark, root, out).collect()
    marked = [f for f in files if f.starts_with_bom]
    assert len(marked) == 1 and marked[0].path.endswith(HEADER_FILE)
    names = sorted(os.path.basename(p) for p in glob.glob(out + "/part-*"))
    assert names[0] == HEADER_FILE
    raw = open(os.path.join(out, HEADER_FILE), "rb").read()
    assert raw.startswith(b"\xef\xbb\xbf")
    expected = reconcile_publications(spark, root)
    assert raw.decode("utf-8") == BOM + ",".join(expected.columns) + "\n"
    for p in glob.glob(out + "/part-*-c000*.csv"):
        assert BOM.encode() not in open(p, "rb").read()
    back = read_csv(spark, out, expected.schema, bom=True)
    assert rows(back.collect()) == rows(expected.collect())
    assert sum(f.bytes for f in files) == sum(os.path.getsize(p) for p in glob.glob(out + "/part-*"))


def test_single_file_output_starts_with_the_mark(spark, tmp_path):
    df = spark.createDataFrame(ODD, "id bigint, title string, note string")
    out = str(tmp_path / "one")
    write_csv(df, out, bom=True, single_file=True)
    parts = glob.glob(out + "/part-*")
    assert len(parts) == 1
    raw = open(parts[0], "rb").read()
    assert raw.startswith(b"\xef\xbb\xbfid,title,note\n") and raw.count(b"\xef\xbb\xbf") == 1
    back = read_csv(spark, out, df.schema)
    assert rows(back.collect()) == rows(df.collect())


def test_published_files_use_the_spreadsheet_layout(spark, tmp_path):
    from pubrecon.plans.publications import write_published_files
    from tests.golden import write_tables

    root = write_tables(spark, str(tmp_path / "tables"))
    out = str(tmp_path / "published")
    files = write_published_files(spark, root, out).collect()
    assert sum(f.starts_with_bom for f in files) == 1
    header = open(sorted(glob.glob(out + "/matched/part-*.csv"))[0], encoding="utf-8").readline().rstrip("\n").split(",")
    assert len(header) == 19 and header[2] == "Article Title" and header[-2:] == ["Database", "Institution_CA"]
    combined = open(glob.glob(out + "/combined/" + HEADER_FILE)[0], encoding="utf-8").read()
    cols = combined.lstrip(BOM).rstrip("\n").split(",")
    assert len(cols) == 23 and cols[-4:] == ["Author Full  Names", "Dimensions URL", "Article Title Cleaned", "Suspicious"]
    body = "".join(open(p, encoding="utf-8", newline="").read() for p in sorted(glob.glob(out + "/combined/part-*-c000*.csv")))
    statuses = {row[18] for row in csv.reader(io.StringIO(body))}
    assert statuses <= {"True", "False", "TRUE", ""} and {"True", "TRUE", ""} <= statuses


def test_curation_writes_one_output_per_status(spark, data_dir, tmp_path):
    root, out = f"{data_dir}/sf0.001", str(tmp_path / "curated")
    result = curate_wos_records(spark, root, out)
    assert rows(result.collect()) == rows(curated_rows(spark, root).collect())
    for status in ["matched", "not_matched"]:
        written = read_csv(spark, f"{out}/{status}", result.schema, ordered=True)
        assert {r.ca_status for r in written.collect()} == {status}
        assert written.count() == result.filter(result.ca_status == status).count()
