"""The hand-worked example and the edge cases of the reconciliation rules."""

import pytest
from pyspark.sql import functions as F

from pubrecon.plans import publications as pub
from pubrecon.plans.publications import run_reconcile
from tests.golden import (
    DIM,
    EXPECTED_COUNTS,
    EXPECTED_STATUS,
    EXPECTED_SUSPICIOUS,
    INST,
    HOME,
    WOS,
    dim_row,
    wos_row,
    write_tables,
)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def test_combined_rows_and_statuses(spark, golden):
    rows = pub.reconcile_publications(spark, golden).collect()
    assert {(r.database, r.row_num): r.ca_status for r in rows} == EXPECTED_STATUS
    assert {(r.database, r.row_num) for r in rows if r.suspicious == 1} == EXPECTED_SUSPICIOUS


def test_summary_counts(spark, golden):
    (row,) = pub.reconcile_summary(spark, golden).collect()
    assert row.institution_id == INST
    assert {k: getattr(row, k) for k in EXPECTED_COUNTS} == EXPECTED_COUNTS


def test_curated_split_is_disjoint_and_whole(spark, golden):
    r = run_reconcile(spark, golden)
    assert r.matched.count() + r.unmatched.count() == r.curated.count()
    assert r.matched.join(r.unmatched, ["export_id", "row_num"]).count() == 0


def test_no_new_record_has_a_known_doi(spark, golden):
    r = run_reconcile(spark, golden)
    assert r.new.join(r.known_dois.select("institution_id", "doi"), ["institution_id", "doi"]).count() == 0


def test_title_key_is_unique(spark, golden):
    c = pub.reconcile_publications(spark, golden)
    assert c.groupBy("institution_id", "title_key").count().filter("count > 1").count() == 0


def test_result_does_not_depend_on_partitioning(spark, golden):
    before = sorted(map(tuple, pub.reconcile_publications(spark, golden).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, pub.reconcile_publications(spark, golden).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_ignore_case_flags_response_and_titelbild(spark, golden):
    r = run_reconcile(spark, golden, ignore_case=True)
    flagged = {(x.database, x.row_num) for x in r.combined.filter("suspicious = 1").collect()}
    assert flagged == EXPECTED_SUSPICIOUS | {("Dimensions", 9), ("Dimensions", 10)}


def test_strict_parse_rejects_unparsed_pieces(spark, golden):
    r = run_reconcile(spark, golden, require_parsed=True)
    status = {(x.database, x.row_num): x.ca_status for x in r.combined.collect()}
    assert status[("Dimensions", 9)] == "unknown"
    assert status[("Dimensions", 12)] == "unknown"
    assert status[("Dimensions", 3)] == "inferred"


def test_null_titles_collapse_or_stay(spark, tmp_path):
    wos = [wos_row(1, 1, None, "Article", "10.1/x", None, None), wos_row(1, 2, None, "Article", "10.1/y", None, None)]
    root = write_tables(spark, str(tmp_path), wos=wos, dim=[])
    assert run_reconcile(spark, root).curated.count() == 1
    kept = run_reconcile(spark, root, null_keys="keep").curated
    assert kept.count() == 2
    assert pub.reconcile_publications(spark, root).select("suspicious").collect()[0][0] == 0
    assert pub.dedup_title_keep_nulls(spark, root).count() == 2


def test_null_affiliations_are_unknown_and_counts_zero(spark, tmp_path):
    dim = [dim_row(2, 1, "Only Paper", "Article", "10.1/z", None)]
    root = write_tables(spark, str(tmp_path), wos=[], dim=dim)
    (row,) = pub.reconcile_summary(spark, root).collect()
    assert row.unresolved == 1 and row.inferred == 0 and row.matched == 0


def test_no_unknown_rows_gives_zero(spark, tmp_path):
    dim = [dim_row(2, 1, "Only Paper", "Article", "10.1/z", f"Doe, J ({HOME})")]
    root = write_tables(spark, str(tmp_path), wos=[], dim=dim)
    assert pub.count_unresolved(spark, root).collect()[0].unresolved == 0


def test_absent_sources(spark, golden):
    full = pub.combined_rows(spark, golden)
    no_dim = pub.optional_source_reconcile(spark, golden, secondary=False)
    assert no_dim.filter(F.col("database") == "Dimensions").count() == 0
    assert no_dim.count() == 5
    no_wos = pub.optional_source_reconcile(spark, golden, primary=False)
    assert no_wos.filter(F.col("database") == "WoS").count() == 0
    none = pub.optional_source_reconcile(spark, golden, primary=False, secondary=False)
    assert none.count() == 0 and none.schema == full.schema


def test_null_tokens_and_empty_columns(spark, tmp_path):
    wos = [
        wos_row(1, 1, "Paper One", "Article", "N/A", "NA", None),
        wos_row(1, 2, "Paper Two", "Article", " NA", None, "null"),
    ]
    root = write_tables(spark, str(tmp_path), wos=wos, dim=[])
    rows = {r.row_num: r for r in pub.ingest_wos_exports(spark, root).collect()}
    assert rows[1].doi is None and rows[1].email_addresses is None
    assert rows[2].doi == " NA" and rows[2].reprint_addresses is None


def test_nbsp_before_bracket_parses(spark, tmp_path):
    dim = [dim_row(2, 1, "Spaced", "Article", "10.1/s", "Doe, J\u00a0(" + HOME + ")")]
    root = write_tables(spark, str(tmp_path), wos=[], dim=dim)
    (p,) = pub.parse_author_affiliations(spark, root).collect()
    assert p.name == "Doe, J" and p.location == HOME + ")"
    assert pub.supplement_dimensions_records(spark, root).collect()[0].ca_status == "inferred"


def test_dimensions_ca_column_is_ignored(spark, tmp_path):
    dim = [dim_row(2, 1, "Lab Paper", "Article", "10.1/l", "Doe, J (Harbor Laboratory)", corresponding_authors="Doe, J")]
    root = write_tables(spark, str(tmp_path), wos=[], dim=dim)
    assert pub.reconcile_publications(spark, root).collect()[0].ca_status == "unknown"


def test_missing_column_is_named(spark, golden):
    from pubrecon.operators.conform import MissingColumnsError, conform_primary

    df = spark.read.parquet(f"{golden}/wos_records.parquet").drop("doi", "issn")
    with pytest.raises(MissingColumnsError, match="issn, doi"):
        conform_primary(df)


def test_golden_inputs_are_the_documented_ones():
    assert len(WOS) == 10 and len(DIM) == 13
