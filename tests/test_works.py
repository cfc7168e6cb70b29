"""Merged works, changes since a date and paid articles: brute force, laws and rows worked out by hand."""

import datetime
from collections import defaultdict

import pytest

from pubrecon.plans import clusters
from pubrecon.plans.corresponding import match_paid
from pubrecon.plans.publications import combined_rows, reconcile_summary, run_reconcile
from pubrecon.plans.reference_sql import reference_sql, with_chain
from tests.golden import INST, write_tables
from tests.oracle import duck, rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_merged_records_equal_brute_force(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    con = duck(root)
    own = {r[:2]: r[2] for r in con.sql(f"SELECT export_id, row_num, is_matched FROM ({reference_sql('flag_corresponding_author')})").fetchall()}
    home = {r[:2]: r[2] for r in con.sql(f"SELECT export_id, row_num, verdict FROM ({reference_sql('all_authors_affiliated')})").fetchall()}
    absent = {"WoS": ["dimensions_url"], "Dimensions": ["email_addresses", "wos_id"]}
    found = {}
    for database, table in (("WoS", "wos_staged"), ("Dimensions", "dim_staged")):
        columns = ", ".join(f"NULL AS {c}" if c in absent[database] else "lower(doi) AS doi" if c == "doi" else c for c in clusters.MERGED)
        for ts, e, n, *values in con.sql(with_chain(f"WITH\n-- @chain\nSELECT exported_at, export_id, row_num, {columns} FROM {table}")).fetchall():
            found[database, e, n] = ((database != "WoS", ts, e, n), values)
    works = defaultdict(list)
    assigned = clusters.work_clusters(spark, root).collect()
    for r in assigned:
        works[r.institution_id, r.rep_database, r.rep_export_id, r.rep_row_num].append((r.database, r.export_id, r.row_num))
    want = []
    for work, members in works.items():
        members.sort(key=lambda m: found[m][0])
        merged = [next((v for m in members if (v := found[m][1][i]) is not None), None) for i in range(len(clusters.MERGED))]
        wos = [m[1:] for m in members if m[0] == "WoS"]
        others = [m[1:] for m in members if m[0] != "WoS"]
        status = ("matched" if any(own[m] for m in wos) else "not_matched") if wos else "inferred" if any(home[m] for m in others) else "unknown"
        want.append((*work, *merged, status, len(members), bool(wos) + bool(others)))
    got = clusters.merge_work_records(spark, root).collect()
    assert rows(got) == rows(want)
    assert sum(r.n_rows for r in got) == len(assigned)


def test_evidence_of_dropped_twins_is_kept(spark, tmp_path):
    root = write_tables(spark, str(tmp_path / "t"))
    got = {r.rep_row_num: r for r in clusters.merge_work_records(spark, root).where("rep_database = 'WoS'").collect()}
    # WoS rows 6 and 10 share a DOI, Dimensions row 8 their title key
    assert (got[6].ca_status, got[6].n_rows, got[6].sources, got[6].article_title) == ("matched", 3, 2, "Rare-Earth Magnets")


def test_paid_articles_by_hand(spark, tmp_path):
    combined = run_reconcile(spark, write_tables(spark, str(tmp_path / "t"))).combined
    paid = [  # made-up payments; the records they name are in the hand-made tables
        (1, INST, " HTTPS://doi.org/10.1/A ", "x"),
        (2, INST, "10.1/J", None),
        (3, INST, "10.1/none", "Wind Turbines"),
        (4, INST, " ", "Wind Turbines"),
        (5, INST, None, None),
        (6, INST + 1, "10.1/a", None),
        (7, INST, "10.1/q", None),
    ]
    df = spark.createDataFrame(paid, "paid_id bigint, institution_id bigint, doi string, title string")
    got = {r.paid_id: (r.doi_key, r.database, r.row_num, r.outcome) for r in match_paid(df, combined).collect()}
    assert got == {
        1: ("10.1/a", "WoS", 1, "known"),
        2: ("10.1/j", "Dimensions", 4, "settled"),
        3: ("10.1/none", None, None, "missing"),
        4: (None, None, None, "no_doi"),
        5: (None, None, None, "no_doi"),
        6: ("10.1/a", None, None, "missing"),
        7: ("10.1/q", "Dimensions", 12, "known"),
    }
