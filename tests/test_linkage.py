"""Record linkage checked against brute-force versions computed outside Spark."""

import math
import random
import re

import pytest

from pubrecon.operators.components import connected_components
from pubrecon.plans.clusters import near_duplicate_titles, title_pair_candidates, title_sets, work_clusters
from pubrecon.plans.publications import run_reconcile
from pubrecon.plans.reference_sql import reference_sql

SCALES = ["sf0.001", "sf0.01"]


def _nodes(con):
    """Type-filtered rows of both sources with their link keys, from the reference statements."""
    sql = reference_sql("reconcile_publications").split("SELECT institution_id, database")[0]
    body = sql + """
    SELECT institution_id, 0 AS src, 'WoS' AS database, exported_at, export_id, row_num, doi, wos_id, article_title FROM wos_typed
    UNION ALL
    SELECT institution_id, 1, 'Dimensions', exported_at, export_id, row_num, lower(doi), NULL, article_title
    FROM dim_staged WHERE contains(upper(document_type), 'ARTICLE')
    """
    return con.sql(body).fetchall()


def _words(key):
    return {w for w in re.split(r"[^\w]|_", key) if w}


def test_components_of_a_long_chain(spark):
    links = [(i + 1, i) for i in range(200)] + [(900, 901), (902, 901), (950, 950)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(201), 0), 900: 900, 901: 900, 902: 900}


def test_few_titles_are_compared_in_vain(spark, data_dir):
    combined = run_reconcile(spark, f"{data_dir}/sf0.1").combined
    candidates = title_pair_candidates(title_sets(combined)).count()
    assert candidates < combined.count()


def test_titles_that_share_only_rare_words_are_no_candidates(spark):
    rare = [f"rare{i}" for i in range(5)]
    made = [(1, t, [*rare, *(f"common{(t * 7 + i * (t % 5 + 1)) % 90}" for i in range(5))]) for t in range(60)]
    recs = spark.createDataFrame(made, "institution_id bigint, id bigint, words array<string>").selectExpr("institution_id", "id", "array_distinct(words) AS words", "id AS ord").selectExpr("*", "size(words) AS n")
    assert title_pair_candidates(recs).count() < 60


def test_similar_titles_of_any_length_share_a_key(spark):
    rng = random.Random(8)
    rows = []
    for n in [*range(1, 12), 31, 32, 33, 38, 39, 40, 41, 49, 50, 120]:  # made-up titles, each with all kinds of near copies
        words = [f"w{n}x{i}" for i in range(n)]
        for gone in range(n // 9 + 1):
            for new in range(n // 9 + 1):
                kept = rng.sample(words, n - gone)
                rows.append((1, len(rows), [*kept, *(f"n{len(rows)}x{i}" for i in range(new))]))
    recs = spark.createDataFrame(rows, "institution_id bigint, id bigint, words array<string>").selectExpr("*", "id AS ord", "size(words) AS n")
    found = {(r.a_id, r.b_id) for r in title_pair_candidates(recs).collect()}
    sets = [set(w) for _, _, w in rows]
    similar = {(i, j) for i in range(len(sets)) for j in range(i + 1, len(sets)) if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])}
    assert len(similar) > 100 and similar <= found
