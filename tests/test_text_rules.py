"""Text rules compared with Python's own string and regular-expression semantics on generated strings."""

import re
import time

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pubrecon.functions.affiliations import all_affiliated, parsed_pieces, split_pieces
from pubrecon.functions.text import contains_any, flag_terms, normalize_doi, strip_outer, title_key
from pubrecon.plans.reviews import phrases
from pubrecon.schema import SUSPICIOUS_TERMS

# Made-up fragments that stress the bracket rule: spaces of several kinds, brackets, separators, line breaks.
ALPHABET = st.sampled_from(list("ab XY(;)") + [" ", " ", "\t", "\n", "\r", ");", "Univ", "é", "ß", "İ", "-", "_", "‐", "–"])
TEXT = st.lists(ALPHABET, max_size=24).map("".join)
PIECE = re.compile(r"(.*)\s\((.*)")


def _python_parse(s):
    out = []
    for i, p in enumerate(re.split(r"\);", s)):
        m = PIECE.search(p)
        out.append((i, p, m.group(1) if m else None, m.group(2) if m else None))
    return out


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXT, min_size=150, max_size=150))
def test_split_and_parse_follow_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, s string")
    got = df.select("id", "s", split_pieces("s").alias("pieces"), parsed_pieces("s").alias("parsed")).collect()
    for r in got:
        assert r.pieces == re.split(r"\);", r.s)
        assert [(p.pos, p.piece, p.name, p.location) for p in r.parsed] == _python_parse(r.s)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXT, min_size=150, max_size=150))
def test_keys_flags_and_strip_follow_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, s string")
    got = df.select(
        "s",
        title_key("s").alias("k"),
        title_key(title_key("s")).alias("kk"),
        normalize_doi("s").alias("d"),
        strip_outer("s").alias("stripped"),
        flag_terms(title_key("s")).alias("flag"),
        contains_any("s", ["univ", "XY"]).alias("hit"),
    ).collect()
    for r in got:
        key = r.s.lower().replace("-", "").replace("_", "").replace("‐", "")
        assert r.k == key
        assert r.kk == r.k
        assert r.d == r.s.lower()
        assert r.stripped == r.s.strip()
        assert r.flag == int(any(t in key for t in SUSPICIOUS_TERMS))
        assert r.hit == ("UNIV" in r.s.upper() or "XY" in r.s.upper())


def test_long_affiliation_without_bracket_is_quick(spark):
    df = spark.createDataFrame([("word " * 12_000,)], "a string").select(all_affiliated("a", F.array(F.lit("x"))).alias("v"))
    start = time.monotonic()
    assert df.first().v is True
    assert time.monotonic() - start < 5


def test_titles_are_split_once_for_all_phrases(spark):
    found = spark.createDataFrame([("a b  a b",), ("",)], "t string").select(phrases(F.col("t")).alias("found"))
    assert [r[0] for r in found.collect()] == [["a", "b", "a b", "b a", "a b a", "b a b"], []]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
