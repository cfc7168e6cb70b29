"""Corpus operators on small tables made for the tests, against brute force, round trips or the library they match.

All texts are invented; addresses and numbers in them belong to nobody.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pubrecon.llm import bpe, html_text, jaccard, language, mixing, pii, quality, repeats, vectors
from pubrecon.llm.text import id_remainder
from pubrecon.operators.joins import may_match

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keys string"
WORDS = [a + b for a in "ba ke li mo nu ra se ti".split() for b in "den fol gar hin jost kep".split()]
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def prose(rng, n):
    return " ".join(rng.choice([*WORDS, "the", "of", "and", "to"]) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(40)]
    base = prose(rng, 150)
    words = base.split()
    for k in range(12):  # near copies with a few changed words, and exact ones
        words[10 * k] = "changed"
        texts += [" ".join(words), base]
    texts += [None, "", " \n\t", "word", "a b c d", "a b c d", "x" * 5000, "na " * 900, prose(rng, 3000)]
    out = [(i, t, ["en", "de", None][i % 3], ["s1", "s2", None][i % 3], 1, "extra") for i, t in enumerate(texts)]
    return [*out, out[0], (None, "no id", "en", "s1", 5, "extra")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_similar_documents_equal_all_pairs(docs, rows, no_docs):
    sets = {}
    for i, t, *_ in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    ids = [i for i in sets if i is not None]
    pairs = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = components(ids, pairs)
    got = jaccard.similar_documents(docs).collect()
    assert len(got) == len(rows)
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), want.get(r.doc_id)) for r in got)
    assert jaccard.similar_documents(no_docs).count() == 0


def test_large_groups_split_without_losing_links(spark, docs, rows, monkeypatch):
    expected = sorted(map(str, jaccard.similar_documents(docs).collect()))
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", 4)
    monkeypatch.setattr(jaccard, "SAMPLE", 2)
    assert sorted(map(str, jaccard.similar_documents(docs).collect())) == expected


def test_pages_of_one_template_fall_apart(spark):
    rng = random.Random(3)
    template = prose(rng, 150)
    texts = [f"{template} {prose(rng, 50)}" for _ in range(400)]
    texts += [f"{t} end" for t in texts[:5]]  # each a near copy of one page
    rows = spark.createDataFrame([(1, i, t, 1) for i, t in enumerate(texts)], "group long, set_id long, text string, blocks long")
    found = jaccard._split_groups(jaccard.Stage(spark, "test"), rows, 8)
    group = {r.node: r.component for r in found.collect()}
    assert all(group[i] == group[400 + i] for i in range(5))
    assert max(Counter(group.values()).values()) < 40  # some go on from the template with the same word


def test_prefixes_of_linked_sets_meet():
    rng = np.random.default_rng(5)
    for _ in range(300):
        a = np.unique(rng.integers(0, 2**40, rng.integers(1, 80), np.uint64))
        b = np.unique(np.concatenate([a[rng.random(len(a)) > 0.1], rng.integers(0, 2**40, rng.integers(0, 8), np.uint64)]))
        shared = len(np.intersect1d(a, b))
        if 100 * shared >= 80 * (len(a) + len(b) - shared):
            common = a[rng.random(len(a)) > 0.5]
            assert len(np.intersect1d(jaccard.prefix(a, common), jaccard.prefix(b, common)))


def test_few_texts_are_moved_to_find_copies(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "id * 7 AS text_id")
    some = docs.where("doc_id % 400 = 0")
    found = may_match(docs, some, ["doc_id", "text_id"], "wanted").where("wanted").select("doc_id", "text_id")
    assert some.subtract(found).isEmpty()
    assert found.count() < 400


def test_index_keys_are_packed_in_few_bytes():
    rng = np.random.default_rng(2)
    key, ref = rng.integers(0, 2**63, 200_000, np.uint64), rng.integers(0, 2000, 200_000).astype(np.uint32)
    _, keys, refs, sets = jaccard._packed(key, ref, np.arange(1000), 4)
    for k, r, own in zip(keys.to_pylist(), refs.to_pylist(), sets.to_pylist(), strict=True):
        assert len(zlib.compress(k + r, 1)) < 5 * len(k) / 4
        assert set(jaccard._from_planes(r) >> 1) == set(range(len(own) // 8))
    stored = np.concatenate([np.cumsum(jaccard._from_planes(k), dtype=np.uint32) for k in keys.to_pylist()])
    assert np.array_equal(np.sort(stored), np.sort((key >> np.uint64(32)).astype(np.uint32)))


def test_index_takes_little_more_in_many_buckets():
    rng = np.random.default_rng(4)
    ids = rng.integers(0, 2**62, 1000)
    keys = [rng.integers(0, 2**63, 300, np.uint64) for _ in ids]
    refs = [np.full(300, 2 * i + 1, np.uint32) for i in range(len(ids))]

    def size(buckets):
        rows = [r for batch in jaccard._index_rows(keys, refs, ids, buckets) for r in batch.to_pylist()]
        return sum(len(zlib.compress(r["keys"] + r["refs"] + r["sets"], 1)) for r in rows)

    assert size(400) < 1.5 * size(10)


def test_similar_sets_meet_in_few_buckets(spark):
    rng = random.Random(8)
    texts = [prose(rng, n) for n in range(20, 1500, 10)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, *(f"{t} end" for t in texts)])], "doc_id long, text string").coalesce(1)
    starts = jaccard.buckets_of_bands(dict.fromkeys(range(40), 4 * jaccard.BUCKET_SHINGLES))
    met = jaccard._index(docs, np.zeros(0, np.uint64), starts).groupBy("bucket").applyInArrow(jaccard._meet, "a long, b long, is_name boolean")
    links = met.where("not is_name").count()
    assert len(texts) <= links <= 17 * len(texts) < len(texts) * starts[-1] / 10


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(31)
    base, other, third = (prose(rng, 60) for _ in range(3))
    near = base.replace(base.split()[30], "changed", 1)
    rows = [
        (1, base, "a"), (2, near, "b"), (2, other, "c"),  # id 2 stands on a near copy and on a text of its own
        (3, third, "d"), (3, third, "d"), (4, third, "e"),  # a repeated row
        (5, None, "f"), (5, None, "f"), (None, base, "g"), (6, " ", "h"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, text_id string")
    kept = Counter(map(tuple, jaccard.keep_one_of_each(df).collect()))
    assert kept == Counter([(1, base, "a"), (2, other, "c"), (3, third, "d"), *rows[6:]])


def test_lookups_always_meet():
    rng = np.random.default_rng(1)
    for size in [1, 3, 5, 9, 20, 60, 300]:
        for _ in range(40):
            a = np.unique(rng.integers(0, 2**63, size, np.uint64))
            d = int(rng.integers(0, jaccard.most_different(size, size) + 1))
            b = np.unique(np.concatenate([a[d // 2 :], rng.integers(0, 2**63, d - d // 2, np.uint64)]))
            if not len(b) or 100 * len(np.intersect1d(a, b)) < 80 * len(np.union1d(a, b)):
                continue
            a, b = sorted((a, b), key=len)
            band = jaccard.band_of(len(a))
            stored, _ = jaccard.signatures(a, rng.random(len(a)) < 0.5, band, index=True)
            keys, lookup = jaccard.signatures(b, rng.random(len(b)) < 0.5, band, index=jaccard.band_of(len(b)) == band)
            assert np.isin(keys[lookup], stored).any()


def test_vectors_are_sent_few_times(spark):
    sizes = spark.createDataFrame([(3, 64), (100_000, 64), (600_000, 64), (600_000, 1024)], "n long, length int")
    blocks = [r[0] for r in sizes.select(vectors.block_count(F.col("n"), F.col("length"))).collect()]
    assert blocks == [1, 8, 19, 147]


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 16))
    x[30:] = x[:30] + rng.normal(size=(30, 16)) * 0.45 * np.linspace(0, 1.5, 30)[:, None]
    bad = [(100, None), (101, [0.0] * 16), (102, [float("nan")] + [1.0] * 15), (103, [None] + [1.0] * 15), (104, []), (None, [1.0] * 16)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + bad, "vec_id long, embedding array<double>")
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    hit = u @ u.T >= 0.9
    np.fill_diagonal(hit, False)
    want = components(range(60), list(zip(*np.nonzero(hit))))
    got = {r.vec_id: r for r in vectors.near_duplicates(df).collect()}
    assert len(got) == 66 and hit.any()
    for i in range(60):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (hit[i].sum(), want[i], want[i] == i)
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(100, 105))


def test_repeated_strings_equal_brute_force(docs, rows):
    texts = [(t or "").encode() for _, t, *_ in rows]
    seen = Counter(t[k : k + 200] for t in texts for k in range(len(t) - 199))
    want = Counter()
    for (i, *_), t in zip(rows, texts):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 199):
            if seen[t[k : k + 200]] > 1:
                gone[k : k + 200] = True
        left = np.frombuffer(t, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want[i, len(t), int(gone.sum()), spans, hashlib.sha256(left).hexdigest()] += 1
    assert Counter(map(tuple, repeats.without_repeats(docs).collect())) == want


def test_mix_meets_targets(docs, rows, no_docs):
    report = mixing.mix_report(docs).collect()
    assert len(report) == len(rows) and all(r.taken <= 3 * r.size for r in report)
    assert sorted(map(str, report)) == sorted(map(str, mixing.mix_report(docs.repartition(5)).collect()))
    assert abs(sum({r.source_size: r.target for r in report}.values()) - sum(r.size for r in report)) < 1e-6
    taken = mixing.mix_documents(docs)
    assert taken.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in taken.collect()) == sum(r.taken for r in report)
    assert mixing.mix_report(no_docs).count() == mixing.mix_documents(no_docs).count() == 0


def test_slices_stay_small_whatever_the_weights(spark):
    n = 100_000
    weight = F.when(F.col("id") % 5 == 0, 0.05).otherwise(0.9)
    keys = spark.range(n).select(mixing.sampling_key(F.xxhash64("id"), weight).alias("key"))
    # as if there were more rows, so that slices are planned for about 1,000 of these
    sliced = keys.groupBy(mixing.slice_of(F.col("key"), F.lit(20 * n)).alias("slice")).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
    found = sorted(sliced.collect())
    assert sum(r.n for r in found) == n and max(r.n for r in found) < 1200
    assert all(a.high < b.low for a, b in zip(found, found[1:]))


def test_targets_share_out_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got["a"] == 30 and got[None] == 0
    assert got["b"] == pytest.approx(970 * 2 / 3) and got["c"] == pytest.approx(970 / 3)


def test_quality_counts_and_verdicts(spark, no_docs):
    rng = random.Random(1)
    good = [(i, prose(rng, 200), "en") for i in range(30)]
    odd = [(100, "THE!! " + " ".join(w.upper() + "!!" for w in prose(rng, 200).split()), "en"), (101, "na " * 100, "en"), (102, None, None), (103, "a b c a b c\n \nx\nx", "en")]
    got = {r.doc_id: r for r in quality.quality_report(spark.createDataFrame(good + odd, "doc_id long, text string, lang string")).collect()}
    assert all(got[i].kept for i in range(30)) and not any(got[i].kept for i in range(100, 104))
    assert tuple(got[103])[1:] == (8, 8, 0, 1, 6, True, False)
    assert not got[100].base_failed and got[101].base_failed and got[102].n_words == 0
    assert quality.quality_report(no_docs).count() == 0


def test_quality_of_other_scripts(spark):
    rng = random.Random(3)  # made-up words in several scripts
    syllables = {"ru": "ба ке ли мо ну ра", "el": "βα κε λι μο νυ ρα", "hi": "बा के लि मो नु रा", "en": "ba ke li mo nu ra"}
    made = []
    for lang, parts in syllables.items():
        usual = parts.split()
        for _ in range(12):
            words = [rng.choice(usual) if rng.random() < 0.4 else "".join(rng.choices(usual, k=5)) for _ in range(200)]
            made.append((len(made), " ".join(words) + ".", lang))
    unlabelled = (100, " ".join("".join(rng.choices("դա կե լի մո նու".split(), k=4)) for _ in range(200)) + ".", None)
    unusual = (101, " ".join("".join(rng.choices("ba ke li mo nu".split(), k=5)) for _ in range(200)) + ".", "en")
    got = {r.doc_id: r.kept for r in quality.quality_report(spark.createDataFrame([*made, unlabelled, unusual], "doc_id long, text string, lang string")).collect()}
    assert all(got[i] for i in range(len(made))) and got[100] and not got[101]


def test_quality_of_many_languages(spark):
    rng = random.Random(4)
    made = []
    for k in range(70):  # each made-up language has its own letters and words; the last has the fewest documents
        letters = rng.sample("abcdefghijklmnopqrstuvwxyz", 5)
        usual = ["".join(rng.choices(letters, k=3)) + chr(0x4E00 + k) for _ in range(40)]
        made += [(100 * k + i, " ".join(rng.choices(usual, k=150)) + ".", f"x{k:02}") for i in range(1 if k == 69 else 2)]
    unlabelled = [(-1 - i, text, None) for i, (_, text, _) in enumerate(made[-3:])]
    shouted = (-9, made[0][1].upper().replace(" ", "!! "), None)
    got = {r.doc_id: r.kept for r in quality.quality_report(spark.createDataFrame([*made, *unlabelled, shouted], "doc_id long, text string, lang string")).collect()}
    assert len(got) == len(made) + 4 and [i for i, kept in got.items() if not kept] == [-9]


def test_languages_held_out(spark):
    rng = random.Random(5)
    parts = {"en": "th ing ea ou wh", "de": "sch ei ung ch tz", "fr": "eau oi ez qu ai", "es": "cion os ado ll ue"}
    made = [(i, " ".join("".join(rng.choices(parts[c].split(), k=3)) for _ in range(30)), c) for i in range(120) for c in [list(parts)[i % 4]]]
    df = spark.createDataFrame([*made, (998, None, "en"), (999, "12 !", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify_languages(df, id_remainder("doc_id", 3) != 1).collect()}
    held = [i for i, *_ in made if got[i].held_out]
    assert held and sum(got[i].lang_pred == made[i][2] for i in held) >= 0.95 * len(held)
    assert got[998].lang_pred == got[999].lang_pred == "und" and all(0 <= r.score <= 1 for r in got.values())
    without_ids = df.withColumn("doc_id", F.lit(None).cast("long")).unionByName(df.limit(3))
    bounded = language.fit_languages(without_ids, F.lit(True))
    assert set(bounded.languages) == set(parts)
    nothing = language.identify_languages(df.where("false"), id_remainder("doc_id", 3) != 1)
    assert nothing.count() == 0


def test_encoding_equals_library(docs, rows):
    library = Tokenizer.from_file(VOCABULARY)
    with open(VOCABULARY, encoding="utf-8") as f:
        codec = bpe.BpeCodec(f.read())
    rng = random.Random(2)
    texts = ["".join(rng.choices("aabctheino'sd01 .,!<|>éßΣσİ\x1c\x85​中🙂\n", k=rng.randint(0, 40))) for _ in range(3000)]
    for t in [*texts, *(r[1] or "" for r in rows), "a<|endoftext|>b <|startoftext|>"]:
        want = library.encode(t, add_special_tokens=False).ids
        assert codec.encode(t) == want
        assert codec.decode(want) == library.decode(want, skip_special_tokens=False)
    encoded = bpe.encode_documents(docs, VOCABULARY, decode=True)
    assert encoded.count() == len(rows) and encoded.columns[-3:] == ["n_tokens", "token_ids", "decoded"]


def test_personal_data_plain_and_disguised(docs, rows):
    text = "Ask a.b@c.example or jane (at) site dot example, +1 555 0100 22, 10.0.0.1, 300.1.1.1, 4111 1111 1111 1111, plus one five five five zero one zero zero two two"
    plain, spans = pii.find_spans(text)
    assert [text[a:b] for _, a, b in plain] == ["a.b@c.example", "10.0.0.1", "4111 1111 1111 1111", "+1 555 0100 22"]
    assert {text[a:b] for _, a, b in spans} - {text[a:b] for _, a, b in plain} == {"jane (at) site dot example", "plus one five five five zero one zero zero two two"}
    assert pii.mask("é a@b.de!", pii.find_spans("é a@b.de!")[1]) == "é <email>!"
    assert pii.pii_spans(docs).count() == pii.mask_documents(docs).count() == len(rows)


def test_plain_words_around_at_are_no_address():
    for text in ("It is priced at 3.50 now.", "The tool is available at example.com today.", "Rated at 3 dot 5 by all.", "We met at noon. A dot follows."):
        assert pii.find_spans(text) == ([], [])
    for text in ("jane at site dot example", "jane at mail.site dot example", "jane at mail dot site dot example", "jane at site dot co.example"):  # made up
        assert pii.find_spans(f"Ask {text}.")[1] == [("email", 4, 4 + len(text))]


def test_disguises_in_other_languages():
    # all made up
    for kind, text in [
        ("email", "jean arobase exemple point example"),
        ("email", "juan arroba correo.example"),
        ("email", "juan (arroba) correo (punto) example"),
        ("email", "jan [at] seite [punkt] example"),
        ("phone", "plus vier neun drei null eins zwei drei vier fünf sechs"),
        ("phone", "plus trois trois un deux trois quatre cinq six sept"),
        ("phone", "plus tres cuatro nueve uno dos tres cuatro cinco seis"),
    ]:
        assert pii.find_spans(f"Da: {text}!")[1] == [(kind, 4, 4 + len(text))], text
    for text in ("Un point important, un deux trois.", "El punto final es uno dos tres.", "Der Punkt ist null und nichtig, eins zwei drei."):
        assert pii.find_spans(text) == ([], [])


def test_disguised_ends_extend_plain_addresses():
    for text in ("a@b.site (dot) example", "j\u043ehn@site.example"):  # made up; the second has a Cyrillic letter
        plain, spans = pii.find_spans(f"Ask {text} now")
        assert len(plain) == 1 and set(spans) == {*plain, ("email", 4, 4 + len(text))}
        assert pii.mask(f"Ask {text} now", spans) == "Ask <email> now"
    assert len(pii.find_spans("Write to a@b.example dot then wait")[1]) == 1


def test_page_text():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a href="/">Home</a></nav>
    <div class="ad">Buy this now, it is cheap and good.</div><article><h1>Head &amp; tail</h1><p>One <b>two</b>&nbsp; three.<br>Four
    <p>Five</article><div id="comments"><p>What a long and thoughtful comment this is, dear reader.</p></div><footer>&copy; x</footer>"""
    assert html_text.main_text(page) == "Head & tail\nOne two three. Four\nFive"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav><a href=x>y</a></nav>") == ""
    assert html_text.main_text('<p>' + "some words " * 20 + '<a href="unclosed') .startswith("some words")


def test_page_text_follows_words_and_links():
    text = "Some words of an article that is long enough to be read as one, and goes on for a while."
    links = "<ul><li><a href=x>More stories</a></li><li><a href=x>Buy tickets</a></li><li><a href=x>A storm over the hills</a></li></ul>"
    for start, end in (("<article>", "</article>"), ("", ""), ("<div>", "</div>")):
        assert html_text.main_text(f"{start}<p>{text}</p>{links}<p>{text}</p>{end}") == f"{text}\n{text}"
        assert html_text.main_text(f"{start}<h1>A title</h1><p>{text}</p><p>That was all.</p>{end}<div>{links}</div>") == f"A title\n{text}\nThat was all."
        linked = "<p><a href=x>See the full report of the</a> committee.</p>"
        assert html_text.main_text(f"{start}<p>{text}</p>{linked}<p>{text}</p>{end}") == f"{text}\nSee the full report of the committee.\n{text}"
        assert html_text.main_text(f"{start}<p>{text}</p><h3>Read more</h3>{links}{end}") == text


def test_pages_of_a_table(spark):
    html = "<article><h1>A title</h1><p>Caf&eacute; and more.</p></article>"
    rows = [(1, "u", html, "x"), (1, "u", html, "x"), (2, None, None, None), (None, "v", "", "x"), (3, "w", f"<article><p>{'word ' * 200_000}</p></article>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = Counter((r.page_id, r.url, r.text[:30], r.n_chars) for r in html_text.extract_pages(pages).collect())
    assert got == Counter({(1, "u", "A title\nCafé and more.", 22): 2, (2, None, "", 0): 1, (None, "v", "", 0): 1, (3, "w", ("word " * 6), 999_999): 1})
    assert html_text.extract_pages(pages.where("false")).count() == 0


def test_page_text_inside_wrappers():
    text = "Some words of an article that is long enough to be read as one, and goes on for a while."
    comments = f"<div class='comment-list'><p>{'A reader says this. ' * 4}</div>"
    for start, end in [('<div class="content with-sidebar">', "</div>"), ('<div class="site has-header">', "</div>"), ("<form>", "</form>"), ('<div class="header-fixed">', "</div>")]:
        for inner in (f"<p>{text}</p>", f"<article><p>{text}</p></article>", f"<main><p>{text}</p></main>"):
            assert html_text.main_text(f"<body>{start}<nav><a href=x>Home</a></nav>{inner}{end}</body>") == text
    assert html_text.main_text(f"<article><p>{text}</article>{comments}<div class='related-posts'><article>{text}</article></div>") == text
    assert html_text.main_text(f"<p>{text}</p><p>{text}</p><div class='related-posts'><article>{text}</article></div>") == f"{text}\n{text}"


def test_page_text_after_unclosed_tags():
    text = "Some words of an article that is long enough to be read as one, and goes on for a while."
    for name in "button select object svg math noscript template".split():
        for later in ("", f"<div><{name}>x</{name}></div>"):
            assert html_text.main_text(f"<article><div><{name}></div><p>{text}</p></article>{later}") == text
        assert html_text.main_text(f"<article><{name}><p>hidden</p></{name}><p>{text}</p></article>") == text
    assert html_text.main_text(f"<article><svg><svg>a</svg>b</svg><p>{text}</p></article>") == text


def test_pipeline_stages(spark, docs, rows, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in out.columns and out.count() > 0
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_plain_personal_data_equals_the_patterns():
    digits = re.compile("[0-9]")
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits.findall(s)) <= 19 and luhn(digits.findall(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits.findall(s)) <= 15),
    }
    rng = random.Random(9)
    parts = ["a", "b.c", "@", ".", "-", "+", " ", "x@y.z", "10.0.0.1", "256", "1", "4111 1111 1111 1111", "(555)", "+1 555", "0100", "é", "٣", "\n", "\t", "_", "%"]  # made up
    found = 0
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        want = [(kind, m.start(), m.end()) for kind, (pattern, fits) in kinds.items() for m in re.finditer(pattern, text) if fits(m[0])]
        plain, every = pii.find_spans(text)
        assert plain == want and set(want) <= set(every), text
        found += len(want)
    assert found > 5000


def test_quality_counts_equal_brute_force(docs, rows):
    want = Counter()
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed] += 1
    report = quality.quality_report(docs).collect()
    assert Counter(tuple(r)[:7] for r in report) == want
    assert not any(r.kept and r.base_failed for r in report)
