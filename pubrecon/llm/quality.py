"""Quality rules: repetition and length, then divergence from language references.

A text's characters fall into classes (small letters, capitals, digits, blanks, punctuation,
symbols), and its common words form a second histogram. Which words are common is counted in the
corpus itself, for each language. Prose of one language has much the same shares in both, whatever
the topic. A document is kept if, for at least one language of the corpus, the Jensen-Shannon
distance of either histogram to that language's average stays within a limit. Short texts have few
words to count, so the limits widen as texts get shorter. A text without any common word is judged
by its characters alone, unless its own language has common words that it should have used.

Histograms are stored once, and the references are averages of them. Everything is a Spark SQL expression; the rows never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubrecon.llm.staging import Stage
from pubrecon.llm.text import WORD_CHAR

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Limits on the squared Jensen-Shannon distance (in bits): a base, and an allowance divided by the word count.
CHAR_LIMIT, CHAR_ALLOWANCE = 0.03, 3.0
WORD_LIMIT, WORD_ALLOWANCE = 0.35, 15.0
#: A word is common if it makes up at least this share of a language's words, so no language has more than 400.
COMMON_SHARE = 1 / 400

#: What to delete from the marks of a text (all but small letters and blanks) to leave one class of characters.
CLASSES = {
    "capital": "[^A-Z]+",
    "digit": "[^0-9]+",
    "stop": r"""[^.,;:!?'"()-]+""",
    "symbol": r"""[^#-&*+/<->@\[-`{-~]+""",
}


def common_words(docs: DataFrame) -> list[str]:
    """The common words of every value of ``lang``, in small letters.

    All words of all documents are counted; only the common ones reach the Spark driver.
    """
    words = docs.where("lang is not null").select("lang", F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word")).where("word != ''")
    counts = Stage(docs.sparkSession, "words").put(words.groupBy("lang", "word").count())
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    common = counts.join(F.broadcast(totals), "lang").where((F.col("count") >= COMMON_SHARE * F.col("total")) & F.col("word").rlike(r"^[\p{L}\p{M}]+$"))
    return sorted(r.word for r in common.select("word").distinct().collect())


def histograms(docs: DataFrame, common: list[str]) -> DataFrame:
    """Adds ``words``, ``n_words``, ``n_blanks``, ``marks`` (all but small letters and blanks), ``char_shares`` by class and ``word_shares``.

    ``word_shares`` lists the words of the text that are in ``common``, each with its share among them.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # listing the spellings spares lower-casing every word of the text
    spellings = ", ".join(f"'{w}'" for w in dict.fromkeys(form for w in common for form in (w, w.capitalize(), w.upper())))
    out = docs.withColumns({
        "words": F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""),
        "other_chars": F.regexp_replace(text, r"[a-z\x{80}-\x{10FFFF}]+", ""),
        "text_size": F.greatest(F.length(text), F.lit(1)),
    })
    out = out.withColumn("marks", F.regexp_replace("other_chars", r"[\x20\x09-\x0D]+", ""))
    kept = [F.length(F.regexp_replace("marks", others, "")) for others in CLASSES.values()]
    out = out.withColumn("n_blanks", F.length("other_chars") - F.length("marks")).withColumns({
        "n_words": F.size("words").cast("long"),
        "class_counts": F.array(F.col("text_size") - F.length("other_chars"), F.col("n_blanks"), *kept),
        "common": F.expr(f"sort_array(transform(filter(words, w -> w in ({spellings or 'null'})), w -> lower(w)))"),
    })
    # equal words stand together, so the length of a run is a word's count
    out = out.withColumn("runs", F.expr("filter(sequence(0, size(common)), i -> i = size(common) or i = 0 or common[i] != common[i - 1])"))
    return out.withColumns({
        "char_shares": F.expr("transform(class_counts, c -> double(c) / text_size)"),
        "word_shares": F.expr("transform(slice(runs, 1, size(runs) - 1), (s, i) -> struct(common[s] as word, double(runs[i + 1] - s) / size(common) as share))"),
    }).drop("class_counts", "common", "runs", "text_size", "other_chars")


def language_references(measured: DataFrame) -> DataFrame:
    """The average histograms of each language's documents of ``MIN_WORDS`` words or more.

    ``measured`` comes from ``measure``. One row for every value of ``lang``: ``ref_lang``, ``ref_chars``
    and ``ref_words``, a map from each common word to its share.
    """
    known = measured.where(F.col("lang").isNotNull() & (F.col("n_words") >= MIN_WORDS))
    shares = F.expr("concat(transform(char_shares, (c, i) -> struct(string(i) as name, c as share)), transform(word_shares, w -> struct(w.word as name, w.share as share)))")
    totals = known.select("lang", F.explode(shares).alias("s")).groupBy("lang", "s.name").agg(F.sum("s.share").alias("total"))
    # the classes of characters are named by their numbers, which are no words
    out = totals.groupBy(F.col("lang").alias("ref_lang")).agg(
        F.expr("transform(sort_array(collect_list(struct(int(name) as i, total)) filter (where name rlike '^[0-9]$')), c -> c.total)").alias("chars"),
        F.expr("collect_list(struct(name, total)) filter (where name not rlike '^[0-9]$')").alias("words"),
    )
    return out.select(
        "ref_lang",
        F.expr("transform(chars, c -> c / aggregate(chars, 0D, (a, x) -> a + x))").alias("ref_chars"),
        F.expr("map_from_entries(transform(words, w -> struct(w.name, w.total / aggregate(words, 0D, (a, x) -> a + x.total))))").alias("ref_words"),
    )


def like_reference() -> str:
    """SQL condition: the Jensen-Shannon divergences (0 to 1) of a row's two histograms from those of a reference are within the limits."""
    part = "(if(p > 0, p * log2(2 * p / (p + q)), 0D) + if(q > 0, q * log2(2 * q / (p + q)), 0D)) / 2"
    of_word = re.sub(r"\b[pq]\b", r"x.\g<0>", part)
    # a reference word that the text lacks adds half its share, so start from that and correct for the words present
    return f"""aggregate(zip_with(char_shares, ref_chars, (p, q) -> {part}), 0D, (a, x) -> a + x) <= {CHAR_LIMIT} + {CHAR_ALLOWANCE} / n_words
        and if(size(word_shares) = 0, if(lang is null or (lang = ref_lang and size(ref_words) = 0), 0D, 1D), aggregate(
            transform(word_shares, w -> struct(w.share as p, coalesce(element_at(ref_words, w.word), 0D) as q)),
            0.5D, (a, x) -> a + {of_word} - x.q / 2)) <= {WORD_LIMIT} + {WORD_ALLOWANCE} / n_words"""


def measure(docs: DataFrame, common: list[str]) -> DataFrame:
    """Replaces ``text`` by its counts, ``base_failed`` and both histograms.

    Null texts have no words and fail. Columns of ``docs`` named like an added one are replaced.
    """
    out = histograms(docs, common).withColumns({
        "hashes": F.expr("if(n_words > 2, transform(sequence(1, greatest(size(words) - 2, 1)), i -> xxhash64(words[i - 1], words[i], words[i + 1])), null)"),
        "lines": F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(WORD_CHAR)),
    })
    # most texts repeat no window and need no sorting
    out = out.withColumn("windows", F.expr("if(size(array_distinct(hashes)) < size(hashes), sort_array(transform(hashes, (h, i) -> struct(h as hash, i + 1 as at))), null)"))
    out = out.withColumns({
        "repeated": F.expr("filter(windows, (w, i) -> (i > 0 and windows[i - 1].hash = w.hash) or (i < size(windows) - 1 and windows[i + 1].hash = w.hash))"),
        "word_chars": F.coalesce(F.length("text") - F.col("n_blanks"), F.lit(0)).cast("long"),
        "n_symbols": F.length(F.regexp_replace("marks", "[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
    })
    out = out.withColumn("n_repeat_words", F.expr("coalesce(size(array_distinct(flatten(transform(repeated, w -> array(w.at, w.at + 1, w.at + 2))))), 0)").cast("long"))
    out = out.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return out.drop("text", "words", "marks", "n_blanks", "hashes", "windows", "lines", "repeated")


def judge(measured: DataFrame, references: DataFrame) -> DataFrame:
    """Adds ``kept`` to the rows of ``measure``.

    A document is compared with its own language first, and with all others only if it is unlike that.
    Without a reference (no ``lang`` anywhere) only the base rules count.
    """
    if references.isEmpty():
        return measured.withColumn("kept", ~F.col("base_failed"))
    own = measured.join(F.broadcast(references), F.col("lang") == F.col("ref_lang"), "left")
    own = own.withColumn("like_own", F.expr(f"not base_failed and ref_lang is not null and {like_reference()}")).drop(*references.columns)
    return measured.sparkSession.sql(
        f"select *, like_own or exists(select 1 from {{others}} where not like_own and not base_failed and {like_reference()}) as kept from {{own}}", own=own, others=references
    ).drop("like_own")


RESULT = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]


def quality_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` for every row."""
    stage = Stage(docs.sparkSession, "quality")
    measured = stage.put(measure(docs.select("doc_id", "text", "lang"), common_words(docs)))
    return judge(measured, stage.put(language_references(measured))).select("doc_id", *RESULT)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their columns as they are.

    Only the histograms are stored for the references. The texts are measured again for the verdict:
    storing whole rows as well took a gigabyte more of an executor's memory.
    """
    common = common_words(docs)
    shares = measure(docs.select("text", "lang"), common).select("lang", "n_words", "char_shares", "word_shares")
    stage = Stage(docs.sparkSession, "quality")
    references = stage.put(language_references(stage.put(shares)))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text", "lang")
    # the partition number keeps Spark from computing all of this once more inside the filter
    judged = judge(measure(rows, common), references).withColumn("kept", F.col("kept") & (F.spark_partition_id() >= 0))
    return judged.where("kept").select("row.*")
