"""The corpus operators applied to whole tables of one folder, with their usual parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pubrecon.llm import bpe, html_text, jaccard, language, mixing, pii, quality, repeats, token_counts, token_links, vectors
from pubrecon.llm.text import id_remainder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mixing.mix_report(table(spark, sf_dir, "documents"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.quality_report(table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learns from two thirds of the documents; the rest is marked as held out."""
    return language.identify_languages(table(spark, sf_dir, "documents"), training=id_remainder("doc_id", 3) != 1)


def bpe_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encodes with the vocabulary ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``."""
    return bpe.encoding_digests(table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pii.pii_spans(table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return html_text.extract_pages(table(spark, sf_dir, "pages"))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links documents that share 80% or more of their five-word shingles."""
    return jaccard.similar_documents(table(spark, sf_dir, "documents"))


def similar_vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links embeddings with a cosine of 0.9 or more."""
    return vectors.near_duplicates(table(spark, sf_dir, "embeddings"))


def repeated_text_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Removes strings of 200 bytes that occur more than once."""
    return repeats.without_repeats(table(spark, sf_dir, "documents"))


def linked_token_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aligns the vocabularies ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` of the folder named by ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_links.linked_tokens(table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))[1]


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts tokens of the vocabulary ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``."""
    return token_counts.token_counts(table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
