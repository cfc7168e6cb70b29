"""Prepares a table of documents for training: filter, deduplicate, mask, mix and encode.

Each stage takes the documents that the one before it left, as a table with the columns of the
input, and works on all of them. ``run`` writes every stage's result to the shared folder named by
``spark.checkpoint.dir`` and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pubrecon.llm import bpe, jaccard, mixing, pii, quality
from pubrecon.llm.staging import Stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that are too short, repeat themselves, or look unlike prose."""
    return quality.keep_good(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keeps the document with the smallest id."""
    return jaccard.keep_one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces email addresses, IP addresses, card and phone numbers by their kind."""
    return pii.mask_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source's documents as often as its weight asks; a document may come up to three times."""
    return mixing.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids of the vocabulary in the folder named by ``TOKENIZER_DIR``, in place of the text."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).drop("text")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_similar),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the table ``documents`` of ``sf_dir``."""
    written = Stage(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written.put(stage(spark, docs, sf_dir))
    return docs
