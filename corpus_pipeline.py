"""A corpus pipeline: from raw documents to token ids for training.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written before the
next stage reads it. ``folder`` holds the tables that stages consult besides the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from leadsmith.llm import exact_dedup, near_copies, source_mixing, toxicity, word_encoding
from leadsmith.llm.tables import keep
from leadsmith.llm.vocabulary import MULTILINGUAL, read_ranks, tokenizer_folder
from leadsmith.sources.tables import read_raw


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier learned from the ``labels`` table finds toxic."""
    return toxicity.drop_toxic(docs, read_raw(spark, folder, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw the parts of documents that make up the mix of sources."""
    return source_mixing.mixed_texts(docs, source_mixing.plan_mix(docs)).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every part. Small groups of documents, as a task holds the ids of a group."""
    return word_encoding.encode(docs, read_ranks(os.path.join(tokenizer_folder(), MULTILINGUAL)), group_words=300_000)


STAGES = [
    ("remove toxic documents", remove_toxic),
    ("remove exact copies", remove_copies),
    ("remove near copies", remove_near_copies),
    ("mix sources", mix_sources),
    ("encode", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read_raw(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), "corpus-stage")
    return docs
