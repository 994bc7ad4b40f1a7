"""Prepare a corpus for training, stage by stage.

Each stage takes a session, the documents its predecessor kept and the folder of tables, and
works on all of them. ``run`` stores every stage's result on shared storage, so that a lost
executor costs a stage no more than re-reading files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import decontamination, exact_dedup, language, near_duplicates, packing
from tidewater.session import configure, work_dir
from tidewater.sources.tables import materialize, read_table


def keep_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a language: null texts, texts without any letter, encoded data."""
    configure(spark)
    return language.drop_encoded(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each text, whatever the case of its ASCII letters."""
    configure(spark)
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each class of texts that share 80 % of their five-word shingles."""
    configure(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    configure(spark)
    return decontamination.remove_contaminated(docs, read_table(spark, tables, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token sequences of 2048 ids, one row per piece of a document."""
    configure(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", keep_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; the packed sequences."""
    configure(spark)
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables), f"{folder}/{name}")
    return docs
