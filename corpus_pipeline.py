"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written and read again before the next stage starts.  All but the last return the
columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.corpus import read_documents, written
from tributary.llm.decontamination import without_questions
from tributary.llm.packing import TOKENIZER, packed_sequences
from tributary.llm.personal_data import mask_personal_data
from tributary.llm.quality_rules import without_low_quality
from tributary.llm.simhash import without_near_copies
from tributary.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, which learn from the labelled ones."""
    return without_low_quality(docs, read_table(spark, tables_dir, "labels", ["doc_id", "quality"]))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return without_near_copies(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return without_questions(docs, read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))


def mask_people(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data masked, and their new lengths."""
    return mask_personal_data(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality rules", keep_good),
    ("near-copies", keep_one_copy),
    ("benchmark leaks", drop_leaks),
    ("personal data", mask_people),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the documents table."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
