"""Prepare a text corpus for training, stage by stage.

``STAGES`` names the stages in order.  Each takes ``(spark, docs, data_dir)`` and returns a
DataFrame that is written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import read_corpus
from tarmac.llm.packing import default_tokenizer, pack_documents
from tarmac.llm.personal import masked
from tarmac.llm.quality import keep_good
from tarmac.llm.repeats import cut_repeated
from tarmac.llm.simhash import one_per_group
from tarmac.session import work_dir

#: Passages of over 50 words are cut where they occur elsewhere too; they are sought by runs of so many words.
PASSAGE_WORDS, GRAM_WORDS = 51, 16


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_per_group(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of over 50 words out of every text that also occur elsewhere."""
    return with_text(cut_repeated(docs, PASSAGE_WORDS, GRAM_WORDS, words=True), F.col("text"))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data in every text."""
    return with_text(docs, masked(F.col("text")))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return pack_documents(docs, default_tokenizer())


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """The documents with another text and its length."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else changed


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_text", repeated_text),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; the result of the last one."""
    docs = read_corpus(spark, data_dir)
    folder = work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
