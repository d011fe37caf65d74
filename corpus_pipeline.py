"""A training corpus from raw documents, in five stages.

Every stage reads all that the stage before it kept, and its result is written
before the next one starts, so a lost executor costs at most the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.common import read_table, vocabulary_path
from ledgerlight.llm.ngram_join import keep_one_of_each_group
from ledgerlight.llm.quality_rules import keep_good_documents
from ledgerlight.llm.secret_scan import redact_documents
from ledgerlight.llm.source_mix import apply_mix
from ledgerlight.llm.word_lexicon import round_trip
from ledgerlight.session import new_work_path


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their secrets replaced."""
    return redact_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them, sources weighing 3, 1, 2 in turn."""
    return apply_mix(docs, [3, 1, 2])


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return round_trip(docs, vocabulary_path("word_bpe_49k.json"))


STAGES = [("quality", quality), ("near_duplicates", near_duplicates), ("secrets", secrets), ("mix", mix), ("tokens", tokens)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``; each stage's result stays in the shared folder."""
    docs, folder = read_table(spark, data_dir, "documents"), new_work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
