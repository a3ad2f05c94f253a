"""From raw documents to packed training sequences, stage by stage.

Each stage is a function (spark, docs, data_dir) -> DataFrame.  ``run`` writes
each stage's result below the shared checkpoint folder and reads it back for
the next one, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from redeemkit.llm.exact_dedup import drop_exact_duplicates
from redeemkit.llm.packing import pack_documents
from redeemkit.llm.quality import keep_good_documents, train_quality_model
from redeemkit.llm.simhash import drop_near_duplicates
from redeemkit.llm.texts import read_texts
from redeemkit.llm.toxicity import drop_toxic_documents, train_toxicity_scorer
from redeemkit.session import shared_path


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are good enough to train on, judged by rated documents."""
    return keep_good_documents(docs, train_quality_model(docs, read_texts(spark, data_dir, "labels")))


def harmless_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't toxic, judged by labelled documents."""
    return drop_toxic_documents(docs, train_toxicity_scorer(docs, read_texts(spark, data_dir, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def different_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each piece of each document in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("toxicity", harmless_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", different_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    folder = f"{shared_path(spark, 'corpus_pipeline', data_dir)}/{uuid.uuid4().hex}"
    docs = read_texts(spark, data_dir)
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
