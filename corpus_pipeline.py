"""A document corpus made ready for training, in five stages.

Toxic documents go; of exact copies and of near copies one document stays;
personal data is masked; the rest is packed into sequences of tokens. Each
stage's result is written as Parquet to the shared folder and read again by the
next, so a lost executor repeats one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderstar.llm import exact_dedup, near_copies, packing, pii, toxicity
from orderstar.session import fresh_dir
from orderstar.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier, fitted to the corpus folder's labels, rejects."""
    network = toxicity.train_on(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, network)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_copies.drop_near_copies(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask emails, addresses, card, phone and account numbers."""
    return pii.mask(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every token of the remaining documents in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder; the packed pieces."""
    root = fresh_dir(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
