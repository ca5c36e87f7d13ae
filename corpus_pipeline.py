"""Prepare a corpus for training: from raw documents to token ids, in five stages.

Each stage reads what the one before it has kept. ``run`` writes every stage's result as Parquet, so a
lost executor costs one stage at most. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.encoding import encode
from carelake.llm.exact_dedup import exact_duplicates
from carelake.llm.mixing import fit_mix, labelled_languages, mixed
from carelake.llm.ngram_join import near_duplicates
from carelake.llm.tables import in_training_part, read, settled
from carelake.llm.toxicity import score_toxicity
from carelake.plans.workspace import new_run_dir


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id is not among the rejected ones; a null id is never rejected."""
    return docs.join(settled(rejected.select("doc_id")), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score accepts."""
    labels = read(spark, sf_dir, "labels").where(in_training_part("doc_id"))
    return _without(docs, score_toxicity(docs, labels).where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return _without(docs, exact_duplicates(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that of the smallest id."""
    return _without(docs, near_duplicates(docs).where("doc_id != component_id"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that the tokens of each language meet their weight."""
    labels = read(spark, sf_dir, "labels").select("doc_id")
    languages = labelled_languages(docs, labels).withColumnRenamed("doc_id", "id")
    mix, _ = fit_mix(docs.select(F.col("doc_id").alias("id"), "text"), languages)
    return mixed(docs, mix)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing to target weights", mix_languages),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    folder = new_run_dir(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
