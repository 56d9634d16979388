"""Clean a text corpus and mix it for training, stage by stage.

Each stage takes the documents its predecessor kept.  Its result is written as
Parquet under the shared folder and read again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnflow.llm import decontaminate, jaccard, mixing, passages, toxicity
from returnflow.session import materialize

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below ``TOXIC_FROM``; all labels serve to learn."""
    model = toxicity.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    toxic = toxicity.score_toxicity(docs, model).where(F.col("score") >= TOXIC_FROM)
    return docs.join(toxic.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    groups = jaccard.jaccard_components(docs)
    others = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that an earlier place already has."""
    cut = passages.remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    leaks = decontaminate.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in the mix, with the words it takes of each; over ``size`` means repeats."""
    taken = mixing.mix_sources(docs).drop("source").where("taken > 0")
    return docs.join(taken, "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``.

    A document without ``doc_id`` passes the filters, but the mix can't take it.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
