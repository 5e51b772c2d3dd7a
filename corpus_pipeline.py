"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the
stage before it kept. Its result is written as Parquet and read again for the next one,
so a lost executor costs no more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import jobs
from tidemark.llm.exact_dedup import drop_copies
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import fit_quality, quality_score
from tidemark.llm.simhash import keep_first
from tidemark.llm.toxicity import fit_toxicity, toxicity_scores
from tidemark.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    net = fit_quality(docs, jobs.table(spark, tables_dir, "labels"))
    return docs.where(quality_score(net) >= jobs.LEAST_QUALITY)


def keep_civil(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    chain = fit_toxicity(docs, jobs.table(spark, tables_dir, "labels"))
    return docs.where(toxicity_scores(chain)["toxic"] < jobs.MOST_TOXICITY)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_first(docs, words=3, radius=3)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining documents' tokens in sequences of 2,048."""
    return pack_documents(docs, jobs.tokenizer_file(jobs.WORDS_FILE), end_id=1)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("exact copies", keep_distinct),
    ("near copies", keep_dissimilar),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = jobs.table(spark, tables_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
