"""Ready-made corpus jobs over a folder of tables, each a function of ``(spark, tables_dir)``.

``documents`` holds the texts, ``labels`` marks some of them for quality and toxicity,
``pages`` holds raw web pages and ``embeddings`` labelled vectors. Tokenizer files come
from the folder ``tokenizers``, by default the one that TOKENIZER_DIR names; it must be
found under the same path on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    byte_bpe, exact_dedup, packing, quality_rules, shards, simhash, source_audit, token_store, vector_links, whitening,
)
from tidemark.llm.labels import held_out
from tidemark.llm.main_text import main_text
from tidemark.llm.quality import fit_quality, quality_score
from tidemark.llm.toxicity import fit_toxicity, toxicity_scores
from tidemark.session import run_dir

# Documents below this quality are rejected, and documents from this toxicity on.
LEAST_QUALITY = 0.3
MOST_TOXICITY = 0.5
WORDS_FILE = "word_bpe_49k.json"
BYTES_FILE = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity (``score``, ``predicted``) and its two narrower categories."""
    documents = table(spark, tables_dir, "documents")
    chain = fit_toxicity(documents, table(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity_scores(chain).alias("scores"))
    toxic = F.col("scores.toxic")
    return scored.select(
        "doc_id",
        "held_out",
        toxic.alias("score"),
        (toxic >= MOST_TOXICITY).cast("int").alias("predicted"),
        "scores.first_kind",
        "scores.second_kind",
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which document of its group of equal texts stays."""
    return exact_dedup.find_copies(table(spark, tables_dir, "documents"))


def stored_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids to files and list what the files hold."""
    path = run_dir(spark, "tokens")
    documents = table(spark, tables_dir, "documents")
    token_store.write_tokens(documents, path, tokenizer_file(WORDS_FILE, tokenizers), end_id=2)
    return token_store.read_tokens(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score and whether it is good enough to keep."""
    documents = table(spark, tables_dir, "documents")
    net = fit_quality(documents, table(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", held_out().alias("held_out"), quality_score(net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), words=3, radius=3)


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to 40 shards whose row counts differ by one at most."""
    assigned = shards.assign_shards(table(spark, tables_dir, "documents"), shards=40)
    return assigned.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's number of near duplicates and its group."""
    return vector_links.near_vectors(table(spark, tables_dir, "embeddings"), cosine=0.93)


def extracted_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents' tokens packed into training sequences of 2,048 tokens."""
    packed = packing.pack_documents(
        table(spark, tables_dir, "documents"), tokenizer_file(WORDS_FILE, tokenizers), end_id=1
    )
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def byte_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    ranks = tokenizer_file(BYTES_FILE, tokenizers)
    encoded = byte_bpe.encode_documents(table(spark, tables_dir, "documents"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decoded("ids", ranks), 256).alias("decoded_sha256"),
    )


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's 32 leading components with a variance of 1."""
    return whitening.whiten(table(spark, tables_dir, "embeddings"), components=32)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's words are from its language's other sources, and its own words."""
    return source_audit.compare_sources(table(spark, tables_dir, "documents"), least_docs=10, top=10)


def ruled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements and failed quality rules, and whether the policy keeps it."""
    ledger = quality_rules.rule_ledger(table(spark, tables_dir, "documents"))
    policies = quality_rules.POLICIES
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(policies["base"])).alias("base_failed"),
        quality_rules.passes(policies["v1"]).alias("kept"),
        "failures",
    )
