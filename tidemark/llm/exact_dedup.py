"""Exact deduplication of texts with a separate path for heavily repeated ones.

Texts are compared by the SHA-256 of their text with A-Z lower-cased. One text can
make up a large share of a corpus; grouping it by shuffle would send all its rows
to one task. So a Misra-Gries summary first names the digests that may be frequent,
an exact count confirms them, and the few confirmed ones are broadcast: their rows
are settled where they are. All other digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize


def normalized(text: str | Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null becomes empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    # lower() would also change other alphabets, and translate() is slower.
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def find_copies(
    documents: DataFrame, key: str = "doc_id", text: str = "text", support: float = 0.001
) -> DataFrame:
    """For every row, which row of its group of equal texts stays.

    Returns one row per input row: the key under its own name, ``keep_id`` (the
    key of the row that stays), ``group_size``, ``kept`` and ``text_sha256``.

    The row with the largest key stays; a null key ranks below all others, and of
    rows that share the largest key exactly one stays. Null texts count as empty.
    An empty table gives an empty result, and other columns are ignored. Digests
    held by over ``support`` of all rows are settled without a shuffle of their
    rows; at most ``1 / support`` digests can be that frequent.
    """
    rows = materialize(
        documents.select(
            F.struct(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row")).alias("id"),
            F.sha2(normalized(text), 256).alias("digest"),
        )
    )
    found = rows.stat.freqItems(["digest"], support).first()[0] or []
    settled = [F.max("id").alias("keep"), F.count("*").alias("group_size")]
    counted = rows.where(F.col("digest").isin(found)).groupBy("digest").agg(*settled)
    frequent = F.broadcast(counted.where(F.col("group_size") > support * rows.count()))
    rest = rows.join(frequent, "digest", "left_anti")
    return (
        rows.join(frequent, "digest")
        .unionByName(rest.join(rest.groupBy("digest").agg(*settled), "digest"))
        .select(
            F.col("id.key").alias(key),
            F.col("keep.key").alias("keep_id"),
            "group_size",
            (F.col("id.row") == F.col("keep.row")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def drop_copies(
    documents: DataFrame, key: str = "doc_id", text: str = "text", support: float = 0.001
) -> DataFrame:
    """The documents with one row left of each group of equal texts, columns unchanged.

    Odd rows are treated as in ``find_copies``; columns may have any names.
    """
    free = max([*map(len, documents.columns), 0]) * "_" + "_"
    kept = find_copies(documents, key, text, support).where("kept")
    kept = kept.select(F.col(key).alias(f"{free}key"), F.col("text_sha256").alias(f"{free}kept"))
    marked = documents.withColumn(f"{free}digest", F.sha2(normalized(text), 256))
    same = F.col(key).eqNullSafe(F.col(f"{free}key")) & (F.col(f"{free}digest") == F.col(f"{free}kept"))
    stays = marked.join(kept, same, "left_semi")
    if not documents.groupBy(key).agg(F.count("*").alias(f"{free}rows")).where(F.col(f"{free}rows") > 1).isEmpty():
        stays = stays.dropDuplicates([key, f"{free}digest"])
    return stays.drop(f"{free}digest")
