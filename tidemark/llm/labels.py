"""Documents for training: samples, and labelled ones with a fixed fifth held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept for measuring accuracy and never trained on."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, values: tuple, rows: int, longest: int = 100_000
) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` documents whose label is one of ``values``.

    Documents are chosen by the hash of their ``doc_id``; held-out ones are left out, and
    so are chosen ones of over ``longest`` bytes, which bounds the sample's size.
    """
    chosen = (
        labels.where(F.col(label).isin(*values) & ~held_out())
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", F.col(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(rows)
    )
    found = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # The second limit holds where several documents share a doc_id.
    return found.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= longest).select("text", "label").limit(rows)


def hashed_sample(documents: DataFrame, rows: int, *columns: str) -> DataFrame:
    """About ``rows`` rows from all over a table, chosen by the hash of ``columns``."""
    count = documents.count()
    if count <= rows:
        return documents
    return documents.where(F.xxhash64(*columns) < F.lit(rows * 2**64 // count - 2**63))
