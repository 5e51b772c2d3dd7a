"""Near-duplicate texts by SimHash fingerprints and covering hash tables.

Each table compares fingerprints under one bit mask. The masks are built so that
any few differing bits are all left out by at least one of them, so every pair
within the radius meets in some table: no near pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.session import materialize

BITS = 64
# Shingles whose hashes are counted at once, which bounds the memory of very long texts.
_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """The SimHash of a text's shingles of ``words`` words, as a signed 64-bit integer.

    A-Z are lower-cased and words are separated by ASCII white space. A bit is set
    if over half of all shingle hashes, repeats included, have it set. A text of
    fewer words is one shingle; null and texts without words give zero.
    """
    joined = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.append(gaps, len(joined))[min(words, len(starts)) - 1 :]
    starts = starts[: len(ends)]
    digest, counts = xxhash.xxh64_digest, np.zeros(BITS, np.int64)
    for at in range(0, len(ends), _AT_ONCE):
        spans = zip(starts[at : at + _AT_ONCE].tolist(), ends[at : at + _AT_ONCE].tolist())
        hashes = b"".join([digest(joined[start:end], seed) for start, end in spans])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends)).view(">i8")[0])


def covering_masks(radius: int) -> list[int]:
    """Bit masks, as signed integers, of which one hides any ``radius`` bits or fewer.

    Every bit position carries a non-zero vector of ``radius + 1`` binary digits,
    and there is a mask for each such vector: it keeps the positions whose vector
    has an odd overlap with its own. Vectors at ``radius`` positions leave at least
    one vector with an even overlap to all of them, and its mask hides them all.
    """
    vectors = range(1, 1 << (radius + 1))
    carried = [vectors[bit % len(vectors)] for bit in range(BITS)]
    masks = [sum(((v & c).bit_count() & 1) << bit for bit, c in enumerate(carried)) for v in vectors]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def differing_bits(prints: np.ndarray) -> np.ndarray:
    """How many bits differ between every two of some signed 64-bit fingerprints."""
    prints = prints.view(np.uint64)  # of signed numbers, numpy counts the bits of the absolute value
    return np.bitwise_count(prints[:, None] ^ prints)


def star_links(linked: np.ndarray) -> np.ndarray:
    """For each member of a group, the first member it reaches by the given links."""
    i, j = np.nonzero(linked)
    first = np.arange(len(linked))
    while True:
        least = first.copy()
        np.minimum.at(least, i, first[j])
        least = least[least]
        if (least == first).all():
            return first
        first = least


def near_pairs(prints: DataFrame, radius: int, block: int = 1024) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``radius`` bits.

    ``prints`` holds distinct values in ``print``. Of each group of fingerprints
    that agree under a mask, only as many links are returned as connect it. Groups
    over ``block`` members are split into blocks, and each two blocks are compared
    in a task of their own, so no task holds more than about two blocks.
    """
    masks = F.array(*[
        F.struct(F.lit(number).alias("table"), F.col("print").bitwiseAND(F.lit(mask)).alias("bits"))
        for number, mask in enumerate(covering_masks(radius))
    ])
    tables = prints.select("print", F.explode(masks).alias("bucket")).select("print", "bucket.*")
    buckets = materialize(
        tables.groupBy("table", "bits")
        .agg(F.count("*").alias("n"), F.min("print").alias("a"), F.max("print").alias("b"))
        .where("n > 1")
    )
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
    twos = buckets.where("n = 2").where(near).select("a", "b")

    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    groups = (
        tables.join(buckets.where("n > 2").select("table", "bits", blocks.alias("blocks")), ["table", "bits"])
        .select("*", own.alias("own"), other.alias("other"))
        .where("blocks = 1 or own != other")
        .groupBy("table", "bits", F.least("own", "other"), F.greatest("own", "other"))
        .agg(F.collect_list("print").alias("prints"))
        .select("prints")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for group in batch.column(0):
                prints = np.sort(group.values.to_numpy())
                first = star_links(differing_bits(prints) <= radius)
                tied = first != np.arange(len(prints))
                a.append(prints[first[tied]])
                b.append(prints[tied])
            if a:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"]
                )

    return twos.unionByName(groups.mapInArrow(link, "a long, b long"))


def near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    words: int = 3,
    radius: int = 3,
) -> DataFrame:
    """Group documents whose fingerprints link up at ``radius`` bits or fewer.

    Returns one row per input row: the key under its own name, ``fingerprint`` (16
    lowercase hex digits) and ``component_id``, the smallest key of the group.

    Null and empty texts share the fingerprint zero, which links like any other.
    Null keys are passed over when the smallest key is sought; a group without any
    key has a null ``component_id``. Repeated rows stay repeated. An empty table
    gives an empty result, and other columns are ignored.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(value.as_py(), words) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "print"])

    kind = documents.schema[key].dataType.simpleString()
    rows = materialize(documents.select(key, text).mapInArrow(hashed, f"id {kind}, print long"))
    prints = materialize(rows.groupBy("print").agg(F.min("id").alias("first")))
    roots = connected_components(near_pairs(prints.select("print"), radius))
    rooted = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print")
    )
    components = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(components, "root").select("print", "component_id")
    return rows.join(named, "print").select(
        F.col("id").alias(key),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def keep_first(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, radius: int = 3) -> DataFrame:
    """The documents with one left of each near-duplicate group, columns unchanged.

    The document with the group's smallest key stays. Rows that share a key count as
    one document, and rows without a key stay.
    """
    groups = near_duplicates(documents, key, text, words, radius)
    stays = F.max(F.col(key) == F.col("component_id")).alias("stays")
    gone = groups.groupBy(key).agg(stays).where("not stays").select(key)
    return documents.join(gone, key, "left_anti")
