"""Even shards from a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many points on a ring of hash values, and a row belongs to the
first point at or after the hash of its key. A shard takes rows only up to its
capacity; the rest continue clockwise to the next shard with room. Rows that fit
stay where the ring puts them, so a change of the data moves few rows.

Only the counts per arc between two points are gathered (shards x points numbers).
From them follows which ranks of an arc go to which shard and at which slot.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ring(shards: int, points: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted positions of all virtual nodes and the shard that owns each."""
    names = [(shard, f"{shard}:{point}") for shard in range(shards) for point in range(points)]
    positions = np.array([xxhash.xxh64_intdigest(name) for _, name in names], "u8").view("i8")
    order = np.argsort(positions, kind="stable")
    return positions[order], np.array([shard for shard, _ in names])[order]


def place(counts: np.ndarray, owners: np.ndarray, capacity: np.ndarray) -> list[tuple]:
    """Spread the rows of all arcs over the shards without exceeding any capacity.

    Returns ``(arc, first_rank, end_rank, shard, first_slot)`` ranges: the rows of
    an arc with these ranks take consecutive slots of the shard.
    """
    filled = np.zeros_like(capacity)
    placed = np.zeros_like(counts)
    ranges = []

    def put(arc: int, shard: int) -> None:
        n = min(int(counts[arc] - placed[arc]), int(capacity[shard] - filled[shard]))
        if n > 0:
            ranges.append((arc, int(placed[arc]), int(placed[arc]) + n, int(shard), int(filled[shard])))
            placed[arc] += n
            filled[shard] += n

    for arc, shard in enumerate(owners):
        put(arc, shard)
    waiting: list[int] = []
    for arc in [*range(len(owners))] * 2:  # the second turn serves arcs whose way crosses zero
        for early in waiting:
            put(early, owners[arc])
        waiting = [early for early in waiting if placed[early] < counts[early]]
        if placed[arc] < counts[arc] and arc not in waiting:
            waiting.append(arc)
    return ranges


def assign_shards(
    documents: DataFrame,
    shards: int,
    key: str = "doc_id",
    text: str = "text",
    points: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Give every row a shard and a gapless slot in it.

    Returns per row the key under its own name, ``size`` (UTF-8 bytes of the text
    plus 16), ``text_crc32``, ``shard`` and ``slot``. Without ``slack`` the shards'
    row counts differ by one at most; with it a shard takes up to ``1 + slack``
    times the mean, and fewer rows leave the shard that the ring gives them.

    Null texts count as empty. Rows with the same key (or none) share
    one position, are counted one by one and overflow like any others. An empty table
    gives an empty result. Other columns are ignored.
    """
    positions, owners = ring(shards, points)

    @F.pandas_udf("int")
    def arc_of(position: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(positions, position.to_numpy()) % len(positions))

    content = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(
        F.col(key).alias("_key"),
        (F.octet_length(content) + F.lit(16).cast("long")).alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.xxhash64(key).alias("_position"),
    ).withColumn("_arc", arc_of("_position"))
    counts = np.zeros(len(positions), "i8")
    for arc, n in rows.groupBy("_arc").count().collect():
        counts[arc] = n
    total = int(counts.sum())
    if slack:
        capacity = np.full(shards, int(np.ceil(total * (1 + slack) / shards)))
    else:
        capacity = total // shards + (np.arange(shards) < total % shards)
    ranges = documents.sparkSession.createDataFrame(
        place(counts, owners, capacity),
        "_arc int, _first long, _end long, shard int, _slot long",
    )
    rank = F.row_number().over(
        Window.partitionBy("_arc").orderBy("_position", "_key", "text_crc32", "size")
    )
    ranked = rows.withColumn("_rank", (rank - 1).cast("long"))
    inside = (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    return ranked.join(
        F.broadcast(ranges), (ranked["_arc"] == ranges["_arc"]) & inside
    ).select(
        F.col("_key").alias(key),
        "size",
        "text_crc32",
        "shard",
        (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot"),
    )
