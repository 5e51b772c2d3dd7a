"""Near-duplicate vectors by counting collisions on many sorted projections.

Vectors of one label are projected on random directions. On each direction the
values are sorted, and a pair collides when one lies in a window around the other.
Close vectors collide on most directions and unrelated ones on few, so only pairs
with enough collisions are verified by their exact cosine. The count needed is set
from the wanted recall for pairs exactly at the threshold; closer pairs collide more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.simhash import star_links
from tidemark.session import materialize

# Half the width of a window, in standard deviations of a pair at the threshold.
REACH = 1.5


def needed_collisions(projections: int, recall: float) -> int:
    """The largest count that a pair at the threshold reaches with probability ``recall``."""
    p = math.erf(REACH / math.sqrt(2))
    chance, count = 0.0, 0
    while count < projections:
        chance += math.comb(projections, count) * p**count * (1 - p) ** (projections - count)
        if chance > 1 - recall:
            break
        count += 1
    return count


def collisions(a: np.ndarray, b: np.ndarray, half_width: float) -> np.ndarray:
    """For each row of ``a`` and of ``b``, on how many columns the values lie within the window."""
    counts = np.zeros((len(a), len(b)), np.uint8)
    for column in range(a.shape[1]):
        order = np.argsort(b[:, column])
        values, ranks = b[order, column], np.empty(len(b), np.uint16)
        ranks[order] = np.arange(len(b))
        first = np.searchsorted(values, a[:, column] - half_width).astype(np.uint16)
        end = np.searchsorted(values, a[:, column] + half_width, side="right").astype(np.uint16)
        # Ranks before the window wrap around to large numbers.
        counts += (ranks - first[:, None]) < (end - first)[:, None]
    return counts


def near_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    cosine: float = 0.93,
    projections: int = 24,
    recall: float = 0.999,
    block: int = 1024,
) -> DataFrame:
    """Links between vectors of the same label whose cosine is at least ``cosine``.

    Returns one row per input row: the key under its own name, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest key reachable by links, its
    own included) and ``kept`` (whether its key is that one).

    A vector links with nothing when its label is null, or when it is null, empty or
    zero or holds null, infinite or undefined numbers. Equal vectors are compared
    once and all counted. Null keys are passed over when the smallest key is sought;
    a group without any key has none. An empty table gives an empty result, and other
    columns are ignored.

    All pairs of a label are counted, in blocks of ``block`` distinct vectors, so no
    task holds more than two blocks; the work grows with the square of a label's
    distinct vectors.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col(label).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(
        F.col(key).alias("id"), F.when(usable, F.struct(F.col(label).alias("label"), F.col(vector).alias("vector"))).alias("value")
    )
    distinct = materialize(
        rows.where("value is not null")
        .groupBy("value")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .select("first", "copies", "value.*", F.monotonically_increasing_id().alias("node"))
    )
    labels = distinct.groupBy("label", F.size("vector").alias("width")).agg(
        F.ceil(F.count("*") / block).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = (
        distinct.withColumn("width", F.size("vector"))
        .join(labels, ["label", "width"])
        .select("*", own.alias("own"), other.alias("other"))
        .select(
            "label", "width", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
            "own", "node", "copies", "vector",
        )
    )
    needed = needed_collisions(projections, recall)

    def compare(group: pa.Table) -> pa.Table:
        nodes, copies = (group.column(name).to_numpy() for name in ("node", "copies"))
        unit = group.column("vector").combine_chunks().flatten().to_numpy().reshape(len(nodes), -1).astype(float)
        unit = unit / np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        directions = np.random.default_rng(7).normal(size=(unit.shape[1], projections))
        spots = (unit @ directions).astype(np.float32)
        distance = math.sqrt(2 - 2 * cosine)
        low = group.column("low")[0].as_py()
        side = group.column("own").to_numpy() == low
        a = np.flatnonzero(side)
        b = a if low == group.column("high")[0].as_py() else np.flatnonzero(~side)
        linked = np.zeros((len(nodes), len(nodes)), bool)
        if len(a) and len(b):
            i, j = np.nonzero(collisions(spots[a], spots[b], REACH * distance) >= needed)
            i, j = a[i], b[j]
            for at in range(0, len(i), 1 << 16):
                some, others = i[at : at + (1 << 16)], j[at : at + (1 << 16)]
                near = np.einsum("ij,ij->i", unit[some], unit[others]) >= cosine
                linked[some[near], others[near]] = linked[others[near], some[near]] = True
        np.fill_diagonal(linked, False)
        links = linked @ copies
        tied = np.flatnonzero(links)
        return pa.table({"node": nodes[tied], "links": links[tied], "to": nodes[star_links(linked)[tied]]})

    found = materialize(
        pairs.groupBy("label", "width", "low", "high").applyInArrow(compare, "node long, links long, to long")
    )
    roots = connected_components(found.select("node", "to"))
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = distinct.join(counted, "node", "left").join(roots, "node", "left")
    nodes = nodes.withColumn("root", F.coalesce("root", "node"))
    groups = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = nodes.join(groups, "root").select(
        F.struct("label", "vector").alias("value"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id",
    )
    alone = rows.where("value is null").select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")
    )
    return (
        rows.join(named, "value")
        .select("id", "n_links", "component_id")
        .unionByName(alone)
        .select(
            F.col("id").alias(key), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
        )
    )
