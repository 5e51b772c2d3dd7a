"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``root``.

    ``links`` holds two columns of node ids, in any order and with repeats. Nodes
    without a link to another node are left out.

    Each turn first ties every node's larger neighbours to its least neighbour and
    then ties all its smaller neighbours to the least of them, until nothing
    changes; every component is then a star around its least node. The number of
    links never grows, and no node's neighbours are gathered in one place.
    """
    a, b = (F.col(name) for name in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    edges = materialize(links.distinct())
    state = _checksum(edges)
    while state[0]:
        turned = edges.select(F.col("root").alias("node"), F.col("node").alias("root"))
        both = edges.unionByName(turned)
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        larger = both.where("root > node").join(least, "node")
        larger = larger.select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        tied = larger.join(least, "node").where("root > least")
        tied = tied.select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = materialize(tied.unionByName(least.withColumnRenamed("least", "root")).distinct())
        before, state = state, _checksum(edges)
        if state == before:
            break
    return edges


def _checksum(edges: DataFrame) -> tuple:
    hashed = F.xxhash64("node", "root").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(hashed)).first())
