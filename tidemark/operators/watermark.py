"""Event time and lateness of records under a bounded-delay watermark.

Records are taken in arrival order. A record's watermark is the greatest
event time among the records before it, minus the delay; a record is late
when its event time is below that watermark. NULL event times are never
late and never raise the watermark.

A running maximum over a global order is computed in two distributed steps
instead of one single-partition window. The arrival times are cut into
ranges at approximate quantiles, so that the ranges hold similar numbers of
records; each range computes its own running maximum, and the maxima of the
earlier ranges (one row per range, a table bounded by the range count) are
broadcast back and combined. A record's range is a pure function of its
arrival time, so re-running a task or a branch of the plan gives the same
answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _range_of(micros, bounds: list[int]):
    """Index of the range holding ``micros``: the number of bounds at or below it.

    The bounds are kept in slots of equal width. A record's slot follows by arithmetic and
    only the bounds in it are compared, so the number of ranges does not add to the cost.
    """
    if not bounds:
        return F.lit(0)
    width = (bounds[-1] - bounds[0]) // len(bounds) + 1
    slots: list[list[int]] = [[] for _ in bounds]
    for bound in bounds:
        slots[(bound - bounds[0]) // width].append(bound)
    below = [sum(map(len, slots[:at])) for at in range(len(slots))]
    held = F.array(*[F.array(*map(F.lit, slot)).cast("array<bigint>") for slot in slots])
    past = micros - F.lit(bounds[0])
    slot = F.least(F.greatest((past - F.pmod(past, F.lit(width))) / width, F.lit(0)), F.lit(len(slots) - 1)).cast("int")
    return F.get(F.array(*map(F.lit, below)), slot) + F.size(F.filter(F.get(held, slot), lambda bound: bound <= micros))


def lateness(
    records: DataFrame,
    order: Sequence[str],
    event_time: str = "event_time",
    delay_seconds: float = 1.0,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``watermark`` (TIMESTAMP) and ``late`` (BOOLEAN) columns.

    ``order`` names the columns of the arrival order; its first column must
    be a timestamp, for example ``["timestamp", "topic", "partition",
    "offset"]``. Batch input only.
    """
    spark = records.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    arrival = F.unix_micros(F.col(order[0]))
    probs = [i / n for i in range(1, n)]
    quantiles = records.select(arrival.alias("_t")).approxQuantile("_t", probs, 0.001) if probs else []
    bounds = sorted({int(q) for q in quantiles})
    ranged = records.withColumn("_range", _range_of(arrival, bounds))
    before = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_max", F.max(event_time).over(before))
    per_range = ranged.groupBy("_range").agg(F.max(event_time).alias("_range_max"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_range.select("_range", F.max("_range_max").over(earlier).alias("_prefix_max"))
    combined = local.join(F.broadcast(prefix), "_range", "left")
    high = F.greatest(F.col("_local_max"), F.col("_prefix_max"))
    micros = int(round(delay_seconds * 1_000_000))
    watermark = F.timestamp_add("MICROSECOND", F.lit(-micros), high)
    return (
        combined.withColumn("watermark", watermark)
        .withColumn("late", F.coalesce(F.col(event_time) < F.col("watermark"), F.lit(False)))
        .drop("_range", "_local_max", "_prefix_max")
    )
