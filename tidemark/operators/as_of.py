"""Joins with the one row in force at an instant, instead of with every row of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import times
from tidemark.operators import joins


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    ties: Sequence[str],
) -> DataFrame:
    """Join each left row with the latest right row of its key at or before its time.

    Of right rows with the same time, the one with the greatest ``ties`` columns
    counts; those columns are not part of the output, which has ``SELECT *`` naming.
    Rows with a NULL key or time, and left rows without a match, are left out.

    Each hour of a key is scanned on its own, starting from the last row of the hours
    before it, so the rows of a hot key are spread over many tasks. Both inputs are
    read twice.
    """
    values = [c for c in right.columns if c not in ties]
    names = joins.star_names(left.columns, values)
    usable = F.col("_key").isNotNull() & F.col("_at").isNotNull()
    rows = left.select(
        F.col(left_key).alias("_key"),
        joins.time_of(left, left_time).alias("_at"),
        F.struct(*left.columns).alias("_left"),
    )
    rows = rows.where(usable).withColumn("_hour", times.hour_of(F.col("_at")))
    images = right.select(
        F.col(right_key).alias("_key"),
        joins.time_of(right, right_time).alias("_at"),
        F.struct(*ties).alias("_tie"),
        F.struct(*[F.col(c).alias(name) for c, name in zip(values, names)]).alias("_right"),
    )
    images = images.where(usable).withColumn("_hour", times.hour_of(F.col("_at")))

    last = images.groupBy("_key", "_hour").agg(F.max_by("_right", F.struct("_at", "_tie")).alias("_right"))
    asked = rows.select("_key", "_hour").distinct().withColumn("_asked", F.lit(True))
    hours = Window.partitionBy("_key").orderBy("_hour", F.col("_asked").desc_nulls_last())
    carried = (
        asked.unionByName(last, allowMissingColumns=True)
        .withColumn("_right", F.last("_right", True).over(hours.rowsBetween(Window.unboundedPreceding, 0)))
        .where("_asked and _right is not null")
        .drop("_asked")
    )

    # A carried row has no time and comes first; an image comes before rows of its instant.
    in_hour = Window.partitionBy("_key", "_hour").orderBy("_at", F.col("_left").isNotNull(), "_tie")
    events = rows.unionByName(images, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    return (
        events.withColumn("_right", F.last("_right", True).over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
        .where("_left is not null and _right is not null")
        .select("_left.*", "_right.*")
    )
