"""A dimension table that is read from its database again while a stream job runs.

Whatever a micro-batch looks up is saved before it is used and tied to the batch's id.
So a batch that is run again after a failure sees the rows that it saw at first, and
rows written earlier are never revised.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import dimension
from tidemark.streaming import sinks


class LiveDimension:
    """The dimension as a lookup job sees it, at most ``ttl_seconds`` old.

    ``read(facts)`` returns the rows to look facts up in. With a cache period it must
    return the whole table, since later batches look their facts up in it as well;
    with ``ttl_seconds=0`` every batch has a read of its own, which may be limited to
    the keys of its facts. What is read is kept under ``folder``.
    """

    def __init__(
        self,
        read: Callable[[DataFrame], DataFrame],
        folder: str,
        ttl_seconds: float = 600,
        clock: Callable[[], float] = time.time,
    ):
        self._read, self._folder, self._ttl, self._clock = read, folder, ttl_seconds, clock
        self._saved: tuple[str, float] | None = None

    def _version(self, facts: DataFrame) -> str:
        now = self._clock()
        if self._saved is None or now >= self._saved[1] + self._ttl:
            path = f"{self._folder}/version-{uuid.uuid4().hex}"
            self._read(facts).write.parquet(path)
            self._saved = path, now
        return self._saved[0]

    def for_batch(self, facts: DataFrame, batch_id: int) -> DataFrame:
        """The rows that this micro-batch looks its facts up in, the same however often it is run."""
        spark = facts.sparkSession
        path = sinks.pinned(spark, f"{self._folder}/batch-{batch_id}", lambda: self._version(facts))
        return spark.read.parquet(path)


def next_versions(versions: DataFrame | None, current: DataFrame, read_at) -> DataFrame:
    """The history of a dimension after one more read.

    ``versions`` has the dimension's columns, ``valid_from`` (the first read that showed
    the row, NULL for the first of all) and ``valid_to`` (the read that no longer did,
    NULL while it is shown). ``current`` holds what the table shows at ``read_at``.
    """
    if versions is None:
        empty = F.lit(None).cast("timestamp")
        return current.select("*", empty.alias("valid_from"), empty.alias("valid_to"))
    at, columns = F.lit(read_at).cast("timestamp"), current.columns
    shown = versions.where("valid_to is null")
    old = shown.select(F.col("id").alias("key"), F.struct(*columns).alias("old"), "valid_from")
    new = current.select(F.col("id").alias("key"), F.struct(*columns).alias("new"))
    same = F.col("old").eqNullSafe(F.col("new"))
    nothing = F.lit(None).cast("timestamp")
    runs = F.array(
        F.when(
            F.col("old").isNotNull(),
            F.struct(F.col("old").alias("row"), "valid_from", F.when(~same, at).alias("valid_to")),
        ),
        F.when(
            F.col("new").isNotNull() & ~same,
            F.struct(F.col("new").alias("row"), at.alias("valid_from"), nothing.alias("valid_to")),
        ),
    )
    turned = old.join(new, "key", "full").select(F.explode(runs).alias("run")).where("run is not null")
    return versions.where("valid_to is not null").unionByName(
        turned.select("run.row.*", "run.valid_from", "run.valid_to")
    )


def record_versions(
    spark: SparkSession,
    read: Callable[[], DataFrame],
    folder: str,
    reads: int,
    period_seconds: float = dimension.TEN_MINUTES_MICROS / 1_000_000,
    clock: Callable[[], float] = time.time,
    wait: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Read a database table ``reads`` times and keep every version that the reads show.

    The first read is made at once and the others at multiples of the period. The history
    is saved under ``folder`` after each read, one folder for each; the last is returned.
    """
    versions = None
    for number in range(reads):
        at = None
        if number:
            due = (clock() // period_seconds + 1) * period_seconds
            wait(max(0.0, due - clock()))
            at = F.timestamp_micros(F.lit(round(due * 1_000_000)))
        path = f"{folder}/read-{number}-{uuid.uuid4().hex}"
        next_versions(versions, read(), at).write.parquet(path)
        versions = spark.read.parquet(path)
    return versions
