"""Replay archived topic dumps as a file stream.

Landing a dump writes its records as Parquet files in arrival order, so that
a file stream with ``maxFilesPerTrigger`` consumes them over several
micro-batches, as a consumer would read the live topics. Landing part of a
dump and then the rest lets a stopped query resume on new input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.topics import LOG_COLUMNS

ARRIVAL_ORDER = ("timestamp", "topic", "partition", "offset")


def land(records: DataFrame, folder: str, files: int = 4, order: Sequence[str] = ARRIVAL_ORDER) -> None:
    """Append ``records`` to ``folder`` as about ``files`` Parquet files, split on arrival order."""
    records.select(*LOG_COLUMNS).repartitionByRange(files, *order).write.mode("append").parquet(folder)


def split_at(records: DataFrame, boundary: Column) -> tuple[DataFrame, DataFrame]:
    """The records before and after a boundary predicate (true for the first part)."""
    return records.filter(boundary), records.filter(~boundary)


def median_timestamp(records: DataFrame) -> Column:
    """An approximate middle record timestamp, to split a dump into two arrivals.

    The value is computed once, here, and returned as a literal, so both
    halves split on the same instant.
    """
    micros = records.select(F.unix_micros("timestamp").alias("t")).approxQuantile("t", [0.5], 0.01)
    return F.timestamp_micros(F.lit(int(micros[0]) if micros else 0))
