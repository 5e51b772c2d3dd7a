"""A durable archive of raw topic records, each kept once, for replay after the log has expired.

The archive is a Parquet folder divided by micro-batch, topic and day of arrival (UTC). It is
its own memory of what has come: each micro-batch drops the records that the archive
holds already, however long ago they came, so the job keeps no state beside its offsets.
Copies of a record share its log time, so only the batch's own days are looked through.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from tidemark.functions import times
from tidemark.sources.topics import COORDINATES, LOG_COLUMNS, LOG_SCHEMA
from tidemark.streaming import sinks

ARCHIVE_SCHEMA = StructType([*LOG_SCHEMA.fields, StructField("day", DateType()), StructField("batch", LongType())])
FOLDERS = ("topic", "day")
# Neighbouring offsets of a partition that one task writes, so that a busy topic has many writers.
RUN_OF_OFFSETS = 100_000


def archive_job(
    records: DataFrame,
    archive: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Write each record of a topic stream once to the folder ``archive``, its columns unchanged.

    Tombstones and invalid values are archived like any other record.
    """

    def save(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        dated = batch.select(*LOG_COLUMNS, times.utc_date(F.col("timestamp")).alias("day"))
        seen = _seen(dated, archive, batch_id)
        new = dated if seen is None else dated.join(seen, [*COORDINATES, "day"], "left_anti")
        run = ["topic", "day", "partition", "_run"]
        dealt = new.withColumn("_run", F.floor(F.col("offset") / RUN_OF_OFFSETS)).repartition(*run)
        once = dealt.dropDuplicates([*run, "offset"]).drop("_run")
        return {"records": once.sortWithinPartitions("topic", "day", "partition", "offset")}

    return sinks.per_batch_folders(records, archive, checkpoint, save, available_now, processing_time, FOLDERS)


def _seen(dated: DataFrame, archive: str, batch_id: int) -> DataFrame | None:
    """Coordinates archived before this batch, on its days and within its offsets of each topic."""
    earlier = sinks.saved(dated.sparkSession, f"{archive}/records", ARCHIVE_SCHEMA)
    # One row per topic with the batch's days: they choose the folders and row groups to read.
    spans = dated.groupBy("topic").agg(F.min("offset"), F.max("offset"), F.collect_set("day")).collect()
    if earlier is None or not spans:
        return None
    near = [
        (F.col("topic") == topic) & F.col("day").isin(days) & F.col("offset").between(low, high)
        for topic, low, high, days in spans
    ]
    return earlier.where((F.col("batch") < batch_id) & functools.reduce(operator.or_, near)).select(*COORDINATES, "day")


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived records as a topic source: any job on a log can read them instead."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{archive}/records").select(*LOG_COLUMNS)


def archive_contents(records: DataFrame) -> DataFrame:
    """What an archive holds: records, offsets and bytes by topic, partition and day."""
    size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    return records.groupBy("topic", "partition", times.utc_date(F.col("timestamp")).alias("day")).agg(
        F.count("*").alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.sum(size.cast("long")).alias("bytes"),
    )
