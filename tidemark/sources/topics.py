"""Message-log records: topic subscription, record identity and offline streams.

A record is identified by its coordinates (topic, partition, offset). Topic
dumps and at-least-once exports can hold the same record more than once; the
copies are whole-row equal, so keeping one row per coordinate restores the log.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The record schema of Spark's Kafka source, shared by the offline file stream.
LOG_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]
COORDINATES = ["topic", "partition", "offset"]


def parse_topic_list(topics: str | Iterable[str]) -> list[str]:
    """Split a comma-separated topic list; items are trimmed, empty items dropped.

    Names are otherwise kept exactly: topics are case-sensitive.
    """
    items = topics.split(",") if isinstance(topics, str) else list(topics)
    seen: list[str] = []
    for item in items:
        name = item.strip()
        if name and name not in seen:
            seen.append(name)
    return seen


def subscribed(records: DataFrame, topics: str | Iterable[str]) -> DataFrame:
    """Keep the records of the listed topics. The predicate reaches the scan."""
    names = parse_topic_list(topics)
    if not names:
        raise ValueError("the topic list is empty")
    return records.filter(F.col("topic").isin(names))


def distinct_records(records: DataFrame, within: str | None = None) -> DataFrame:
    """One row per record coordinate.

    On a stream this keeps every seen coordinate in state. With ``within``
    (a delay such as ``"1 day"``) a stream keeps coordinates only until the
    log-time watermark passes them: copies of a record share its log time,
    so copies arriving within the delay are still removed and state stays
    bounded, but a record whose log time is further behind the newest one
    seen is dropped as late.
    """
    if within and records.isStreaming:
        return records.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(COORDINATES)
    return records.dropDuplicates(COORDINATES)


def read_log(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Read a topic dump (Parquet files with the log record schema) as a batch table.

    ``partitions`` deals the raw records out anew before they are decoded, for a
    dump of a few small files that would otherwise keep a few cores busy.
    """
    records = spark.read.schema(LOG_SCHEMA).parquet(path).select(*LOG_COLUMNS)
    return records.repartition(partitions) if partitions else records


def stream_log(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a topic dump folder as a stream, in the same record schema.

    New files added to the folder become new micro-batches. This is the offline
    stand-in for :func:`kafka_stream`.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(*LOG_COLUMNS)


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str | Iterable[str],
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to Kafka topics. Needs the Kafka connector on the classpath.

    ``starting_offsets`` only applies to a first start: afterwards the
    query's checkpoint decides where to resume. See
    :func:`tidemark.sources.offsets.starting_offsets_json` to start from a
    consumer group's commits. ``max_offsets_per_trigger`` bounds the records
    of one micro-batch, and with it the rows of a hot key that a keyed state
    function sees at once.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers.replace(";", ","))
        .option("subscribe", ",".join(parse_topic_list(topics)))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*LOG_COLUMNS)


def topic_scan(records: DataFrame, topics: str | Iterable[str]) -> DataFrame:
    """The distinct records of the listed topics, all seven columns as stored.

    Nothing is parsed: tombstones and invalid values pass through.
    """
    return distinct_records(subscribed(records, topics).select(*LOG_COLUMNS))

