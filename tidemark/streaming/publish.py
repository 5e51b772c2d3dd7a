"""Result rows as JSON messages, for a Kafka topic or a folder of messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import times
from tidemark.streaming import sinks


def messages(rows: DataFrame, key: str) -> DataFrame:
    """Binary ``key`` and ``value`` per row: the key column's text, and all columns as a JSON object.

    NULL columns are JSON nulls, and timestamps are ``yyyy-MM-dd HH:mm:ss`` texts in UTC. A
    NULL key gives a message without a key.
    """

    def member(name: str, kind: str) -> Column:
        column = F.col(f"`{name}`")
        return (times.timestamp_to_text(column) if kind == "timestamp" else column).alias(name)

    value = F.to_json(F.struct(*[member(*column) for column in rows.dtypes]), {"ignoreNullFields": "false"})
    return rows.select(
        F.col(f"`{key}`").cast("string").cast("binary").alias("key"), value.cast("binary").alias("value")
    )


def publish(
    stream: DataFrame,
    checkpoint: str,
    topic: str | None = None,
    settings: dict[str, str] | None = None,
    folder: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Send a stream of :func:`messages` to a Kafka topic, or else append them to a folder.

    ``settings`` are options of Spark's Kafka sink, such as ``kafka.bootstrap.servers``. A
    restart may send a topic some messages twice, as that sink has no transactions; the
    folder holds each message once.
    """
    if (topic is None) == (folder is None):
        raise ValueError("name either a topic or a folder")
    if folder:
        return sinks.append_to_folder(stream, folder, checkpoint, available_now, processing_time)
    writer = stream.writeStream.format("kafka").options(**(settings or {})).option("topic", topic)
    return sinks.triggered(writer.option("checkpointLocation", checkpoint), available_now, processing_time).start()
