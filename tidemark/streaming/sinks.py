"""Sinks that write each result row once, across stops, restarts and replays."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def triggered(writer: DataStreamWriter, available_now: bool, processing_time: str | None) -> DataStreamWriter:
    """A stream writer that runs at intervals, or until the available input is read, or without pause."""
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def append_to_folder(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append rows to a Parquet folder, exactly once.

    Spark's file sink records every committed file in the folder's metadata
    log, and the checkpoint records the offsets; a restarted query neither
    loses nor repeats rows, and readers of the folder see only committed files.
    """
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return triggered(writer, available_now, processing_time).start(output)


def to_console(
    stream: DataFrame, checkpoint: str | None = None, truncate: bool = False, available_now: bool = False
) -> StreamingQuery:
    """Print each appended row once, for inspection."""
    writer = stream.writeStream.format("console").outputMode("append").option("truncate", str(truncate).lower())
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return triggered(writer, available_now, None).start()


def per_batch_folders(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    transform: Callable[[DataFrame, int], dict[str, DataFrame]] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    partition_by: Sequence[str] = (),
    read_once: bool = False,
) -> StreamingQuery:
    """Write each micro-batch to ``<output>/<name>/batch=<id>``, replacing a replayed batch.

    ``transform(batch_df, batch_id)`` returns named outputs (default: the
    batch itself under ``rows``). A batch that is run again after a failure
    overwrites its own folders, so each batch lands once: writes are
    idempotent on the batch id. The batch is kept while it is transformed, so
    that outputs which read it several times compute it once. ``read_once`` saves
    keeping it where all outputs together read it a single time.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = transform is not None and not read_once
        if kept:
            batch.persist()
        try:
            outputs = transform(batch, batch_id) if transform else {"rows": batch}
            for name, df in outputs.items():
                df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{output}/{name}/batch={batch_id}")
        finally:
            if kept:
                batch.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return triggered(writer, available_now, processing_time).start()


def saved(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame | None:
    """What earlier runs wrote to a Parquet folder; None if there is no such folder."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def pinned(spark: SparkSession, path: str, make: Callable[[], str]) -> str:
    """The text saved at ``path``; where there is none yet, ``make()``, which is saved there."""
    rows = saved(spark, path, "value string")
    row = rows.first() if rows is not None else None
    if row is not None:
        return row.value
    value = make()
    spark.createDataFrame([(value,)], "value string").coalesce(1).write.mode("overwrite").parquet(path)
    return value
