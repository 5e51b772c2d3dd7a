"""Streaming jobs over topic streams: typed tables, joins and enrichment.

Every job takes streaming DataFrames of raw records (from Kafka or a replayed
file stream), an output folder and a checkpoint folder, and returns the
started query. Offsets, deduplication state and join state live in the
checkpoint, so a stopped job resumes without losing or repeating rows.

No join input carries a watermark unless a job says so: the detail-order
join matches rows however late they arrive, which a watermark would break.
"""

from __future__ import annotations

import json
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import envelope, rules
from tidemark.operators import dimension, entities, joins
from tidemark.sources import topics as topic_source
from tidemark.streaming import outer, sinks
from tidemark.streaming.live_dimension import LiveDimension

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
JOIN_KEY = ("sales_order_id", "id")
DIMENSION_KEY = ("data_version", "id")
EVENT_TIME = "_event_time"


def job_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A session sharing ``spark``'s context, with the settings stream jobs need.

    Stateful queries fix their partition count at the first checkpoint: it is
    ``state_partitions``, or else the session's shuffle partitions. The RocksDB store keeps state off the heap and is required
    by the outer-join processor. The caller's own session is left unchanged.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    # Counting the rows of the state reads the old value of each row that is written.
    session.conf.set(COUNT_STATE_ROWS, spark.conf.get(COUNT_STATE_ROWS, "false"))
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    partitions = state_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return session


def typed_stream(records: DataFrame, entity: entities.Entity, mode: str = rules.NULL_MODE) -> DataFrame:
    """The typed entity rows of a record stream; repeated records count once."""
    return entities.build(records, entity, mode)


def hot_orders(records: DataFrame, path: str, share: float = 0.1, topics: Sequence[str] = entities.SALES_ORDER_DETAIL.topics) -> dict[int, int]:
    """The orders with so many details that a join must split them over state partitions.

    They are found in about ``share`` of the detail records that the log holds already (a
    batch read) and saved at ``path``, since a join that is resumed needs the same split.
    An order that grows later is not split until the join starts from a new checkpoint.
    """
    spark = records.sparkSession

    def found() -> str:
        ids = entities.typed(records.sample(share, seed=0), topics, {JOIN_KEY[0]: "long"}, repeated=True)
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return json.dumps(list(joins.hot_keys(ids.select(JOIN_KEY[0]), JOIN_KEY[0], partitions).items()))

    return dict(json.loads(sinks.pinned(spark, path, found)))


def order_detail_join(
    details: DataFrame, orders: DataFrame, how: str = joins.INNER, hot: dict[int, int] | None = None
) -> DataFrame:
    """The detail-order join of two typed streams; inner joins append, outer ones give a changelog.

    ``hot`` names orders with very many details and over how many state partitions each
    is dealt (see :func:`hot_orders`). It must stay the same for one checkpoint.
    """
    if how == joins.INNER:
        dealt, repeated = joins.spread(details, orders, *JOIN_KEY, hot or {})
        return _same_part(joins.equi_join(dealt, repeated, *JOIN_KEY))
    return outer.outer_join_changelog(details, orders, *JOIN_KEY, how=how, hot=hot)


def _same_part(pairs: DataFrame) -> DataFrame:
    """Complete a join of spread inputs; Spark makes the filter part of the join key."""
    return pairs.where("_part = _right_part").drop("_part", "_right_part")


def timed_stream(
    records: DataFrame, entity: entities.Entity, delay: str, mode: str = rules.NULL_MODE, time: str = "update_time"
) -> DataFrame:
    """The typed rows of a record stream with their event time and its watermark.

    Copies of a record share its event time, so they are removed within the same
    watermark that a join uses, and what is remembered of a record is dropped when the
    watermark passes it. Rows without an event time are left out, and so are late ones.
    """
    rows = entities.build(records, entity, mode, keep=topic_source.COORDINATES, repeated=True)
    timed = _with_event_time(rows, delay, time).where(F.col(EVENT_TIME).isNotNull())
    return timed.dropDuplicatesWithinWatermark(topic_source.COORDINATES).drop(*topic_source.COORDINATES)


def _with_event_time(rows: DataFrame, delay: str, time: str = "update_time") -> DataFrame:
    if EVENT_TIME in rows.columns:
        return rows
    return rows.withColumn(EVENT_TIME, joins.time_of(rows, time)).withWatermark(EVENT_TIME, delay)


def interval_join(
    details: DataFrame,
    orders: DataFrame,
    lower_seconds: int = 240,
    upper_seconds: int = 240,
    watermark_delay: str | None = None,
    hot: dict[int, int] | None = None,
) -> DataFrame:
    """The bounded-time detail-order join of two typed streams.

    Without ``watermark_delay`` state is kept for good, dealt as in
    :func:`order_detail_join`, and late rows still match. With it, both inputs are watermarked on their update time, which
    bounds the join's state and gives up rows that arrive too late. Inputs from
    :func:`timed_stream` bound what is remembered of repeated records as well.
    """
    if not watermark_delay:
        dealt, repeated = joins.spread(details, orders, *JOIN_KEY, hot or {})
        return _same_part(
            joins.interval_join(dealt, repeated, *JOIN_KEY, "update_time", "update_time", lower_seconds, upper_seconds)
        )
    d, o = (_with_event_time(rows, watermark_delay) for rows in (details, orders))
    other_time = f"{EVENT_TIME}_of_order"
    d_columns, o_columns = ([c for c in rows.columns if c != EVENT_TIME] for rows in (d, o))
    renamed = joins.star_right(d, o.withColumnRenamed(EVENT_TIME, other_time))
    names = joins.star_names(d_columns, o_columns)
    near = joins.interval_condition(F.col(EVENT_TIME), F.col(other_time), lower_seconds, upper_seconds)
    same = F.col(JOIN_KEY[0]) == F.col(names[o_columns.index(JOIN_KEY[1])])
    return d.join(renamed, same & near, "inner").select(*d_columns, *names)


def enrich_with_snapshot(facts: DataFrame, snapshot: DataFrame, fact_key: str = DIMENSION_KEY[0]) -> DataFrame:
    """Stream-static join of facts with a saved dimension snapshot (broadcast when small)."""
    return joins.dimension_join(facts, snapshot, fact_key, DIMENSION_KEY[1])


def stop_after_first_batch(query: StreamingQuery) -> None:
    """Stop a running query once it has finished a micro-batch, raising its error if it failed."""
    while query.isActive and query.lastProgress is None:
        time.sleep(0.05)
    query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def run(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def topic_to_table_job(
    records: DataFrame,
    entity: entities.Entity,
    output: str,
    checkpoint: str,
    mode: str = rules.NULL_MODE,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream an entity's topics into a typed table folder and a quarantine folder.

    Each micro-batch writes ``<output>/table/batch=<id>`` and
    ``<output>/quarantine/batch=<id>``, replacing a replayed batch.
    """
    listed = topic_source.distinct_records(topic_source.subscribed(records, entity.topics))

    def split(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        return {
            "table": entities.build(batch, entity, mode),
            "quarantine": envelope.quarantine(batch),
        }

    return sinks.per_batch_folders(listed, output, checkpoint, split, available_now)


def lookup_job(
    details: DataFrame,
    versions: DataFrame,
    output: str,
    checkpoint: str,
    period_micros: int,
    time_column: str = "timestamp",
    condition: Sequence[tuple[str, str]] = (DIMENSION_KEY,),
    available_now: bool = True,
) -> StreamingQuery:
    """Enrich replayed details from the dimension as a cache of the given period showed it.

    ``versions`` holds the dimension as read once per period (``dimension.versions``).
    ``details`` must carry ``time_column``, the instant at which each row was processed.
    Each micro-batch writes once per batch id, so emitted rows are never revised and a
    replayed batch writes the same rows. The condition is checked against the dimension
    key before the query starts. :func:`live_lookup_job` reads a live database instead.
    """
    dimension.validate_lookup_keys(dimension.DIMENSION_KEY, list(condition))

    def enrich(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        looked = dimension.version_lookup(batch, DIMENSION_KEY[0], time_column, versions, period_micros)
        return {"rows": looked.drop(time_column)}

    return sinks.per_batch_folders(details, output, checkpoint, enrich, available_now, read_once=True)


def live_lookup_job(
    details: DataFrame,
    live: LiveDimension,
    output: str,
    checkpoint: str,
    condition: Sequence[tuple[str, str]] = (DIMENSION_KEY,),
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Enrich a detail stream from a dimension that is read again while the job runs.

    Details without a match are dropped. Rows keep the dimension values that their
    micro-batch saw, also when the batch is run again.
    """
    dimension.validate_lookup_keys(dimension.DIMENSION_KEY, list(condition))

    def enrich(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        return {"rows": joins.dimension_join(batch, live.for_batch(batch, batch_id), *DIMENSION_KEY)}

    return sinks.per_batch_folders(details, output, checkpoint, enrich, available_now, processing_time)
