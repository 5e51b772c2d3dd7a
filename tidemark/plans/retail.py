"""Batch jobs over a folder of retail CDC topic dumps.

The folder holds one Parquet table per name: ``order_log``, ``detail_log``
and ``version_log`` (raw records in the message-log schema),
``version_dim`` (the data-version dimension as read from its database) and
``group_offsets`` (consumer-group commits). Each job is a function of
``(spark, tables_dir)`` returning a DataFrame. Jobs that read a decoded log several
times (outer joins, changelogs, lookups) decode and save it when they are called; the
others compute nothing until an action runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import envelope, rules, times
from tidemark.operators import changelog as changes_op
from tidemark.operators import as_of, dimension, entities, joins, watermark
from tidemark.sources import offsets, topics
from tidemark.session import materialize, run_dir
from tidemark.sources.dimension import read_declared

# Session setting for dumps of a few small files, which would otherwise keep a few cores busy.
LOG_PARTITIONS = "spark.tidemark.log.partitions"
DETAIL_TOPICS = " retail.sales_order_detail , retail.sales_order_detail.resync"
RESUME_GROUP = "order-detail-join"
RESUME_TOPICS = "retail.sales_order, retail.sales_order_detail"
JOIN_KEY = ("sales_order_id", "id")
DIMENSION_KEY = ("data_version", "id")
# Arrival order of records: log time, then coordinates.
ARRIVAL_ORDER = ["timestamp", "topic", "partition", "offset"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A topic dump's raw records, dealt over LOG_PARTITIONS partitions if the session sets that."""
    partitions = spark.conf.get(LOG_PARTITIONS, None)
    return topics.read_log(spark, table_path(tables_dir, name), int(partitions) if partitions else None)


def details(spark: SparkSession, tables_dir: str, mode: str = rules.NULL_MODE, **kw) -> DataFrame:
    return entities.sales_order_detail(log(spark, tables_dir, "detail_log"), mode, **kw)


def orders(spark: SparkSession, tables_dir: str, mode: str = rules.NULL_MODE, **kw) -> DataFrame:
    return entities.sales_order(log(spark, tables_dir, "order_log"), mode, **kw)


def version_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "version_dim"), dimension.DIMENSION_SCHEMA)


# Envelope and extraction -------------------------------------------------------


def envelope_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed key and value of every distinct valid detail_log record, all topics."""
    return envelope.decode_envelope(log(spark, tables_dir, "detail_log"))


def envelope_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid records of the three logs with a reason, written to a side folder and read back."""
    folder = run_dir(spark, "quarantine")
    for name in ("detail_log", "order_log", "version_log"):
        envelope.quarantine(log(spark, tables_dir, name)).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def row_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``data`` member of each valid detail record."""
    return entities.row_images(log(spark, tables_dir, "detail_log"), entities.SALES_ORDER_DETAIL.topics)


def _typed_detail_rules(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    return entities.typed(
        log(spark, tables_dir, "detail_log"),
        entities.SALES_ORDER_DETAIL.topics,
        entities.DETAIL_RULES_SPEC,
        mode,
    )


def typed_columns_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extraction rule applied to detail images in null mode."""
    return _typed_detail_rules(spark, tables_dir, rules.NULL_MODE)


def typed_columns_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extraction rule applied to detail images in sentinel mode."""
    return _typed_detail_rules(spark, tables_dir, rules.SENTINEL_MODE)


def timestamp_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient epoch milliseconds of detail times rendered as text and as timestamps."""
    rows = entities.typed(
        log(spark, tables_dir, "detail_log"),
        entities.SALES_ORDER_DETAIL.topics,
        {"create_time": "timestamp", "update_time": "timestamp"},
        rules.SENTINEL_MODE,
    )
    return rows.select(
        "topic",
        "partition",
        "offset",
        F.col("create_time").alias("create_time_ms"),
        times.ms_to_text(F.col("create_time")).alias("create_time"),
        F.col("update_time").alias("update_time_ms"),
        times.ms_to_timestamp(F.col("update_time")).alias("update_time"),
    )


def sales_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders(spark, tables_dir)


def sales_order_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders(spark, tables_dir, rules.SENTINEL_MODE)


def sales_order_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return details(spark, tables_dir)


def sales_order_detail_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return details(spark, tables_dir, rules.SENTINEL_MODE)


def data_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entities.data_version(log(spark, tables_dir, "version_log"))


def data_version_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entities.data_version(log(spark, tables_dir, "version_log"), rules.SENTINEL_MODE)


# Joins ---------------------------------------------------------------------------


def _order_join(spark: SparkSession, tables_dir: str, how: str, mode: str = rules.NULL_MODE) -> DataFrame:
    d, o = details(spark, tables_dir, mode), orders(spark, tables_dir, mode)
    if how != joins.INNER:
        # The outer parts read each side more than once; decode each once.
        d, o = materialize(d), materialize(o)
    return joins.equi_join(d, o, *JOIN_KEY, how=how)


def inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every detail with every order image of its order id; nine columns."""
    return _order_join(spark, tables_dir, joins.INNER)


def inner_join_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inner join in sentinel mode, where missing keys join each other."""
    return _order_join(spark, tables_dir, joins.INNER, rules.SENTINEL_MODE)


def left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _order_join(spark, tables_dir, joins.LEFT)


def right_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _order_join(spark, tables_dir, joins.RIGHT)


def full_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _order_join(spark, tables_dir, joins.FULL)


def join_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail-order join with ``SELECT *`` naming of the clashing order columns."""
    return _order_join(spark, tables_dir, joins.INNER)


ORDER_JOIN_SQL = (
    "SELECT * FROM SalesOrderDetailTable {how} JOIN SalesOrderTable "
    "ON SalesOrderDetailTable.sales_order_id = SalesOrderTable.id"
)


def sql_over_views(spark: SparkSession, detail_rows: DataFrame, order_rows: DataFrame, how: str = "INNER") -> DataFrame:
    """Register the typed tables as views and answer the join in SQL.

    ``SELECT *`` over two tables repeats names, so the result is renamed to
    the ``SELECT *`` naming of :mod:`tidemark.operators.joins`.
    """
    detail_rows.createOrReplaceTempView("SalesOrderDetailTable")
    order_rows.createOrReplaceTempView("SalesOrderTable")
    result = spark.sql(ORDER_JOIN_SQL.format(how=how))
    names = detail_rows.columns + joins.star_names(detail_rows.columns, order_rows.columns)
    return result.toDF(*names)


def sql_over_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL form of the inner join over views of the typed tables."""
    return sql_over_views(spark, details(spark, tables_dir), orders(spark, tables_dir))


def interval_join(spark: SparkSession, tables_dir: str, lower_seconds: int = 240, upper_seconds: int = 240) -> DataFrame:
    """Details with orders of the same id updated within the bounds, bounds included."""
    return joins.interval_join(
        details(spark, tables_dir),
        orders(spark, tables_dir),
        *JOIN_KEY,
        "update_time",
        "update_time",
        lower_seconds,
        upper_seconds,
    )


def detail_order_as_of_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each detail with the order image in force at the detail's update time."""
    d = materialize(details(spark, tables_dir))
    o = materialize(orders(spark, tables_dir, keep=ARRIVAL_ORDER))
    return as_of.as_of_join(d, o, *JOIN_KEY, "update_time", "update_time", ties=ARRIVAL_ORDER)


def dimension_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Details enriched with the data-version dimension as read at start."""
    return joins.dimension_join(details(spark, tables_dir), version_snapshot(spark, tables_dir), *DIMENSION_KEY)


def jdbc_dimension_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension table with its declared schema."""
    return version_snapshot(spark, tables_dir)


# Sources -------------------------------------------------------------------------


def topic_scan(spark: SparkSession, tables_dir: str, topic_list: str = DETAIL_TOPICS) -> DataFrame:
    """Distinct raw records of the listed detail topics."""
    return topics.topic_scan(log(spark, tables_dir, "detail_log"), topic_list)


def group_offset_resume(
    spark: SparkSession, tables_dir: str, group: str = RESUME_GROUP, topic_list: str = RESUME_TOPICS
) -> DataFrame:
    """Records at or after the consumer group's committed offsets."""
    records = log(spark, tables_dir, "order_log").unionByName(log(spark, tables_dir, "detail_log"))
    commits = spark.read.parquet(table_path(tables_dir, "group_offsets"))
    return offsets.resume_from_commits(records, commits, group, topic_list)


def group_start_offsets(
    spark: SparkSession, tables_dir: str, group: str = RESUME_GROUP, topic_list: str = RESUME_TOPICS
) -> DataFrame:
    """Where the consumer group starts on every partition, and its backlog there."""
    records = log(spark, tables_dir, "order_log").unionByName(log(spark, tables_dir, "detail_log"))
    commits = spark.read.parquet(table_path(tables_dir, "group_offsets"))
    return offsets.group_backlog(records, commits, group, topic_list)


# Changelogs ------------------------------------------------------------------------


def _by_arrival_hour(rows: DataFrame) -> DataFrame:
    return materialize(rows.withColumn("_arrival", times.hour_of(F.col("timestamp"))).drop("timestamp"))


def _hourly_changelog(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    d, o = (_by_arrival_hour(read(spark, tables_dir, keep=["timestamp"])) for read in (details, orders))
    return changes_op.changelog(d, o, *JOIN_KEY, "_arrival", "_arrival", how)


def detail_order_interval_changelog(spark: SparkSession, tables_dir: str, delay_seconds: float = 1.0) -> DataFrame:
    """The interval join's pairs by hour of arrival, marking those that a watermark gives up."""
    d, o = (_by_arrival_hour(read(spark, tables_dir, keep=["timestamp"])) for read in (details, orders))
    return changes_op.interval_changelog(d, o, *JOIN_KEY, "update_time", "update_time", "_arrival", delay_seconds)


def full_join_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-join changes under hourly arrival batches of the record timestamps."""
    return _hourly_changelog(spark, tables_dir, joins.FULL)


def left_join_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _hourly_changelog(spark, tables_dir, joins.LEFT)


def right_join_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _hourly_changelog(spark, tables_dir, joins.RIGHT)


# Dimension over time ------------------------------------------------------------------


def version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension.changes(log(spark, tables_dir, "version_log"))


def live_dimension_state(spark: SparkSession, tables_dir: str, instant=None) -> DataFrame:
    """The dimension after applying the change records logged before ``instant``."""
    return dimension.state_at(version_snapshot(spark, tables_dir), version_changes(spark, tables_dir), instant)


def _lookup(spark: SparkSession, tables_dir: str, ttl_micros: int) -> DataFrame:
    facts = materialize(details(spark, tables_dir, keep=["timestamp"]).withColumnRenamed("timestamp", "_processed_at"))
    looked = dimension.as_of_lookup(
        facts,
        "data_version",
        "_processed_at",
        version_snapshot(spark, tables_dir),
        version_changes(spark, tables_dir),
        ttl_micros,
    )
    return looked.drop("_processed_at")


def lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Details enriched through a ten-minute cache of the live dimension."""
    return _lookup(spark, tables_dir, dimension.TEN_MINUTES_MICROS)


def lateral_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Details enriched by a correlated lookup with a ten-second cache."""
    return _lookup(spark, tables_dir, dimension.TEN_SECONDS_MICROS)


def dimension_correction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What brings the rows of :func:`lookup_join` up to date after the dimension has changed."""
    return dimension.corrections(
        materialize(details(spark, tables_dir, keep=["timestamp"]).withColumnRenamed("timestamp", "_processed_at")),
        "data_version",
        "_processed_at",
        version_snapshot(spark, tables_dir),
        materialize(version_changes(spark, tables_dir)),
        dimension.TEN_MINUTES_MICROS,
    )


def dimension_refresh_job(
    spark: SparkSession, tables_dir: str, period_micros: int = dimension.TEN_MINUTES_MICROS
) -> DataFrame:
    """Save every version of the dimension that a read once per cache period shows."""
    folder = run_dir(spark, "dimension-versions")
    snapshot, changes = version_snapshot(spark, tables_dir), version_changes(spark, tables_dir)
    dimension.versions(snapshot, changes, period_micros).write.parquet(folder)
    return spark.read.parquet(folder)


# Event time ------------------------------------------------------------------------------


def event_time_watermark(spark: SparkSession, tables_dir: str, delay_seconds: float = 1.0) -> DataFrame:
    """Event time of each detail record and whether it arrives behind the watermark."""
    rows = entities.typed(
        log(spark, tables_dir, "detail_log"),
        entities.SALES_ORDER_DETAIL.topics,
        {"update_time": "timestamp"},
        keep=["timestamp"],
    ).withColumnRenamed("update_time", "event_time")
    flagged = watermark.lateness(materialize(rows), ARRIVAL_ORDER, "event_time", delay_seconds)
    return flagged.select("topic", "partition", "offset", "event_time", "watermark", "late")


# Reference SQL (DuckDB, over views named after the tables) for the jobs whose
# answer plain SQL can state without JSON decoding.
TOPIC_SCAN_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM detail_log
WHERE topic IN ('retail.sales_order_detail', 'retail.sales_order_detail.resync')
"""

GROUP_OFFSET_RESUME_SQL = """
WITH latest AS (
  SELECT topic, "partition", committed_offset FROM (
    SELECT *, row_number() OVER (
      PARTITION BY topic, "partition" ORDER BY commit_time DESC, committed_offset DESC) AS rn
    FROM group_offsets WHERE group_id = 'order-detail-join') WHERE rn = 1),
records AS (SELECT * FROM order_log UNION ALL SELECT * FROM detail_log)
SELECT DISTINCT r.key, r.value, r.topic, r."partition", r."offset", r."timestamp", r."timestampType"
FROM records r JOIN latest l ON r.topic = l.topic AND r."partition" = l."partition"
WHERE r.topic IN ('retail.sales_order', 'retail.sales_order_detail') AND r."offset" >= l.committed_offset
"""

JDBC_DIMENSION_SCAN_SQL = """
SELECT CAST(id AS BIGINT) AS id, data_string, create_time, update_time FROM version_dim
"""


# Monitoring and SQL forms -------------------------------------------------------------


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid records per log table, topic, partition, reason and hour of arrival.

    A monitoring view of broken producers: how many records each partition
    had to set aside, and when.
    """
    parts = []
    for name in ("detail_log", "order_log", "version_log"):
        bad = envelope.quarantine(log(spark, tables_dir, name))
        parts.append(bad.withColumn("table", F.lit(name)))
    bad = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return bad.groupBy(
        "table", "topic", "partition", "reason", times.hour_of(F.col("timestamp")).alias("hour")
    ).agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))


def lateral_lookup_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension lookup written as a correlated ``LATERAL`` subquery in SQL."""
    return dimension.lateral_lookup_sql(spark, details(spark, tables_dir), version_snapshot(spark, tables_dir))


def late_record_rate(spark: SparkSession, tables_dir: str, delay_seconds: float = 1.0) -> DataFrame:
    """Per arrival hour and detail topic: records, late records and their share.

    A record is late when it arrives behind the event-time watermark (the
    greatest earlier event time minus the delay); this is how far an
    event-time-bounded join would fall short of the unbounded one.
    """
    rows = entities.typed(
        log(spark, tables_dir, "detail_log"),
        entities.SALES_ORDER_DETAIL.topics,
        {"update_time": "timestamp"},
        keep=["timestamp"],
    ).withColumnRenamed("update_time", "event_time")
    flagged = watermark.lateness(materialize(rows), ARRIVAL_ORDER, "event_time", delay_seconds)
    return (
        flagged.groupBy(times.hour_of(F.col("timestamp")).alias("hour"), "topic")
        .agg(F.count(F.lit(1)).alias("records"), F.sum(F.col("late").cast("int")).alias("late_records"))
        .withColumn("late_share", F.col("late_records") / F.col("records"))
    )
