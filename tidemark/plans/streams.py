"""Streaming jobs run over a folder of archived topic dumps.

Each function of ``(spark, tables_dir)`` replays the dumps it needs as a
file stream (landed in arrival order under the shared checkpoint folder, so
that they arrive over several micro-batches), runs the job to completion
with an available-now trigger and returns what the job wrote. Jobs marked
*resumed* are stopped part-way and restarted from their checkpoint on the
rest of the input, which the result must not notice.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import times
from tidemark.operators import audit, changelog, dimension, entities, joins
from tidemark.plans import retail
from tidemark.session import materialize, run_dir
from tidemark.sources import replay
from tidemark.sources import topics as topic_source
from tidemark.sources.dimension import save_snapshot
from tidemark.streaming import archive, jobs, mirror, publish, sinks
from tidemark.streaming.movable import MovableJoin

# Micro-batches over which a dump, or the second half of one, arrives.
BATCHES_PER_DUMP = 4


class StreamRun:
    """Folders and session of one run of a stream job."""

    def __init__(self, spark: SparkSession, tables_dir: str, name: str, state_partitions: int | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.session = jobs.job_session(spark, state_partitions)
        self.root = run_dir(spark, name)
        # Each landing is written by as many tasks as a shuffle has, and read by several at a time.
        self.files = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.files_per_batch = self.files
        self._middles: dict[str, object] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def land(self, table: str, part: str = "all") -> None:
        """Land a dump, or its first or second half by record time, for replay."""
        records = retail.log(self.session, self.tables_dir, table)
        if part != "all":
            # One split point per dump, so the two halves cover it exactly.
            if table not in self._middles:
                self._middles[table] = replay.median_timestamp(records)
            first, rest = replay.split_at(records, F.col("timestamp") < self._middles[table])
            records = first if part == "first" else rest
        self.files_per_batch = self.files if part == "first" else -(-self.files // BATCHES_PER_DUMP)
        replay.land(records, self.path(f"landing/{table}"), self.files)

    def records(self, table: str) -> DataFrame:
        return topic_source.stream_log(self.session, self.path(f"landing/{table}"), max_files_per_trigger=self.files_per_batch)

    def details(self, **kw) -> DataFrame:
        return entities.sales_order_detail(self.records("detail_log"), **kw)

    def orders(self) -> DataFrame:
        return entities.sales_order(self.records("order_log"))

    def hot(self) -> dict[int, int]:
        """Orders whose details are split over state partitions, the same in all starts of the run."""
        return jobs.hot_orders(retail.log(self.session, self.tables_dir, "detail_log"), self.path("hot"))

    def snapshot(self) -> DataFrame:
        """The dimension read once with its declared schema and saved for replays."""
        return save_snapshot(retail.version_snapshot(self.session, self.tables_dir), self.path("snapshot"))

    def append(self, stream: DataFrame, name: str = "out") -> None:
        jobs.run(sinks.append_to_folder(stream, self.path(name), self.path(f"checkpoint/{name}")))

    def batches(self, stream: DataFrame, transform=None, name: str = "out") -> None:
        jobs.run(sinks.per_batch_folders(stream, self.path(name), self.path(f"checkpoint/{name}"), transform))

    def read(self, name: str = "out") -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def _resumed(run: StreamRun, tables: list[str], start) -> None:
    """Run ``start()`` on the first half of the dumps, then again on the rest."""
    for table in tables:
        run.land(table, "first")
    start()
    for table in tables:
        run.land(table, "rest")
    start()


def _landed(run: StreamRun, tables: list[str], start) -> None:
    for table in tables:
        run.land(table)
    start()


# Detail-order joins ---------------------------------------------------------------


def inner_join_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unbounded inner join of the detail and order streams, append only."""
    run = StreamRun(spark, tables_dir, "inner-join-stream")
    _landed(run, ["detail_log", "order_log"], lambda: run.append(jobs.order_detail_join(run.details(), run.orders(), hot=run.hot())))
    return run.read()


def order_detail_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live job, resumed: decode, type and inner-join both topic families."""
    run = StreamRun(spark, tables_dir, "order-detail-join")
    _resumed(run, ["detail_log", "order_log"], lambda: run.append(jobs.order_detail_join(run.details(), run.orders(), hot=run.hot())))
    return run.read()


def checkpointed_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inner join stopped after its first micro-batch and resumed from its checkpoint."""
    run = StreamRun(spark, tables_dir, "checkpointed-resume")
    for table in ("detail_log", "order_log"):
        run.land(table)
    joined = jobs.order_detail_join(run.details(), run.orders(), hot=run.hot())
    jobs.stop_after_first_batch(
        sinks.append_to_folder(joined, run.path("out"), run.path("checkpoint/out"), available_now=False)
    )
    run.append(jobs.order_detail_join(run.details(), run.orders(), hot=run.hot()))
    return run.read()


def join_rescale_job(spark: SparkSession, tables_dir: str, partitions: int = 3, moved_to: int = 6) -> DataFrame:
    """The inner join stopped amid its input and continued with another number of state partitions."""
    run = StreamRun(spark, tables_dir, "join-rescale")
    for table in ("detail_log", "order_log"):
        run.land(table)
    job = MovableJoin(spark, run.path("join"), partitions)
    records = run.records("detail_log").unionByName(run.records("order_log"))
    jobs.stop_after_first_batch(job.take_in(records, available_now=False))
    job.move(moved_to)
    jobs.run(job.take_in(records))
    jobs.run(job.join())
    return job.rows()


def _outer_stream(spark: SparkSession, tables_dir: str, how: str, resumed: bool = False) -> DataFrame:
    run = StreamRun(spark, tables_dir, f"{how}-join-stream")

    def start():
        run.batches(jobs.order_detail_join(run.details(), run.orders(), how, run.hot()), name="changes")

    (_resumed if resumed else _landed)(run, ["detail_log", "order_log"], start)
    return changelog.fold(run.read("changes/rows"))


def left_join_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded changelog of the unbounded left join stream."""
    return _outer_stream(spark, tables_dir, joins.LEFT)


def right_join_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _outer_stream(spark, tables_dir, joins.RIGHT)


def full_join_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _outer_stream(spark, tables_dir, joins.FULL)


def order_detail_outer_join_job(spark: SparkSession, tables_dir: str, how: str = joins.FULL) -> DataFrame:
    """The outer join job (``left``, ``right`` or ``full``), resumed, returned as its folded changelog."""
    return _outer_stream(spark, tables_dir, how, resumed=True)


def _interval_stream(
    spark: SparkSession, tables_dir: str, name: str, watermark_delay: str | None, lower: int = 240, upper: int = 240
) -> DataFrame:
    run = StreamRun(spark, tables_dir, name)

    def start():
        d, o = run.details(), run.orders()
        if watermark_delay:
            d = jobs.timed_stream(run.records("detail_log"), entities.SALES_ORDER_DETAIL, watermark_delay)
            o = jobs.timed_stream(run.records("order_log"), entities.SALES_ORDER, watermark_delay)
        run.append(jobs.interval_join(d, o, lower, upper, watermark_delay, None if watermark_delay else run.hot()))

    _landed(run, ["detail_log", "order_log"], start)
    return run.read()


def interval_join_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four-minute interval join as a stream without a watermark."""
    return _interval_stream(spark, tables_dir, "interval-join-stream", None)


def order_detail_interval_job(
    spark: SparkSession,
    tables_dir: str,
    lower_seconds: int = 240,
    upper_seconds: int = 240,
    watermark_delay: str | None = None,
) -> DataFrame:
    """The interval join job; a watermark delay bounds its state and gives up later rows."""
    return _interval_stream(
        spark, tables_dir, "order-detail-interval", watermark_delay, lower_seconds, upper_seconds
    )


def interval_join_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interval join with a one-second watermark on both inputs: bounded state, late rows lost."""
    return _interval_stream(spark, tables_dir, "interval-join-watermarked", "1 second")


# Typed tables and sinks ----------------------------------------------------------------


def _topic_to_table(spark: SparkSession, tables_dir: str, table: str, entity: entities.Entity) -> DataFrame:
    run = StreamRun(spark, tables_dir, f"{entity.name}-table")

    def start():
        jobs.run(jobs.topic_to_table_job(run.records(table), entity, run.path("out"), run.path("checkpoint/out")))

    _resumed(run, [table], start)
    return run.read("out/table").select(*entity.columns())


def order_topic_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _topic_to_table(spark, tables_dir, "order_log", entities.SALES_ORDER)


def detail_topic_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _topic_to_table(spark, tables_dir, "detail_log", entities.SALES_ORDER_DETAIL)


def version_topic_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _topic_to_table(spark, tables_dir, "version_log", entities.DATA_VERSION)


def append_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed detail stream appended to a folder, stopped and resumed once."""
    run = StreamRun(spark, tables_dir, "append-sink")
    _resumed(run, ["detail_log"], lambda: run.append(run.details()))
    return run.read()


# Dimension enrichment ----------------------------------------------------------------


def detail_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Details streamed and joined with the dimension snapshot taken at start."""
    run = StreamRun(spark, tables_dir, "detail-dimension")
    snapshot = run.snapshot()
    _resumed(run, ["detail_log"], lambda: run.append(jobs.enrich_with_snapshot(run.details(), snapshot)))
    return run.read()


def detail_order_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Details joined with their orders and the dimension snapshot: thirteen columns."""
    run = StreamRun(spark, tables_dir, "detail-order-dimension")
    snapshot = run.snapshot()

    def start():
        joined = jobs.order_detail_join(run.details(), run.orders(), hot=run.hot())
        run.append(jobs.enrich_with_snapshot(joined, snapshot))

    _landed(run, ["detail_log", "order_log"], start)
    return run.read()


def _lookup_stream(spark: SparkSession, tables_dir: str, name: str, ttl_micros: int) -> DataFrame:
    run = StreamRun(spark, tables_dir, name)
    snapshot, changes = retail.version_snapshot(run.session, tables_dir), retail.version_changes(run.session, tables_dir)
    # What a database read once per cache period would have shown, saved for all micro-batches.
    versions = save_snapshot(dimension.versions(snapshot, changes, ttl_micros), run.path("versions"))

    def start():
        details = run.details(keep=["timestamp"])
        jobs.run(jobs.lookup_job(details, versions, run.path("out"), run.path("checkpoint/out"), ttl_micros))

    _resumed(run, ["detail_log"], start)
    return run.read("out/rows").drop("batch")


def detail_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Details enriched from the live dimension through a ten-minute cache."""
    return _lookup_stream(spark, tables_dir, "detail-lookup", dimension.TEN_MINUTES_MICROS)


def detail_lateral_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Details enriched by a lateral lookup of the live dimension with a ten-second cache."""
    return _lookup_stream(spark, tables_dir, "detail-lateral-lookup", dimension.TEN_SECONDS_MICROS)


# Tables kept up to date by id ----------------------------------------------------------


ORDER_TOTALS_SPEC = {
    "id": "long", "create_time": "timestamp", "order_status": "string", "total_amount": "decimal(38,18)"
}


def _mirror_landed(run: StreamRun, log: str, entity: entities.Entity, spec=None, by=mirror.BY_ID, also=None) -> None:
    table, checkpoint = run.path(entity.name), run.path(f"checkpoint/{entity.name}")
    records, spec = run.records(log), spec or entity.spec
    jobs.run(mirror.mirror_job(records, entity.topics, spec, table, checkpoint, by, fold_every=3, also=also))


def _mirror(run: StreamRun, log: str, entity: entities.Entity, spec: dict[str, str] | None = None, by=mirror.BY_ID) -> None:
    """Mirror an entity from its log, resumed, into the run's folder of the entity's name."""
    _resumed(run, [log], lambda: _mirror_landed(run, log, entity, spec, by))


def order_mirror_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source's order table as its change topics leave it: one row per live order."""
    run = StreamRun(spark, tables_dir, "order-mirror")
    _mirror(run, "order_log", entities.SALES_ORDER)
    return mirror.live_rows(mirror.saved_changes(spark, run.path("sales_order")))


def order_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state that each order went through, with the period in which it held."""
    run = StreamRun(spark, tables_dir, "order-history")
    _mirror(run, "order_log", entities.SALES_ORDER, by=mirror.BY_SECOND)
    return mirror.row_history(mirror.saved_changes(spark, run.path("sales_order"), mirror.BY_SECOND))


def order_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and amount of live orders by creation day (UTC) and status."""
    run = StreamRun(spark, tables_dir, "order-totals")
    _mirror(run, "order_log", entities.SALES_ORDER, ORDER_TOTALS_SPEC)
    live = mirror.live_rows(mirror.saved_changes(spark, run.path("sales_order")))
    return live.groupBy(times.utc_date(F.col("create_time")).alias("create_day"), "order_status").agg(
        F.count("*").alias("orders"), F.sum("total_amount").cast("decimal(38,18)").alias("total_amount")
    )


def order_line_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per live order line, with its live order and its dimension row.

    The three tables are mirrored on their own and joined when the index is built, so a
    change of an order or a dimension row shows on all its lines, however late it comes.
    """
    run = StreamRun(spark, tables_dir, "order-line-index")
    _mirror(run, "order_log", entities.SALES_ORDER)
    _mirror(run, "detail_log", entities.SALES_ORDER_DETAIL)
    orders, lines = (
        mirror.live_rows(mirror.saved_changes(spark, run.path(entity.name)))
        for entity in (entities.SALES_ORDER, entities.SALES_ORDER_DETAIL)
    )
    with_order = joins.unique_left_join(lines, orders, *retail.JOIN_KEY)
    whole = joins.unique_left_join(with_order, retail.live_dimension_state(spark, tables_dir), *retail.DIMENSION_KEY)
    whole.write.parquet(run.path("index"))
    return spark.read.parquet(run.path("index"))


def missing_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that live details refer to but that never came, so that the source can send them again.

    The list is written anew after each start of the job; orders that came since are gone from it.
    """
    run = StreamRun(spark, tables_dir, "missing-orders")
    orders, details, key = entities.SALES_ORDER, entities.SALES_ORDER_DETAIL, retail.JOIN_KEY[0]
    lists: list[str] = []

    def first_seen(changes: DataFrame) -> dict[str, DataFrame]:
        return {"first_seen": changes.groupBy(f"row.{key}").agg(F.min("at.timestamp").alias("timestamp"))}

    def start():
        _mirror_landed(run, "order_log", orders, {"id": "long"})
        _mirror_landed(run, "detail_log", details, {"id": "long", key: "long"}, also=first_seen)
        come, lines = (mirror.saved_changes(spark, run.path(entity.name)) for entity in (orders, details))
        seen = spark.read.parquet(run.path(f"{details.name}/first_seen"))
        lists.append(run.path(f"missing/{len(lists)}"))
        mirror.missing_parents(lines, come, seen, key).write.parquet(lists[-1])

    _resumed(run, ["order_log", "detail_log"], start)
    return spark.read.parquet(lists[-1])


# Records kept, audited and passed on -------------------------------------------------------


def topic_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the raw records of all topics once each, resumed, and list what the archive holds."""
    run = StreamRun(spark, tables_dir, "topic-archive")
    logs = ["order_log", "detail_log", "version_log"]

    def start():
        records = functools.reduce(DataFrame.unionByName, [run.records(name) for name in logs])
        jobs.run(archive.archive_job(records, run.path("archive"), run.path("checkpoint/archive")))

    _resumed(run, logs, start)
    return archive.archive_contents(archive.read_archive(spark, run.path("archive")))


def change_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every changed field of updated orders and details with its value before and after, resumed."""
    run = StreamRun(spark, tables_dir, "change-audit")
    audited = {"order_log": entities.SALES_ORDER, "detail_log": entities.SALES_ORDER_DETAIL}

    def start():
        for name, entity in audited.items():
            run.append(audit.changed_fields(run.records(name), entity.topics), f"out-{entity.name}")

    _resumed(run, list(audited), start)
    return functools.reduce(DataFrame.unionByName, [run.read(f"out-{entity.name}") for entity in audited.values()])


def order_detail_publish_job(
    spark: SparkSession, tables_dir: str, topic: str | None = None, settings: dict[str, str] | None = None
) -> DataFrame | None:
    """The joined order details as JSON messages keyed by order, resumed.

    They go to a Kafka topic if one is named; otherwise to a folder, which is returned.
    """
    run = StreamRun(spark, tables_dir, "order-detail-publish")
    folder = None if topic else run.path("messages")

    def start():
        joined = jobs.order_detail_join(run.details(), run.orders(), hot=run.hot())
        sent = publish.messages(joined, retail.JOIN_KEY[0])
        jobs.run(publish.publish(sent, run.path("checkpoint/messages"), topic, settings, folder))

    _resumed(run, ["detail_log", "order_log"], start)
    return spark.read.parquet(folder) if folder else None


# Batch job with a replaceable output ------------------------------------------------------


def order_detail_batch_join_job(
    spark: SparkSession, tables_dir: str, output: str | None = None, how: str = joins.INNER
) -> DataFrame:
    """The detail-order join run once as a batch job; a rerun replaces the output folder."""
    folder = output or run_dir(spark, "order-detail-batch-join") + "/out"
    d, o = retail.details(spark, tables_dir), retail.orders(spark, tables_dir)
    if how != joins.INNER:
        d, o = materialize(d), materialize(o)
    joins.equi_join(d, o, *retail.JOIN_KEY, how=how).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)
