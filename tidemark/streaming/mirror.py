"""Tables that mirror a source table from its change topics.

A row's last change decides what the table shows, whatever order the changes come in.
Each micro-batch saves the last change of every id it holds, deletion marks included;
a reader takes the last of those over all batches. Taking the last is not affected by
repeated records, by how the log is cut into batches or by restarts, so no state has to
be kept for them. Now and then the saved changes are folded into one base, which
bounds what a reader goes through. Deletion marks stay, so that older changes which
come late do not bring a row back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import envelope, rules
from tidemark.sources import topics as topic_source
from tidemark.streaming import sinks

BY_ID = ("id",)
# Keeps the last change of every second, for a table's history.
BY_SECOND = ("id", "ts")


def change_rows(
    records: DataFrame, topics: Iterable[str] | str, spec: dict[str, str], without_id: bool = False
) -> DataFrame:
    """``id``, ``ts``, ``at``, ``deleted`` and ``row`` of each valid change that has an id.

    ``spec`` gives the row's columns and their extraction rules, with ``id`` among them.
    ``ts`` is the source's change time in epoch seconds and ``at`` orders the changes:
    by ``ts`` (NULL first), then by arrival in the log. With ``without_id``, changes whose
    id is missing or unusable stay.
    """
    raw = ["topic", "partition", "offset", "timestamp"]
    listed = topic_source.subscribed(records, topics).select(*raw, "value")
    parsed = envelope.parse_values(listed, keep_raw=True, wrapped=True)
    kind = F.try_variant_get(F.col("value"), f"{envelope.WRAPPED}.type", "string")
    marked = parsed.withColumns({
        "_deleted": F.coalesce(kind == "delete", F.lit(False)),
        "_ts": rules.member(F.col("value"), "ts", envelope.WRAPPED),
    }).withColumn("_ts_kind", F.schema_of_variant("_ts"))
    marked = marked.withColumn("_ts", rules.rule("long", rules.Field(F.col("_ts"), F.col("_ts_kind"))))
    keep = [*raw, "_deleted", "_ts", "_reason"]
    image = f"{envelope.WRAPPED}.data"
    typed = rules.typed_frame(marked, F.col("value"), spec, keep=keep, prefix=image, raw="raw_value")
    # As the output of a one-row explode, a row is not built again for the filter on its id.
    built = typed.select(*keep, F.explode(F.array(F.struct(*spec))).alias("row"))
    valid = envelope.keep_valid(built)
    return (valid if without_id else valid.where(F.col("row.id").isNotNull())).select(
        F.col("row.id").alias("id"),
        F.col("_ts").alias("ts"),
        F.struct(F.col("_ts").alias("ts"), "timestamp", "topic", "partition", "offset").alias("at"),
        F.col("_deleted").alias("deleted"),
        "row",
    )


def last_changes(changes: DataFrame, by: Sequence[str] = BY_ID) -> DataFrame:
    """The last change for each value of ``by``, in the same columns."""
    others = [name for name in ("id", "ts", "at", "deleted", "row") if name not in by]
    last = F.max_by(F.struct(*others), "at").alias("last")
    return changes.groupBy(*by).agg(last).select(*by, *[F.col(f"last.{name}").alias(name) for name in others])


def mirror_job(
    records: DataFrame,
    topics: Iterable[str] | str,
    spec: dict[str, str],
    table: str,
    checkpoint: str,
    by: Sequence[str] = BY_ID,
    fold_every: int = 100,
    available_now: bool = True,
    processing_time: str | None = None,
    also: Callable[[DataFrame], dict[str, DataFrame]] | None = None,
) -> StreamingQuery:
    """Keep the table in folder ``table`` up to date with a stream of change records.

    Read it with :func:`saved_changes`, :func:`live_rows` or :func:`row_history`. Every
    ``fold_every`` micro-batches all earlier changes are folded into one base. ``also`` gives
    more outputs to save, by name, from all changes of a micro-batch, those without an id included.
    """

    def save(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        changes = last_changes(change_rows(batch, topics, spec), by)
        outputs = also(change_rows(batch, topics, spec, without_id=True)) if also else {}
        if batch_id % fold_every == 0 and batch_id:
            outputs["base"] = saved_changes(batch.sparkSession, table, by, before=batch_id)
        # The batch's changes are written last and show that its base is whole.
        return {**outputs, "changes": changes}

    return sinks.per_batch_folders(records, table, checkpoint, save, available_now, processing_time, read_once=also is None)


def saved_changes(spark: SparkSession, table: str, by: Sequence[str] = BY_ID, before: int | None = None) -> DataFrame:
    """The last change of every id, deleted ones included, up to a micro-batch or to the newest."""
    changes = spark.read.parquet(f"{table}/changes")
    if before is not None:
        changes = changes.where(F.col("batch") < before)
    base = sinks.saved(spark, f"{table}/base")
    if base is not None:
        whole = base.select("batch").distinct().join(changes.select("batch").distinct(), "batch", "left_semi")
        newest = whole.agg(F.max("batch")).first()[0]
        if newest is not None:
            changes = changes.where(F.col("batch") >= newest).unionByName(base.where(F.col("batch") == newest))
    return last_changes(changes.drop("batch"), by)


def live_rows(changes: DataFrame) -> DataFrame:
    """The rows that a mirrored table shows, from the last change of every id."""
    return changes.where("not deleted").select("row.*")


def row_history(changes: DataFrame) -> DataFrame:
    """Every state of each row with the time in which it held, from changes kept by second.

    ``valid_from`` is the change time that began the state and ``valid_to`` the one that
    ended it, NULL while it holds. Changes that leave a row as it was begin no new state.
    """
    order = Window.partitionBy("id").orderBy("ts")
    state = F.when(~F.col("deleted"), F.col("row"))
    turned = F.lag("state").over(order)
    begun: Column = F.row_number().over(order) == 1
    runs = (
        changes.select("id", "ts", state.alias("state"))
        .withColumns({"before": turned, "begun": begun})
        .where(F.col("begun") | ~F.col("state").eqNullSafe(F.col("before")))
        .withColumn("valid_to", F.lead("ts").over(order))
    )
    return runs.where("state is not null").select("state.*", F.col("ts").alias("valid_from"), "valid_to")


def missing_parents(children: DataFrame, parents: DataFrame, first_seen: DataFrame, key: str) -> DataFrame:
    """The parent ids that live child rows refer to although no change of such a parent ever came.

    ``children`` and ``parents`` are saved changes, so a deleted parent has come. One row per
    missing id with the number of live child rows as ``lines``, and the smallest ``timestamp``
    that ``first_seen`` holds for it as ``waiting_since``.
    """
    lines = live_rows(children).groupBy(key).agg(F.count("*").alias("lines"))
    come = parents.select(F.col("id").alias(key))
    since = first_seen.groupBy(key).agg(F.min("timestamp").alias("waiting_since"))
    return lines.where(F.col(key).isNotNull()).join(come, key, "left_anti").join(since, key).select(key, "lines", "waiting_since")
