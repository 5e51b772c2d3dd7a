"""A dimension table over time: a start-of-span snapshot plus its change records.

The state at instant ``s`` starts from the snapshot; then every valid change
record with a non-NULL id and log timestamp before ``s`` is applied in
(timestamp, offset) order. A delete removes the id; any other change type
sets the id's row to the image. Both the state at one instant and lookups
at many instants reduce to "the last event per id before the instant", which
is an aggregate (one instant) or a windowed as-of scan per id (many
instants), never a pairing of all events with all probes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tidemark.functions import envelope, rules, times
from tidemark.operators import entities, joins
from tidemark.sources import topics as topic_source

# Declared schema of the data-version dimension; ``id`` is its key.
DIMENSION_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("data_string", StringType()),
        StructField("create_time", TimestampType()),
        StructField("update_time", TimestampType()),
    ]
)
DIMENSION_KEY = ("id",)
VALUE_COLUMNS = ["data_string", "create_time", "update_time"]
TEN_MINUTES_MICROS = 600_000_000
TEN_SECONDS_MICROS = 10_000_000


def changes(records: DataFrame, topics: Sequence[str] | str = entities.DATA_VERSION.topics) -> DataFrame:
    """id, deleted, data_string, create_time, update_time, ts, offset per valid change.

    Changes without an id are left out; repeated copies of a record count once.
    """
    listed = topic_source.subscribed(records, topics).select("topic", "partition", "offset", "timestamp", "value")
    valid = envelope.parse_values(listed, keep_raw=True)
    value = F.col("value")
    kind = F.try_variant_get(value, "$.type", "string")
    spec = {"id": "long", "data_string": "string", "create_time": "timestamp", "update_time": "timestamp"}
    flagged = valid.withColumn("deleted", F.coalesce(kind == F.lit("delete"), F.lit(False)))
    rows = rules.typed_frame(
        flagged,
        value,
        spec,
        keep=["topic", "partition", "offset", "timestamp", "deleted", "_reason"],
        prefix="$.data",
        raw="raw_value",
    ).withColumnRenamed("timestamp", "ts")
    valid_rows = envelope.keep_valid(topic_source.distinct_records(rows))
    return valid_rows.filter(F.col("id").isNotNull()).drop("topic", "partition")


def _events(snapshot: DataFrame, change_rows: DataFrame) -> DataFrame:
    """Snapshot rows (rank 0) and changes (rank 1) as one event table per id."""
    base = snapshot.select(
        "id",
        F.lit(False).alias("deleted"),
        *VALUE_COLUMNS,
        F.lit(0).alias("rank"),
        F.lit(None).cast("timestamp").alias("ts"),
        F.lit(None).cast("bigint").alias("offset"),
    )
    later = change_rows.select("id", "deleted", *VALUE_COLUMNS, F.lit(1).alias("rank"), "ts", "offset")
    return base.unionByName(later)


def state_at(snapshot: DataFrame, change_rows: DataFrame, instant=None) -> DataFrame:
    """The dimension rows at ``instant`` (a timestamp, or None for after every change)."""
    events = _events(snapshot, change_rows)
    if instant is not None:
        events = events.filter((F.col("rank") == 0) | (F.col("ts") < F.lit(instant).cast("timestamp")))
    latest = events.groupBy("id").agg(
        F.max_by(
            F.struct("deleted", *VALUE_COLUMNS),
            F.struct("rank", "ts", "offset"),
        ).alias("last")
    )
    return latest.filter(~F.col("last.deleted")).select(
        "id", *[F.col(f"last.{c}").alias(c) for c in VALUE_COLUMNS]
    )


def validate_lookup_keys(dimension_keys: Sequence[str], condition: Sequence[tuple[str, str]]) -> None:
    """Reject a lookup condition that does not equate every dimension key column.

    ``condition`` lists ``(fact_column, dimension_column)`` equalities.
    """
    covered = {dim.lower() for _, dim in condition}
    missing = [k for k in dimension_keys if k.lower() not in covered]
    if missing:
        raise ValueError(f"lookup condition must equate every dimension key column; missing {missing}")


def as_of_lookup(
    facts: DataFrame,
    fact_key: str,
    fact_time: str,
    snapshot: DataFrame,
    change_rows: DataFrame,
    ttl_micros: int,
    condition: Sequence[tuple[str, str]] | None = None,
) -> DataFrame:
    """Join each fact with the dimension row it would see through a cache of the given TTL.

    A fact at time ``t`` reads the state at ``t`` floored to a multiple of the
    TTL (``t`` itself for a TTL of 0). Misses and NULL keys give no row. The
    output has the fact columns, then the dimension columns under ``SELECT *``
    naming.
    """
    validate_lookup_keys(DIMENSION_KEY, condition or [(fact_key, "id")])
    instant = F.col(fact_time) if ttl_micros <= 0 else times.truncate_to(F.col(fact_time), ttl_micros)
    probed = facts.withColumn("_at", instant)
    probes = (
        probed.filter(F.col(fact_key).isNotNull())
        .select(F.col(fact_key).alias("id"), "_at")
        .distinct()
    )
    # Only the events of keys that some fact asks for take part.
    wanted = probes.select("id").distinct()
    events = _events(snapshot, change_rows).join(wanted, "id", "left_semi")
    stream = events.select(
        "id",
        F.struct("deleted", *VALUE_COLUMNS).alias("event"),
        F.col("rank"),
        F.col("ts").alias("_time"),
        F.col("offset"),
        F.lit(None).cast("timestamp").alias("_at"),
    ).unionByName(
        probes.select(
            "id",
            F.lit(None).cast("struct<deleted:boolean,data_string:string,create_time:timestamp,update_time:timestamp>").alias("event"),
            F.lit(1).alias("rank"),
            F.col("_at").alias("_time"),
            F.lit(-1).cast("bigint").alias("offset"),
            "_at",
        )
    )
    # Order: snapshot first, then by time; at equal times a probe (offset -1)
    # precedes changes, so a change exactly at the instant is not yet seen.
    window = (
        Window.partitionBy("id")
        .orderBy(F.col("rank"), F.col("_time"), F.col("offset"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    resolved = (
        stream.withColumn("_seen", F.last("event", ignorenulls=True).over(window))
        .filter(F.col("_at").isNotNull() & F.col("_seen").isNotNull() & ~F.col("_seen.deleted"))
        .select(
            F.col("id").alias("_probe_id"),
            F.col("_at").alias("_probe_at"),
            *[F.col(f"_seen.{c}").alias(f"_dim_{c}") for c in VALUE_COLUMNS],
        )
    )
    joined = probed.join(
        resolved,
        (F.col(fact_key) == F.col("_probe_id")) & (F.col("_at") == F.col("_probe_at")),
        "inner",
    )
    fact_cols = facts.columns
    names = joins.star_names(fact_cols, ["id", *VALUE_COLUMNS])
    return joined.select(
        *fact_cols,
        F.col("_probe_id").alias(names[0]),
        *[F.col(f"_dim_{c}").alias(n) for c, n in zip(VALUE_COLUMNS, names[1:])],
    )



def versions(snapshot: DataFrame, change_rows: DataFrame, period_micros: int = TEN_MINUTES_MICROS) -> DataFrame:
    """Every version of the dimension that a read once per period shows.

    The table is read at the start and then at each multiple of the period, and a
    change is seen by the first read after it. One row per id and unbroken run of reads
    that show the same values: ``valid_from`` is the first of them (NULL for the start)
    and ``valid_to`` the next read after the run (NULL if there is none).
    """
    period = F.make_dt_interval(secs=F.lit(period_micros / 1_000_000))
    read = F.when(F.col("rank") == 1, times.truncate_to(F.col("ts"), period_micros) + period)
    row = F.when(~F.col("deleted"), F.struct(*VALUE_COLUMNS))
    shown = (
        _events(snapshot, change_rows)
        .groupBy("id", read.alias("valid_from"))
        .agg(F.max_by(F.struct(row.alias("row")), F.struct("ts", "offset")).alias("last"))
        .select("id", "valid_from", "last.row")
    )
    reads = Window.partitionBy("id").orderBy("valid_from")
    turns = shown.withColumn("before", F.lag("row").over(reads)).where(~F.col("row").eqNullSafe(F.col("before")))
    runs = turns.withColumn("valid_to", F.lead("valid_from").over(reads))
    return runs.where("row is not null").select("id", "row.*", "valid_from", "valid_to")


def version_lookup(
    facts: DataFrame, fact_key: str, fact_time: str, kept: DataFrame, period_micros: int = TEN_MINUTES_MICROS
) -> DataFrame:
    """Join each fact with the dimension row shown by the last read before it.

    ``kept`` holds the :func:`versions` of reads once per period. The rows equal those of
    :func:`as_of_lookup`, without going through the changes again.
    """
    at = times.truncate_to(F.col(fact_time), period_micros)
    rows = joins.star_right(facts, kept.select("id", *VALUE_COLUMNS))
    names = rows.columns
    rows = kept.select("valid_from", "valid_to", *[F.col(c).alias(n) for c, n in zip(["id", *VALUE_COLUMNS], names)])
    shown = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (
        F.col("valid_to").isNull() | (at < F.col("valid_to"))
    )
    return facts.join(rows, (F.col(fact_key) == F.col(names[0])) & shown).select(*facts.columns, *names)


def corrections(
    facts: DataFrame, fact_key: str, fact_time: str, snapshot: DataFrame, change_rows: DataFrame, ttl_micros: int
) -> DataFrame:
    """What brings the rows of :func:`as_of_lookup` up to date with the latest dimension.

    A fact whose dimension row has changed since its lookup gives its old joined row with
    ``weight`` -1 and its new one with 1; a row that was or is missing is left out.
    ``fact_time`` is not part of the output.
    """
    probed = facts.withColumn("_at", times.truncate_to(F.col(fact_time), ttl_micros))
    probes = probed.where(F.col(fact_key).isNotNull()).select(F.col(fact_key).alias("_fact"), "_at").distinct()
    row = F.struct("id", *VALUE_COLUMNS)
    old = as_of_lookup(probes, "_fact", "_at", snapshot, change_rows, 0, [("_fact", "id")])
    new = state_at(snapshot, change_rows).select(F.col("id").alias("_fact"), row.alias("new"))
    changed = (
        probes.join(old.select("_fact", "_at", row.alias("old")), ["_fact", "_at"], "left")
        .join(new, "_fact", "left")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .withColumnRenamed("_at", "_probe_at")
    )
    steps = F.array(
        F.struct(F.lit(-1).alias("weight"), F.col("old").alias("row")),
        F.struct(F.lit(1).alias("weight"), F.col("new").alias("row")),
    )
    columns = [c for c in facts.columns if c != fact_time]
    names = joins.star_names(columns, ["id", *VALUE_COLUMNS])
    return (
        probed.join(changed, (F.col(fact_key) == F.col("_fact")) & (F.col("_at") == F.col("_probe_at")))
        .select(*columns, F.explode(steps).alias("_step"))
        .where("_step.row is not null")
        .select(
            "_step.weight",
            *columns,
            *[F.col(f"_step.row.{c}").alias(name) for c, name in zip(["id", *VALUE_COLUMNS], names)],
        )
    )


LATERAL_LOOKUP_SQL = """
SELECT f.*, d.id AS {id_name}, d.data_string, d.create_time AS {create_name}, d.update_time AS {update_name}
FROM {facts} f, LATERAL (SELECT * FROM {dimension} WHERE {dimension}.id = f.{fact_key}) d
"""


def lateral_lookup_sql(
    spark,
    facts: DataFrame,
    dimension_rows: DataFrame,
    fact_key: str = "data_version",
    facts_view: str = "lookup_facts",
    dimension_view: str = "lookup_dimension",
) -> DataFrame:
    """The correlated lateral lookup written in SQL over two views.

    Catalyst decorrelates the lateral subquery into a join, so the lookup runs
    as one set-based join (per micro-batch on a stream) rather than a probe per
    row. Misses give no row. Columns follow ``SELECT *`` naming.
    """
    facts.createOrReplaceTempView(facts_view)
    dimension_rows.createOrReplaceTempView(dimension_view)
    names = joins.star_names(facts.columns, ["id", *VALUE_COLUMNS])
    sql = LATERAL_LOOKUP_SQL.format(
        id_name=names[0],
        create_name=names[2],
        update_name=names[3],
        facts=facts_view,
        dimension=dimension_view,
        fact_key=fact_key,
    )
    return spark.sql(sql)
