"""Lookups in a database that changes while the stream job runs.

In-process Derby stands in for the database; it is visible only to this JVM. All rows
are made up for the test.
"""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tests.test_streams import Replay, _record
from tidemark.operators import dimension
from tidemark.plans import retail
from tidemark.sources import dimension as source
from tidemark.streaming import jobs, live_dimension

PROPERTIES = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
NOON = dt.datetime(2020, 12, 1, 12)


class Database:
    def __init__(self, spark):
        self.spark, self.url = spark, f"jdbc:derby:memory:live_{uuid.uuid4().hex[:8]};create=true"

    def store(self, rows):
        frame = self.spark.createDataFrame([(*row, NOON, NOON) for row in rows], dimension.DIMENSION_SCHEMA)
        writer = frame.coalesce(1).write.format("jdbc").option("url", self.url).option("dbtable", "DATA_VERSION")
        writer.option("truncate", "true").options(**PROPERTIES).mode("overwrite").save()

    def read(self, *_):
        return source.read_jdbc(self.spark, self.url, "DATA_VERSION", dimension.DIMENSION_SCHEMA, properties=PROPERTIES)

    def read_keys(self, facts, **kw):
        keys = facts.select("data_version")
        return source.read_jdbc_keys(
            self.spark, self.url, "DATA_VERSION", dimension.DIMENSION_SCHEMA, keys, properties=PROPERTIES, quoted_key='"id"', **kw
        )


@pytest.fixture
def database(spark):
    return Database(spark)


def detail(number, version):
    times = {"create_time": "2020-12-01 09:00:00", "update_time": "2020-12-01 09:00:00"}
    return _record("retail.sales_order_detail", number, {"id": number, "sales_order_id": 1, "data_version": version, **times})


def test_lookups_see_changes_after_the_cache_period(spark, scratch, database):
    run, now = Replay(spark, scratch), [1000.0]
    live = live_dimension.LiveDimension(database.read, f"{run.root}/dimension", 600, clock=lambda: now[0])

    def step(number, versions):
        run.add("details", [detail(10 * number + n, version) for n, version in enumerate(versions)])
        jobs.run(jobs.live_lookup_job(run.details(), live, f"{run.root}/out", f"{run.root}/chk"))
        rows = spark.read.parquet(f"{run.root}/out/rows").select("id", "data_string").collect()
        return dict(map(tuple, rows))

    database.store([(1, "old"), (2, "two")])
    assert step(0, [1, 2, 3, None]) == {0: "old", 1: "two"}
    database.store([(1, "new"), (3, "three")])
    now[0] += 599
    assert step(1, [1, 2]) == {0: "old", 1: "two", 10: "old", 11: "two"}
    now[0] += 1
    assert step(2, [1, 2, 3]) == {0: "old", 1: "two", 10: "old", 11: "two", 20: "new", 22: "three"}

    # A batch that is run again, by this process or another, sees what it saw at first.
    facts = spark.createDataFrame([(1,)], "data_version long")
    again = live_dimension.LiveDimension(database.read, f"{run.root}/dimension", 600)
    for seen in (live, again):
        assert {row.data_string for row in seen.for_batch(facts, 1).collect()} == {"old", "two"}
        assert {row.data_string for row in seen.for_batch(facts, 2).collect()} == {"new", "three"}


def test_each_batch_reads_only_its_own_keys(spark, scratch, database):
    database.store([(number, f"v{number}") for number in range(500)])
    facts = spark.createDataFrame([(n,) for n in [*range(0, 60, 2), 4, 9999, None]], "data_version long")
    for limits in ({}, {"group": 7}, {"group": 7, "most_groups": 2}):
        found = database.read_keys(facts, **limits)
        assert sorted(row.id for row in found.collect()) == list(range(0, 60, 2))
    assert 3 <= database.read_keys(facts, group=7).rdd.getNumPartitions() <= 5
    assert database.read_keys(facts.where("data_version is null")).count() == 0

    run, read = Replay(spark, scratch), []

    def read_keys(facts):
        read.append(database.read_keys(facts))
        return read[-1]

    live = live_dimension.LiveDimension(read_keys, f"{run.root}/dimension", ttl_seconds=0)
    for number, versions in enumerate([[7, 8, None], [8, 600]]):
        run.add("details", [detail(10 * number + n, version) for n, version in enumerate(versions)])
        jobs.run(jobs.live_lookup_job(run.details(), live, f"{run.root}/out", f"{run.root}/chk"))
    assert [sorted(row.id for row in one.collect()) for one in read] == [[7, 8], [8]]
    rows = spark.read.parquet(f"{run.root}/out/rows").select("id", "data_string").collect()
    assert dict(map(tuple, rows)) == {0: "v7", 1: "v8", 10: "v8"}


def test_incomplete_conditions_are_rejected_before_the_start(spark, scratch, database):
    run = Replay(spark, scratch)
    run.add("details", [detail(1, 1)])
    live = live_dimension.LiveDimension(database.read, f"{run.root}/dimension")
    with pytest.raises(ValueError, match="every dimension key"):
        jobs.live_lookup_job(run.details(), live, f"{run.root}/out", f"{run.root}/chk", condition=[("id", "data_string")])


def test_recorded_reads_give_the_versions_of_the_change_log(spark, data_dir, scratch):
    """Reads of the table at the first change times give the history computed from the log."""
    tables = f"{data_dir}/sf0.001"
    snapshot = retail.version_snapshot(spark, tables).persist()
    period, changes = 600, retail.version_changes(spark, tables).persist()
    start = changes.agg(F.min(F.unix_seconds("ts"))).first()[0] // period * period
    changes = changes.where(F.unix_seconds("ts") < start + 6 * period).persist()
    now, first = [float(start)], []

    def read():
        at = dt.datetime.fromtimestamp(now[0], dt.timezone.utc) if first else dt.datetime(2000, 1, 1)
        first.append(at)
        return dimension.state_at(snapshot, changes, at)

    kept = live_dimension.record_versions(
        spark, read, f"{scratch}/versions-{uuid.uuid4().hex}", 8, period,
        clock=lambda: now[0], wait=lambda seconds: now.__setitem__(0, now[0] + seconds),
    )
    wanted = dimension.versions(snapshot, changes, period * 1_000_000)
    columns = wanted.columns
    assert sorted(map(str, kept.select(*columns).collect())) == sorted(map(str, wanted.collect()))
    assert wanted.where("valid_from is not null").count() > 0
