"""Streaming jobs over micro-batches built by the test, restarted between batches.

The records are made up for the test: order 1 has two images (labels A1
and A2, told apart by data_version), order 2 (label B) never gets a
detail, detail 12 points at an order that never arrives, and detail 13
arrives late, after a newer order image.
"""

import datetime as dt
import json
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F
from tidemark.operators import entities, joins
from tidemark.sources import replay
from tidemark.sources import topics as topic_source
from tidemark.sources.topics import LOG_SCHEMA
from tidemark.streaming import jobs, mirror, sinks

DAY = "2020-12-01"
DETAILS = {  # batch -> (detail id, order id, update time)
    0: [(10, 1, "10:04:00"), (11, 1, "10:04:01")],
    1: [(12, 9, "10:01:00")],
    2: [(13, 1, "09:56:00")],
}
ORDERS = {  # batch -> (label, order id, update time)
    0: [("B", 2, "10:00:00")],
    1: [("A1", 1, "10:00:00")],
    2: [("A2", 1, "10:08:01")],
}


def _record(topic, offset, data):
    value = json.dumps({"database": "shop", "table": topic.split(".")[1], "type": "insert", "data": data})
    return (None, value.encode(), topic, 0, offset, dt.datetime(2020, 12, 1, 12), 0)


def detail_records(batch, start=0):
    return [
        _record("retail.sales_order_detail", start + i, {
            "id": d, "sales_order_id": o, "data_version": 1,
            "create_time": f"{DAY} 09:00:00", "update_time": f"{DAY} {t}",
        })
        for i, (d, o, t) in enumerate(DETAILS[batch])
    ]


def order_records(batch, start=0):
    return [
        _record("retail.sales_order", start + i, {
            "id": o, "data_version": label, "create_time": f"{DAY} 08:00:00", "update_time": f"{DAY} {t}",
        })
        for i, (label, o, t) in enumerate(ORDERS[batch])
    ]


class Replay:
    """Landing folders, a job session and output paths for one streamed test."""

    def __init__(self, spark, scratch):
        self.session = jobs.job_session(spark)
        self.root = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")

    def add(self, name, rows):
        df = self.session.createDataFrame(rows, LOG_SCHEMA)
        replay.land(df, f"{self.root}/landing/{name}", files=1)

    def records(self, name):
        return topic_source.stream_log(self.session, f"{self.root}/landing/{name}", max_files_per_trigger=1)

    def details(self):
        return entities.sales_order_detail(self.records("details"))

    def orders(self):
        return entities.sales_order(self.records("orders"))


def _offsets(batch):
    return 10 * batch


def _pairs(rows):
    """(detail id, order label) pairs of nine-column rows."""
    return sorted((r["id"], r["data_version0"]) for r in rows)


def test_inner_join_keeps_late_rows_across_restarts(spark, scratch):
    run = Replay(spark, scratch)
    out, chk = f"{run.root}/out", f"{run.root}/chk"
    for batch in range(3):
        run.add("details", detail_records(batch, _offsets(batch)))
        run.add("orders", order_records(batch, _offsets(batch)))
        jobs.run(sinks.append_to_folder(jobs.order_detail_join(run.details(), run.orders()), out, chk))
    rows = spark.read.parquet(out).collect()
    assert _pairs(rows) == [(10, "A1"), (10, "A2"), (11, "A1"), (11, "A2"), (13, "A1"), (13, "A2")]


def test_interval_join_without_watermark(spark, scratch):
    run = Replay(spark, scratch)
    out, chk = f"{run.root}/out", f"{run.root}/chk"
    for batch in range(3):
        run.add("details", detail_records(batch, _offsets(batch)))
        run.add("orders", order_records(batch, _offsets(batch)))
        jobs.run(sinks.append_to_folder(jobs.interval_join(run.details(), run.orders()), out, chk))
    assert _pairs(spark.read.parquet(out).collect()) == [(10, "A1"), (11, "A2"), (13, "A1")]


def test_interval_join_with_watermark_loses_only_late_rows(spark, scratch):
    run = Replay(spark, scratch)
    out, chk = f"{run.root}/out", f"{run.root}/chk"
    for batch in range(3):
        run.add("details", detail_records(batch, _offsets(batch)))
        run.add("orders", order_records(batch, _offsets(batch)))
        stream = jobs.interval_join(run.details(), run.orders(), watermark_delay="1 second")
        jobs.run(sinks.append_to_folder(stream, out, chk))
    got = _pairs(spark.read.parquet(out).collect()) if os.path.exists(out) else []
    assert set(got) <= {(10, "A1"), (11, "A2"), (13, "A1")}
    assert (10, "A1") in got and (11, "A2") in got


def test_watermark_drops_rows_from_every_state_store(spark, scratch):
    """Details and orders of one hour after another: each store forgets all but the last hours."""
    run, held = Replay(spark, scratch), []
    out, chk = f"{run.root}/out", f"{run.root}/chk"
    for hour in range(6):
        time = f"{DAY} {10 + hour}:00:00"
        rows = [{"id": n, "sales_order_id": n, "data_version": 1, "create_time": time, "update_time": time} for n in range(20)]
        for name, topic in (("details", "retail.sales_order_detail"), ("orders", "retail.sales_order")):
            records = [_record(topic, 20 * hour + n, row) for n, row in enumerate(rows)]
            run.add(name, records + records[:5])
        timed = [
            jobs.timed_stream(run.records(name), entity, "1 second")
            for name, entity in (("details", entities.SALES_ORDER_DETAIL), ("orders", entities.SALES_ORDER))
        ]
        query = jobs.run(sinks.append_to_folder(jobs.interval_join(*timed, watermark_delay="1 second"), out, chk))
        held.append([store["numRowsTotal"] for store in query.lastProgress["stateOperators"]])
    assert spark.read.parquet(out).count() == 6 * 20
    # One store for each input's repeated records and one for the join.
    assert len(held[-1]) == 3 and max(held[-1]) <= 2 * 40


# Expected full-join changelog: batch -> sorted (weight, detail id, order label).
FULL_CHANGES = {
    0: [(1, 10, None), (1, 11, None), (1, None, "B")],
    1: [(-1, 10, None), (-1, 11, None), (1, 10, "A1"), (1, 11, "A1"), (1, 12, None)],
    2: [(1, 10, "A2"), (1, 11, "A2"), (1, 13, "A1"), (1, 13, "A2")],
}


def _key(row):
    return (row["weight"], row["id"], row["data_version0"])


def _sort(items):
    return sorted(items, key=lambda t: tuple((x is None, x) for x in t))


@pytest.mark.parametrize("how", ["full", "left", "right"])
def test_outer_join_changelog_stream(spark, scratch, how):
    run = Replay(spark, scratch)
    out, chk = f"{run.root}/out", f"{run.root}/chk"
    for batch in range(3):
        run.add("details", detail_records(batch, _offsets(batch)))
        run.add("orders", order_records(batch, _offsets(batch)))
        stream = jobs.order_detail_join(run.details(), run.orders(), how)
        jobs.run(sinks.per_batch_folders(stream, out, chk))
        changes = spark.read.parquet(f"{out}/rows")
        got = _sort(_key(r) for r in changes.filter(F.col("batch") == batch).collect())
        want = [c for c in FULL_CHANGES[batch]
                if (how == "full")
                or (how == "left" and c[1] is not None)
                or (how == "right" and c[2] is not None)]
        assert got == _sort(want), (how, batch)


def test_a_mirrored_batch_is_read_once_and_not_kept(spark, scratch, monkeypatch):
    run, kept, change_rows = Replay(spark, scratch), [], mirror.change_rows

    def watched(batch, *args, **kwargs):
        kept.append(batch.storageLevel.useDisk or batch.storageLevel.useMemory)
        return change_rows(batch, *args, **kwargs)

    monkeypatch.setattr(mirror, "change_rows", watched)
    run.add("details", detail_records(0))
    table, chk = f"{run.root}/table", f"{run.root}/chk"
    jobs.run(mirror.mirror_job(run.records("details"), entities.SALES_ORDER_DETAIL.topics, {"id": "long"}, table, chk))
    assert kept == [False]
    assert sorted(r["id"] for r in mirror.live_rows(mirror.saved_changes(spark, table)).collect()) == [10, 11]


def _batch_join(spark, detail_rows, order_rows, how):
    d = entities.sales_order_detail(spark.createDataFrame(detail_rows, LOG_SCHEMA))
    o = entities.sales_order(spark.createDataFrame(order_rows, LOG_SCHEMA))
    return joins.equi_join(d, o, "sales_order_id", "id", how=how)


def _random_batches(seed):
    rng = random.Random(seed)
    details, orders = [], []
    for i in range(14):
        key = rng.choice([1, 2, 3, None])
        details.append((rng.randrange(3), {"id": 100 + i % 9, "sales_order_id": key, "data_version": rng.choice([1, 2]),
                                           "create_time": f"{DAY} 09:00:00", "update_time": f"{DAY} 10:00:0{i % 3}"}))
    for i in range(6):
        key = rng.choice([1, 2, 4, None])
        orders.append((rng.randrange(3), {"id": key, "data_version": rng.choice(["x", "y"]),
                                          "create_time": f"{DAY} 08:00:00", "update_time": f"{DAY} 10:00:00"}))
    return details, orders


def test_topic_to_table_quarantines_invalid_records(spark, scratch):
    run = Replay(spark, scratch)
    good = detail_records(0)
    # Broken values made up for the test.
    bad = [
        (None, None, "retail.sales_order_detail", 0, 50, dt.datetime(2020, 12, 1), 0),
        (None, b'{"data":{"id":1}} trailing', "retail.sales_order_detail", 0, 51, dt.datetime(2020, 12, 1), 0),
    ]
    run.add("details", good + bad + good[:1])
    out, chk = f"{run.root}/out", f"{run.root}/chk"
    jobs.run(jobs.topic_to_table_job(run.records("details"), entities.SALES_ORDER_DETAIL, out, chk))
    run.add("details", detail_records(1, 100))
    jobs.run(jobs.topic_to_table_job(run.records("details"), entities.SALES_ORDER_DETAIL, out, chk))
    table = spark.read.parquet(f"{out}/table").select(*entities.SALES_ORDER_DETAIL.columns())
    assert sorted(r["id"] for r in table.collect()) == [10, 11, 12]
    quarantine = spark.read.parquet(f"{out}/quarantine").collect()
    assert sorted((r["offset"], r["reason"]) for r in quarantine) == [(50, "null_value"), (51, "invalid_json")]


def test_sql_over_streaming_views(spark, scratch):
    from tidemark.plans import retail

    run = Replay(spark, scratch)
    out, chk = f"{run.root}/out", f"{run.root}/chk"
    for batch in range(3):
        run.add("details", detail_records(batch, _offsets(batch)))
        run.add("orders", order_records(batch, _offsets(batch)))
        joined = retail.sql_over_views(run.session, run.details(), run.orders())
        assert joined.isStreaming
        jobs.run(sinks.append_to_folder(joined, out, chk))
    rows = spark.read.parquet(out).collect()
    assert _pairs(rows) == [(10, "A1"), (10, "A2"), (11, "A1"), (11, "A2"), (13, "A1"), (13, "A2")]


def test_bounded_dedupe_removes_copies_across_batches(spark, scratch):
    run = Replay(spark, scratch)
    first = detail_records(0)
    run.add("details", first)
    out, chk = f"{run.root}/out", f"{run.root}/chk"
    stream = topic_source.distinct_records(run.records("details"), within="1 day")
    jobs.run(sinks.append_to_folder(stream, out, chk))
    # The same records again (copies), plus one new record.
    run.add("details", first + detail_records(1, 100))
    stream = topic_source.distinct_records(run.records("details"), within="1 day")
    jobs.run(sinks.append_to_folder(stream, out, chk))
    offsets = sorted(r["offset"] for r in spark.read.parquet(out).collect())
    assert offsets == [0, 1, 100]


def test_console_sink_prints_the_stream(spark, scratch):
    run = Replay(spark, scratch)
    run.add("details", detail_records(0))
    query = sinks.to_console(run.details(), f"{run.root}/chk", available_now=True)
    jobs.run(query)
    assert sum(p["numInputRows"] for p in query.recentProgress) == 2


def test_entity_build_fails_on_invalid_when_asked(spark):
    # A truncated value made up for the test.
    rows = detail_records(0) + [(None, b'{"data":', "retail.sales_order_detail", 0, 9, dt.datetime(2020, 12, 1), 0)]
    records = spark.createDataFrame(rows, LOG_SCHEMA)
    assert entities.sales_order_detail(records).count() == 2
    with pytest.raises(Exception, match="invalid record"):
        entities.sales_order_detail(records, fail_on_invalid=True).collect()


def test_hot_orders_are_split_by_their_size(spark, scratch):
    """One order has a tenth of all details: no state partition gets much more than its share."""
    partitions = 40
    details = spark.range(8000).selectExpr("id", "IF(id % 10 = 0, 7, id) AS sales_order_id")
    orders = spark.range(100).selectExpr("id", "'x' AS label")
    hot = joins.hot_keys(details, "sales_order_id", partitions)
    assert hot == {7: 5}
    dealt, repeated = joins.spread(details, orders, "sales_order_id", "id", hot)
    sizes = [row["count"] for row in dealt.where("sales_order_id = 7").groupBy("_part").count().collect()]
    assert len(sizes) == 5 and max(sizes) < 1.3 * 8000 / partitions
    assert repeated.count() == 100 + 4
    pairs = jobs.order_detail_join(details, orders, hot=hot)
    assert pairs.count() == jobs.order_detail_join(details, orders).count() == 800 + 90 - 1 + 1
    assert joins.hot_keys(details.limit(0), "sales_order_id", partitions) == {}
