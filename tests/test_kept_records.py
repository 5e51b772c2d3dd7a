"""Archived, audited, missing and published records against plain Python over the same logs."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from tests import brute_force as bf
from tests.conftest import read_rows
from tests.test_mirror import changes_by_id, live, rows
from tests.test_streams import Replay
from tidemark.plans import retail, streams
from tidemark.streaming import archive, jobs, publish

LOGS = ("order_log", "detail_log", "version_log")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def logs(spark, tables):
    return {name: read_rows(spark, f"{tables}/{name}.parquet") for name in LOGS}


def test_topic_archive(spark, tables, logs):
    groups = defaultdict(list)
    for record in bf.distinct_records([record for name in LOGS for record in logs[name]]):
        groups[record["topic"], record["partition"], record["timestamp"].date()].append(record)
    expected = []
    for group, records in groups.items():
        offsets = [record["offset"] for record in records]
        size = sum(len(record[name] or b"") for record in records for name in ("key", "value"))
        expected.append((*group, len(records), min(offsets), max(offsets), size))
    assert rows(streams.topic_archive_job(spark, tables)) == bf.multiset(expected)


def test_change_audit(spark, tables, logs):
    expected = []
    for name, topics in (("order_log", bf.ORDER_TOPICS), ("detail_log", bf.DETAIL_TOPICS)):
        for record, doc, data in bf.valid_images(logs[name], topics):
            if not isinstance(doc, dict) or doc.get("type") != "update" or not isinstance(doc.get("old"), dict):
                continue
            head = [record["topic"], record["partition"], record["offset"]]
            head += [bf.rule_long(bf.field(data, "id"), "null"), bf.rule_long(bf.field(doc, "ts"), "null")]
            for field, old in doc["old"].items():
                expected.append((*head, field, bf.rule_string(old, "null"), bf.rule_string(bf.field(data, field), "null")))
    found = streams.change_audit_job(spark, tables)
    assert found.columns == ["topic", "partition", "offset", "id", "changed_at", "field", "old_value", "new_value"]
    assert expected and rows(found) == bf.multiset(expected)


def test_missing_orders(spark, tables, logs):
    come = set(changes_by_id(logs["order_log"], bf.ORDER_TOPICS, lambda record, data: None))
    since = {}
    for record, _, data in bf.valid_images(logs["detail_log"], bf.DETAIL_TOPICS):
        order = bf.rule_long(bf.field(data, "sales_order_id"), "null")
        since[order] = min(since.get(order, record["timestamp"]), record["timestamp"])
    lines = live(changes_by_id(logs["detail_log"], bf.DETAIL_TOPICS, lambda record, data: bf.details([record])[0]))
    counts = Counter(line[1] for line in lines.values() if line[1] is not None and line[1] not in come)
    expected = [(order, count, since[order]) for order, count in counts.items()]
    assert expected and rows(streams.missing_order_job(spark, tables)) == bf.multiset(expected)


def test_published_messages(spark, tables):
    joined = retail.inner_join(spark, tables)
    found = []
    for key, value in streams.order_detail_publish_job(spark, tables).collect():
        message = json.loads(value)
        assert list(message) == joined.columns and int(key) == message["sales_order_id"]
        moment = message["update_time"]
        message["update_time"] = moment and dt.datetime.strptime(moment, "%Y-%m-%d %H:%M:%S")
        found.append(tuple(message.values()))
    assert bf.multiset(found) == rows(joined)


def test_messages_go_to_one_place(spark):
    with pytest.raises(ValueError):
        publish.publish(spark.range(1), "checkpoint", topic="joined", folder="joined")


def test_archive_drops_late_copies_and_serves_as_a_log(spark, scratch):
    """Made-up records: copies come in the same batch, in the next one and after days."""
    run = Replay(spark, scratch)
    folder, checkpoint = f"{run.root}/archive", f"{run.root}/chk"

    def record(offset, day, topic="retail.Orders", value=b"{}"):
        return (None, value, topic, 0, offset, dt.datetime(2020, 12, day, 23, 59), 0)

    old, tombstone, broken = record(0, 1), record(1, 1, value=None), record(2, 3, value=b"\xff{")
    other_case = record(0, 1, "retail.orders")
    for batch in ([old, old, tombstone], [tombstone, broken], [], [old, other_case, broken]):
        if batch:
            run.add("log", batch)
        jobs.run(archive.archive_job(run.records("log"), folder, checkpoint))
    kept = [tuple(row) for row in archive.read_archive(spark, folder).collect()]
    assert bf.multiset(kept) == bf.multiset([old, tombstone, broken, other_case])
