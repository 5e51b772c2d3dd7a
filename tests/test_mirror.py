"""Mirrored tables against plain Python over the same records."""

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tests import brute_force as bf
from tests.conftest import read_rows
from tests.test_streams import Replay
from tidemark.operators import entities
from tidemark.plans import retail, streams
from tidemark.streaming import jobs, mirror


def changes_by_id(rows, topics, typed):
    """id -> its changes as (order, deleted, row), oldest first."""
    found = defaultdict(list)
    for record, doc, data in bf.valid_images(rows, topics):
        key = bf.rule_long(bf.field(data, "id"), "null")
        if key is None:
            continue
        ts = bf.rule_long(bf.field(doc, "ts"), "null")
        at = (ts is not None, ts or 0, record["timestamp"], record["topic"], record["partition"], record["offset"])
        found[key].append((at, ts, doc.get("type") == "delete", typed(record, data)))
    return {key: sorted(changes, key=lambda change: change[0]) for key, changes in found.items()}


def order_row(record, data):
    return bf.orders([record])[0]


def totals_row(record, data):
    created = bf.strict_ts(bf.field(data, "create_time"))
    amount = bf.rule_decimal(bf.field(data, "total_amount"), "null")
    return created and created.date(), bf.rule_string(bf.field(data, "order_status"), "null"), amount


def live(changes):
    return {key: one[-1][3] for key, one in changes.items() if not one[-1][2]}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def order_records(spark, tables):
    return read_rows(spark, f"{tables}/order_log.parquet")


def rows(frame):
    return bf.multiset(tuple(row) for row in frame.collect())


def test_order_mirror(spark, tables, order_records):
    expected = live(changes_by_id(order_records, bf.ORDER_TOPICS, order_row))
    assert expected and rows(streams.order_mirror_job(spark, tables)) == bf.multiset(expected.values())


def test_order_history(spark, tables, order_records):
    expected = []
    for changes in changes_by_id(order_records, bf.ORDER_TOPICS, order_row).values():
        by_second = {ts: None if deleted else row for _, ts, deleted, row in changes}
        runs = []
        for ts, row in by_second.items():
            if not runs or runs[-1][1] != row:
                runs.append((ts, row))
        ends = [ts for ts, _ in runs[1:]] + [None]
        expected += [(*row, ts, end) for (ts, row), end in zip(runs, ends) if row]
    assert rows(streams.order_history_job(spark, tables)) == bf.multiset(expected)


def test_order_totals(spark, tables, order_records):
    groups = defaultdict(list)
    for day, status, amount in live(changes_by_id(order_records, bf.ORDER_TOPICS, totals_row)).values():
        groups[day, status].append(amount)
    with localcontext(prec=60):
        expected = [
            (*group, len(amounts), sum((a for a in amounts if a is not None), Decimal(0)) if any(a is not None for a in amounts) else None)
            for group, amounts in groups.items()
        ]
    assert rows(streams.order_totals_job(spark, tables)) == bf.multiset(expected)


def test_order_line_index(spark, tables, order_records):
    orders = live(changes_by_id(order_records, bf.ORDER_TOPICS, order_row))
    details = read_rows(spark, f"{tables}/detail_log.parquet")
    lines = live(changes_by_id(details, bf.DETAIL_TOPICS, lambda record, data: bf.details([record])[0]))
    versions = {row.id: tuple(row) for row in retail.live_dimension_state(spark, tables).collect()}
    expected = [(*line, *orders.get(line[1], (None,) * 4), *versions.get(line[2], (None,) * 4)) for line in lines.values()]
    found = streams.order_line_index_job(spark, tables)
    assert found.columns[5:] == ["id0", "data_version0", "create_time0", "update_time0", "id1", "data_string", "create_time1", "update_time1"]
    assert rows(found) == bf.multiset(expected)


def test_late_changes_and_deletes_across_batches_and_folds(spark, scratch):
    """Made-up changes of one order: a late older image never undoes a delete or a newer image."""
    run, offset = Replay(spark, scratch), 0
    table, checkpoint = f"{run.root}/orders", f"{run.root}/chk"

    def change(kind, ts, version, key=1):
        nonlocal offset
        offset += 1
        value = json.dumps({"type": kind, "ts": ts, "data": {"id": key, "data_version": version}})
        return (None, value.encode(), "retail.sales_order", 0, offset, dt.datetime(2020, 12, 1, 12), 0)

    def shown():
        return sorted((row.id, row.data_version) for row in mirror.live_rows(mirror.saved_changes(spark, table)).collect())

    steps = [
        ([change("insert", 10, "a"), change("insert", 10, "x", 2)], [(1, "a"), (2, "x")]),
        ([change("update", 30, "c")], [(1, "c"), (2, "x")]),
        ([change("update", 20, "b"), change("update", None, "n")], [(1, "c"), (2, "x")]),
        ([change("delete", 40, "c")], [(2, "x")]),
        ([change("update", 35, "d")], [(2, "x")]),
        ([change("insert", 40, "again")], [(1, "again"), (2, "x")]),
    ]
    for records, expected in steps:
        run.add("orders", records + records[:1])
        orders = entities.SALES_ORDER
        jobs.run(mirror.mirror_job(run.records("orders"), orders.topics, orders.spec, table, checkpoint, fold_every=2))
        assert shown() == expected
    # The newest base holds all changes of the batches before it, deletion marks included.
    bases = spark.read.parquet(f"{table}/base").groupBy("batch").count().collect()
    assert sorted(map(tuple, bases)) == [(2, 2), (4, 2)]
