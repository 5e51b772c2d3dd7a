"""Batch jobs on the odd tables (nulls, repeats, broken values) against plain-Python oracles."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import brute_force as bf
from tests.conftest import read_rows
from tidemark.functions import times
from tidemark.plans import retail

SCALE = "odd"


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/{SCALE}"


@pytest.fixture(scope="module")
def detail_raw(spark, tables):
    return read_rows(spark, f"{tables}/detail_log.parquet")


def as_set(df):
    return bf.multiset(tuple(r) for r in df.collect())


def test_decode_and_quarantine_split_records(spark, tables):
    for name in ("detail_log", "order_log", "version_log"):
        raw = read_rows(spark, f"{tables}/{name}.parquet")
        distinct = bf.distinct_records(raw)
        valid = {(r["topic"], r["partition"], r["offset"]) for r in distinct if bf.strict_json(r["value"])[0]}
        log = retail.log(spark, tables, name)
        from tidemark.functions import envelope

        decoded = {(r[0], r[1], r[2]) for r in envelope.decode_envelope(log).select("topic", "partition", "offset").collect()}
        quarantined = envelope.quarantine(log).select("topic", "partition", "offset", "reason").collect()
        assert decoded == valid
        assert {(r[0], r[1], r[2]) for r in quarantined} == {
            (r["topic"], r["partition"], r["offset"]) for r in distinct
        } - valid
        assert len(quarantined) == len(distinct) - len(valid)


def test_envelope_decode_rows(spark, tables, detail_raw):
    df = retail.envelope_decode(spark, tables)
    assert df.columns == ["topic", "partition", "offset", "timestamp", "key", "value"]
    assert df.count() == sum(1 for r in bf.distinct_records(detail_raw) if bf.strict_json(r["value"])[0])


def plain(value):
    """A parsed value with its numbers as doubles, since VARIANT keeps values and not digits."""
    if isinstance(value, dict):
        return {name: plain(one) for name, one in value.items()}
    if isinstance(value, list):
        return [plain(one) for one in value]
    return float(value) if isinstance(value, (int, Decimal)) and not isinstance(value, bool) else value


def test_decoded_values_equal_the_records(spark, tables, detail_raw):
    documents = {
        (r["topic"], r["partition"], r["offset"]): bf.strict_json(r["value"])
        for r in bf.distinct_records(detail_raw)
    }
    decoded = retail.envelope_decode(spark, tables).select("topic", "partition", "offset", F.to_json("value")).collect()
    assert decoded
    for *at, value in decoded:
        assert plain(json.loads(value)) == plain(documents[tuple(at)][1])
    images = retail.row_image(spark, tables).select("topic", "partition", "offset", F.to_json("data")).collect()
    assert images
    for *at, value in images:
        document = documents[tuple(at)][1]
        image = document.get("data") if isinstance(document, dict) else None
        assert (plain(json.loads(value)) if value is not None else None) == plain(image)


@pytest.mark.parametrize("mode", ["null", "sentinel"])
def test_data_versions(spark, tables, mode):
    expected = []
    for _, _, data in bf.valid_images(read_rows(spark, f"{tables}/version_log.parquet"), bf.VERSION_TOPICS):
        created, updated = (bf.field(data, name) for name in ("create_time", "update_time"))
        times_ = [
            bf.ts_text(bf.strict_ts(one)) if mode == "null" else bf.ms_text(bf.lenient_ts_ms(one))
            for one in (created, updated)
        ]
        expected.append((bf.rule_long(bf.field(data, "id"), mode), bf.rule_string(bf.field(data, "data_string"), mode), *times_))
    job = retail.data_version if mode == "null" else retail.data_version_sentinel
    assert expected and as_set(job(spark, tables)) == bf.multiset(expected)


def test_sentinel_join_equals_brute_force(spark, tables, detail_raw):
    orders = bf.orders(read_rows(spark, f"{tables}/order_log.parquet"), "sentinel")
    expected = bf.join(bf.details(detail_raw, "sentinel"), orders)
    assert as_set(retail.inner_join_sentinel(spark, tables)) == bf.multiset(expected)


@pytest.mark.parametrize("mode", ["null", "sentinel"])
def test_typed_columns(spark, tables, detail_raw, mode):
    got = as_set(getattr(retail, f"typed_columns_{mode}")(spark, tables))
    assert got == bf.multiset(bf.typed_spec(detail_raw, mode))


def test_timestamp_columns(spark, tables, detail_raw):
    assert as_set(retail.timestamp_columns(spark, tables)) == bf.multiset(bf.timestamp_columns(detail_raw))


def test_row_image_keeps_one_row_per_valid_record(spark, tables, detail_raw):
    df = retail.row_image(spark, tables)
    expected = bf.valid_images(detail_raw, bf.DETAIL_TOPICS)
    assert df.count() == len(expected)
    nulls = sum(1 for _, _, data in expected if data is bf.MISSING or data is None)
    assert df.filter(F.col("data").isNull()).count() == nulls


def _snapshot(spark, tables):
    return {
        r["id"]: (r["data_string"], r["create_time"], r["update_time"])
        for r in spark.read.parquet(f"{tables}/version_dim.parquet").collect()
    }


def test_live_dimension_state(spark, tables):
    raw = read_rows(spark, f"{tables}/version_log.parquet")
    changes = bf.version_changes(raw)
    snapshot = _snapshot(spark, tables)
    for instant in (None, dt.datetime(2026, 3, 5)):
        state = bf.state_at(snapshot, changes, instant)
        expected = bf.multiset((k,) + v for k, v in state.items())
        got = as_set(retail.live_dimension_state(spark, tables, instant))
        assert got == expected


@pytest.mark.parametrize("job,ttl", [("lookup_join", 600), ("lateral_lookup", 10)])
def test_lookups(spark, tables, detail_raw, job, ttl):
    raw = read_rows(spark, f"{tables}/version_log.parquet")
    expected = bf.lookups(bf.details_with_ts(detail_raw), _snapshot(spark, tables), bf.version_changes(raw), ttl)
    assert as_set(getattr(retail, job)(spark, tables)) == bf.multiset(expected)


def test_dimension_join(spark, tables, detail_raw):
    snapshot = _snapshot(spark, tables)
    expected = [d + (d[2],) + snapshot[d[2]] for d in bf.details(detail_raw) if d[2] in snapshot]
    assert as_set(retail.dimension_join(spark, tables)) == bf.multiset(expected)


def test_event_time_watermark(spark, tables, detail_raw):
    expected = bf.watermarks(detail_raw)
    got = as_set(retail.event_time_watermark(spark, tables))
    assert got == bf.multiset(expected)
    assert any(row[5] for row in expected)


def test_interval_join(spark, tables, detail_raw):
    d = bf.details(detail_raw)
    o = bf.orders(read_rows(spark, f"{tables}/order_log.parquet"))

    def within(dr, orow):
        if dr[4] is None or orow[3] is None:
            return False
        t = dt.datetime.strptime(orow[3], "%Y-%m-%d %H:%M:%S")
        return abs((t - dr[4]).total_seconds()) <= 240

    expected = bf.join(d, o, "inner", pred=within)
    assert as_set(retail.interval_join(spark, tables)) == bf.multiset(expected)


def _hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)


def test_hour_truncation_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 10, 45),)], "t timestamp")
    assert df.select(times.hour_of(F.col("t"))).first()[0] == dt.datetime(2026, 3, 1, 10, 0)


def test_late_record_rate_sums_the_flags(spark, tables, detail_raw):
    rates = retail.late_record_rate(spark, tables)
    totals = rates.agg(F.sum("records"), F.sum("late_records")).first()
    expected = bf.watermarks(detail_raw)
    assert totals[0] == len(expected)
    assert totals[1] == sum(1 for row in expected if row[5])
