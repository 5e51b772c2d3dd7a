"""Extraction rules and envelope validity on small hand-built records."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions import envelope, rules
from tidemark.sources.topics import LOG_SCHEMA

S = rules.MISSING_LONG

# Field forms of a row image: (label, JSON text of the member or None for absent).
FORMS = [
    ("absent", None),
    ("null", "null"),
    ("42", "42"),
    ("12.9", "12.9"),
    ("text 12.9", '"12.9"'),
    ("true", "true"),
    ("abc", '"abc"'),
    ("object", '{"a":1}'),
    ("200", "200"),
    ("4294967297", "4294967297"),
    ("padded", '" 42 "'),
    ("huge", "123456789012345678901234567890123456789012"),
]

# Expected sentinel-mode values: string, long, integer, byte, decimal.
SENTINEL = {
    "absent": (None, S, None, -128, None),
    "null": ("null", S, S, -128, None),
    "42": ("42", 42, 42, 42, Decimal(42)),
    "12.9": ("12.9", 12, 12, 12, Decimal("12.9")),
    "text 12.9": ("12.9", 12, 12, 12, Decimal("12.9")),
    "true": ("true", 1, 1, 1, None),
    "abc": ("abc", S, S, -128, None),
    "object": ("", S, S, -128, None),
    "200": ("200", 200, 200, -56, Decimal(200)),
    "4294967297": ("4294967297", 4294967297, 1, 1, Decimal(4294967297)),
    "padded": (" 42 ", 42, 42, 42, None),
    "huge": (None, S, S, -128, None),
}

NULL_MODE = {
    "absent": (None, None, None, None, None),
    "null": (None, None, None, None, None),
    "42": ("42", 42, 42, 42, Decimal(42)),
    "12.9": ("12.9", 12, 12, 12, Decimal("12.9")),
    "text 12.9": ("12.9", 12, 12, 12, Decimal("12.9")),
    "true": ("true", 1, 1, 1, None),
    "abc": ("abc", None, None, None, None),
    "object": ("", None, None, None, None),
    "200": ("200", 200, 200, None, Decimal(200)),
    "4294967297": ("4294967297", 4294967297, None, None, Decimal(4294967297)),
    "padded": (" 42 ", 42, 42, 42, None),
    "huge": (None, None, None, None, None),
}


def _images(spark, forms):
    texts = []
    for label, member in forms:
        body = "{}" if member is None else '{"f":' + member + "}"
        texts.append((label, body))
    return spark.createDataFrame(texts, "label string, body string").select(
        "label", F.parse_json("body").alias("data")
    )


@pytest.mark.parametrize("mode,expected", [("sentinel", SENTINEL), ("null", NULL_MODE)])
def test_scalar_rules(spark, mode, expected):
    df = _images(spark, FORMS).select(
        "label",
        rules.string_rule(F.col("data"), "f", mode).alias("s"),
        rules.long_rule(F.col("data"), "f", mode).alias("l"),
        rules.integer_rule(F.col("data"), "f", mode).alias("i"),
        rules.byte_rule(F.col("data"), "f", mode).alias("b"),
        rules.decimal_rule(F.col("data"), "f", mode).alias("d"),
    )
    got = {r["label"]: (r["s"], r["l"], r["i"], r["b"], r["d"]) for r in df.collect()}
    for label, want in expected.items():
        if label == "huge":
            # A number beyond 38 digits is only held approximately; its text
            # form is not checked, the numeric rules are.
            assert got[label][1:] == want[1:], label
            continue
        assert got[label] == want, label


TIMES = [
    ("2020-12-01 10:00:00", 1606816800000, 1606780800000, dt.datetime(2020, 12, 1, 10)),
    ("2020-12-01 10:00:00.123", 1606816800000, 1606780800000, dt.datetime(2020, 12, 1, 10)),
    ("2020-13-01 00:00:00", 1609459200000, 1609459200000, None),
    ("2021-02-30 25:00:00", 1614733200000, 1614643200000, None),
    ("2020-12-01", -1, 1606780800000, None),
    ("2020-12-01T10:00:00", -1, 1606780800000, None),
    (" 2020-12-01 10:00:00", 1606816800000, 1606780800000, None),
    ("2020-12-01 10:00:00 +0000", 1606816800000, 1606780800000, None),
    ("0000-00-00 00:00:00", -1, -1, None),
    ("abc", -1, -1, None),
    ("", -1, -1, None),
]


def test_time_rules(spark):
    rows = [(t, json.dumps({"t": t})) for t, *_ in TIMES] + [("absent", "{}"), ("null", '{"t":null}')]
    df = spark.createDataFrame(rows, "label string, body string").select(
        "label",
        rules.timestamp_rule(F.parse_json("body"), "t", "sentinel").alias("ts_ms"),
        rules.date_rule(F.parse_json("body"), "t", "sentinel").alias("date_ms"),
        rules.timestamp_rule(F.parse_json("body"), "t", "null").alias("ts"),
    )
    got = {r["label"]: (r["ts_ms"], r["date_ms"], r["ts"]) for r in df.collect()}
    for text, ts_ms, date_ms, strict in TIMES:
        assert got[text] == (ts_ms, date_ms, strict), text
    assert got["absent"] == (-1, -1, None)
    assert got["null"] == (-1, -1, None)


def test_time_text_rendering(spark):
    df = spark.createDataFrame([("{}",), ('{"t":"2020-12-01 10:00:00"}',)], "body string")
    out = df.select(
        rules.time_text_rule(F.parse_json("body"), "t", "sentinel").alias("text"),
        rules.time_instant_rule(F.parse_json("body"), "t", "sentinel").alias("instant"),
    ).collect()
    assert out[0]["text"] == "1969-12-31 23:59:59"
    assert out[0]["instant"] == dt.datetime(1969, 12, 31, 23, 59, 59, 999000)
    assert out[1]["text"] == "2020-12-01 10:00:00"


# Raw values made up for the test: valid documents, and broken ones of each kind.
VALUES = [
    ("object", b'{"data":{"id":1}}', True),
    ("spaced", b'  {"data" : {"id" : 1}}\n', True),
    ("json null", b"null", True),
    ("array", b"[1,2]", True),
    ("tombstone", None, False),
    ("empty", b"", False),
    ("blank", b"   ", False),
    ("truncated", b'{"data":{"id":1}', False),
    ("trailing text", b'{"data":{"id":1}} x', False),
    ("two documents", b'{"a":1} {"b":2}', False),
    ("comma continuation", b'{"a":1}, {"b":2}', False),
    ("member continuation", b'1, "x": 2', False),
    ("stray close", b"1]}", False),
    ("repeated key", b'{"data":{"id":1,"id":2}}', False),
    ("nested repeat", b'{"a":{"b":1,"b":1}}', False),
    ("not utf8", b'{"a":"\xff\xfe"}', False),
    ("single quotes", b"{'a':1}", False),
    ("not json", b"hello", False),
]


def test_envelope_validity(spark):
    rows = [(None, v, "t", 0, i, dt.datetime(2026, 3, 1), 0) for i, (_, v, _) in enumerate(VALUES)]
    records = spark.createDataFrame(rows, LOG_SCHEMA)
    decoded = {r["offset"] for r in envelope.decode_envelope(records).collect()}
    quarantined = {r["offset"]: r["reason"] for r in envelope.quarantine(records).collect()}
    for i, (label, value, valid) in enumerate(VALUES):
        assert (i in decoded) == valid, label
        assert (i in quarantined) == (not valid), label
        if not valid:
            assert quarantined[i] == ("null_value" if value is None else "invalid_json"), label


def test_fail_on_invalid(spark):
    rows = [(None, b"{", "t", 0, 0, dt.datetime(2026, 3, 1), 0)]
    records = spark.createDataFrame(rows, LOG_SCHEMA)
    assert envelope.decode_envelope(records).count() == 0
    with pytest.raises(Exception, match="invalid record"):
        envelope.decode_envelope(records, fail_on_invalid=True).collect()
