"""Numbers keep their digits, and times do not depend on the session's time zone."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions import times
from tidemark.operators import entities, joins

LONG_NUMBER = "12.3456789012345678901234567890123456789012"


def records(spark, images):
    rows = [
        (f'{{"data":{image}}}'.encode(), "t", 0, number) for number, image in enumerate(images)
    ]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")


@pytest.mark.parametrize("mode", ["null", "sentinel"])
def test_numbers_keep_their_digits(spark, mode):
    written = ["1.50", "123.0", "1e3", LONG_NUMBER, "7", '"1.50"']
    images = [f'{{"a":{text},"b":{text}}}' for text in written]
    typed = entities.typed(records(spark, images), ["t"], {"a": "string", "b": "decimal(38,18)"}, mode)
    found = [(row.a, row.b) for row in typed.orderBy("offset").collect()]
    assert [text for text, _ in found] == [text.strip('"') for text in written]
    assert [value for _, value in found] == [Decimal("1.5"), 123, 1000, None, 7, Decimal("1.5")]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Shanghai"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = ["2026-03-01 00:00:00", "2026-04-01 00:00:00", "2026-13-01 25:00:00", "2026-01-01 00:00:1000000000"]
        frame = spark.createDataFrame([(text,) for text in texts], "t string").coalesce(1)
        rows = frame.select(
            times.strict_date(F.col("t")).cast("string").alias("day"),
            times.ms_to_text(times.lenient_timestamp_ms(F.col("t"))).alias("lenient"),
            times.timestamp_to_text(times.strict_timestamp(F.col("t"))).alias("strict"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    late = dt.datetime(2026, 1, 1) + dt.timedelta(seconds=1_000_000_000)
    assert [row.day for row in rows] == ["2026-03-01", "2026-04-01", None, "2026-01-01"]
    assert [row.lenient for row in rows] == [*texts[:2], "2027-01-02 01:00:00", str(late)]
    assert [row.strict for row in rows] == [*texts[:2], None, None]


def test_absurd_time_fields_are_unusable(spark):
    texts = ["2026-1200001-01 00:00:00", "2026-01-99999999999999999999 00:00:00", "9999-12-31 24:00:00", "2026-01-36500001 00:00:00"]
    frame = spark.createDataFrame([(text,) for text in texts], "t string")
    assert {row[0] for row in frame.select(times.lenient_timestamp_ms(F.col("t"))).collect()} == {-1}


def test_watermarked_interval_join_drops_its_state(spark, scratch):
    """Both sides move on in time, so old rows must leave the state."""
    import os

    folders = []
    for side in ("left", "right"):
        folder = os.path.join(scratch, f"interval-{side}")
        for hour in range(4):
            rows = spark.range(50).select("id", F.timestamp_seconds(F.lit(hour * 3600) + F.col("id")).alias("at"))
            rows.coalesce(1).write.mode("append").parquet(folder)
        folders.append(folder)
    left, right = (
        spark.readStream.schema("id long, at timestamp").option("maxFilesPerTrigger", 1).parquet(folder)
        for folder in folders
    )
    left = left.withWatermark("at", "1 second")
    right = right.select(F.col("id").alias("other"), F.col("at").alias("when")).withWatermark("when", "1 second")
    near = joins.interval_condition(F.col("at"), F.col("when"))
    joined = left.join(right, (F.col("id") == F.col("other")) & near)
    query = (
        joined.writeStream.format("memory").queryName("near_rows")
        .option("checkpointLocation", os.path.join(scratch, "interval-state")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    removed = sum(state["numRowsRemoved"] for one in query.recentProgress for state in one["stateOperators"])
    assert spark.table("near_rows").count() > 0
    assert removed > 0
