"""Typed entity tables against the plain-Python rules, on clean and odd tables."""

import pytest
from pyspark.sql import functions as F

from tests import brute_force as bf
from tests.conftest import read_rows
from tidemark.operators import entities
from tidemark.plans import retail
from tidemark.streaming import mirror

SCALES = ["sf0.001", "odd"]


def rows_of(df):
    return bf.multiset(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("mode", ["null", "sentinel"])
def test_details_match_rules(spark, data_dir, scale, mode):
    tables = f"{data_dir}/{scale}"
    raw = read_rows(spark, f"{tables}/detail_log.parquet")
    expected = bf.multiset(bf.details(raw, mode))
    got = rows_of(retail.details(spark, tables, mode))
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("mode", ["null", "sentinel"])
def test_orders_match_rules(spark, data_dir, scale, mode):
    tables = f"{data_dir}/{scale}"
    raw = read_rows(spark, f"{tables}/order_log.parquet")
    expected = bf.multiset(bf.orders(raw, mode))
    got = rows_of(retail.orders(spark, tables, mode))
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_order_joins(spark, data_dir, scale, how):
    tables = f"{data_dir}/{scale}"
    d = bf.details(read_rows(spark, f"{tables}/detail_log.parquet"))
    o = bf.orders(read_rows(spark, f"{tables}/order_log.parquet"))
    expected = bf.multiset(bf.join(d, o, how))
    got = rows_of(getattr(retail, f"{how}_join")(spark, tables))
    assert got == expected


def _parses(rows):
    """How many times the plan parses the wrapped text of a record."""
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    return plan.count("parseJson(concat([")


def _longest_method(rows):
    """Bytes of the longest method that Spark generates for a plan."""
    stages = rows._jdf.queryExecution().debug().codegenToSeq()
    return max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))


def _records(spark):
    text = F.col("id").cast("string")
    return spark.range(1).select(
        text.cast("binary").alias("value"), text.alias("topic"), F.col("id").cast("int").alias("partition"),
        F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp"),
    )


@pytest.mark.parametrize("repeated", [False, True])
def test_typed_rows_are_parsed_once_by_compiled_code(spark, repeated):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = entities.sales_order_detail(_records(session), repeated=repeated)
    assert _parses(rows) == 1
    # The JVM never compiles a method of more than 8,000 bytes.
    assert _longest_method(rows) < 8000


def test_changes_of_a_mirrored_table_are_parsed_once(spark):
    changes = mirror.change_rows(_records(spark), "0", {"id": "long", "sales_order_id": "long"})
    assert _parses(changes) == 1
