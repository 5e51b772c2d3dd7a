"""Sources, SQL forms and dimension reads against DuckDB and small built tables."""

import duckdb
import pytest
from pyspark.sql import functions as F

from tests import brute_force as bf
from tidemark.operators import dimension
from tidemark.plans import retail
from tidemark.sources import dimension as dim_source
from tidemark.sources import topics

SCALE = "sf0.001"


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/{SCALE}"


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("detail_log", "order_log", "version_log", "version_dim", "group_offsets"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables}/{name}.parquet'")
    return con


def _norm(row):
    out = []
    for v in row:
        if hasattr(v, "tzinfo") and v.tzinfo is not None:
            v = v.replace(tzinfo=None)
        if isinstance(v, (bytearray, memoryview)):
            v = bytes(v)
        out.append(v)
    return tuple(out)


@pytest.mark.parametrize(
    "job,sql",
    [
        (retail.topic_scan, retail.TOPIC_SCAN_SQL),
        (retail.group_offset_resume, retail.GROUP_OFFSET_RESUME_SQL),
        (retail.jdbc_dimension_scan, retail.JDBC_DIMENSION_SCAN_SQL),
    ],
)
def test_jobs_match_reference_sql(spark, tables, duck, job, sql):
    got = bf.multiset(_norm(r) for r in job(spark, tables).collect())
    want = bf.multiset(_norm(r) for r in duck.execute(sql).fetchall())
    assert got == want


def test_topic_list_parsing():
    assert topics.parse_topic_list(" a , b,,a , ") == ["a", "b"]
    assert topics.parse_topic_list(["x ", " y"]) == ["x", "y"]


def test_topic_filter_reaches_the_scan(spark, tables):
    plan = retail.topic_scan(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "In(topic" in plan


@pytest.mark.parametrize("how", ["INNER", "LEFT", "RIGHT", "FULL OUTER"])
def test_sql_over_views_equals_direct_join(spark, tables, how):
    d, o = retail.details(spark, tables), retail.orders(spark, tables)
    sql_rows = retail.sql_over_views(spark, d, o, how)
    direct = {"INNER": retail.inner_join, "LEFT": retail.left_join, "RIGHT": retail.right_join,
              "FULL OUTER": retail.full_join}[how](spark, tables)
    assert sql_rows.columns == direct.columns
    assert bf.multiset(tuple(r) for r in sql_rows.collect()) == bf.multiset(tuple(r) for r in direct.collect())


def test_star_names():
    from tidemark.operators.joins import star_names

    assert star_names(["id", "ID0", "x"], ["Id", "x", "y"]) == ["Id1", "x0", "y"]
    assert star_names(["id", "sales_order_id", "data_version", "create_time", "update_time"],
                      ["id", "data_string", "create_time", "update_time"]) == [
        "id0", "data_string", "create_time0", "update_time0"]


def test_lookup_condition_must_cover_the_key():
    with pytest.raises(ValueError, match="every dimension key"):
        dimension.validate_lookup_keys(["id"], [("data_version", "data_string")])
    dimension.validate_lookup_keys(["id"], [("data_version", "ID")])


def test_jdbc_split_read_returns_each_row_once(spark, tables):
    """In-process Derby stands in for the database; it is visible only to this JVM."""
    snapshot = retail.version_snapshot(spark, tables)
    url = "jdbc:derby:memory:tidemark_dim;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    (snapshot.withColumn("data_string", F.substring("data_string", 1, 2000))
     .write.format("jdbc").option("url", url).option("dbtable", "DATA_VERSION")
     .option("createTableColumnTypes", "data_string VARCHAR(2000)")
     .options(**props).mode("overwrite").save())
    whole = dim_source.read_jdbc(spark, url, "DATA_VERSION", dimension.DIMENSION_SCHEMA, properties=props)
    split = dim_source.read_jdbc(
        spark, url, "DATA_VERSION", dimension.DIMENSION_SCHEMA, num_partitions=4,
        lower_bound=1, upper_bound=40, properties=props,
    )
    assert split.rdd.getNumPartitions() == 4
    expected = bf.multiset(tuple(r) for r in snapshot.withColumn("data_string", F.substring("data_string", 1, 2000)).collect())
    assert bf.multiset(tuple(r) for r in whole.collect()) == expected
    assert bf.multiset(tuple(r) for r in split.collect()) == expected
    assert split.dtypes == [("id", "bigint"), ("data_string", "string"), ("create_time", "timestamp"), ("update_time", "timestamp")]


def test_quarantine_summary_counts_every_invalid_record(spark, tables):
    summary = retail.quarantine_summary(spark, tables)
    total = summary.agg(F.sum("records")).first()[0]
    assert total == retail.envelope_quarantine(spark, tables).count()
    assert set(summary.columns) == {"table", "topic", "partition", "reason", "hour", "records", "first_offset", "last_offset"}


def test_kafka_starting_offsets_from_group_commits(spark, tables):
    import json

    from tidemark.sources import offsets

    commits = spark.read.parquet(f"{tables}/group_offsets.parquet")
    topics = ("retail.sales_order", "retail.sales_order_detail")
    partitions = {topic: range(9) for topic in topics}
    spec = json.loads(offsets.starting_offsets_json(commits, "order-detail-join", topics, partitions))
    latest = {
        (r["topic"], r["partition"]): r["committed_offset"]
        for r in offsets.committed_offsets(commits, "order-detail-join").collect()
    }
    flat = {(t, int(p)): o for t, parts in spec.items() for p, o in parts.items()}
    assert flat == {(topic, p): latest.get((topic, p), -1) for topic in topics for p in range(9)}
    unknown = offsets.starting_offsets_json(commits, "no-such-group", "retail.sales_order", {"retail.sales_order": [0, 1]})
    assert json.loads(unknown) == {"retail.sales_order": {"0": -1, "1": -1}}


def test_entity_scan_prunes_columns_and_pushes_topics(spark, tables):
    plan = retail.sales_order_detail(spark, tables)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for scan in scans:
        assert "PushedFilters: [In(topic" in scan
        read_schema = scan[scan.index("ReadSchema"):]
        assert "key" not in read_schema and "timestampType" not in read_schema
