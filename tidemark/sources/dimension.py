"""Dimension tables read with a declared schema, from files or over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_declared(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """A dimension stored as files, read with its declared schema."""
    return conform(spark.read.format(fmt).load(path), schema)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    key: str = "id",
    num_partitions: int = 1,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A database table read over JDBC with a declared schema.

    With ``num_partitions > 1`` the read is split on ranges of ``key``
    between the bounds; each row is read exactly once. Connection settings
    (user, password, driver) go in ``properties``.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("customSchema", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields))
    )
    if num_partitions > 1:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a split read needs lower_bound and upper_bound")
        reader = (
            reader.option("partitionColumn", key)
            .option("numPartitions", str(num_partitions))
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
        )
    for name, value in (properties or {}).items():
        reader = reader.option(name, value)
    return conform(reader.load(), schema)


def read_jdbc_keys(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    keys: DataFrame,
    key: str = "id",
    group: int = 1000,
    most_groups: int = 1000,
    properties: dict[str, str] | None = None,
    quoted_key: str | None = None,
) -> DataFrame:
    """The rows of a database table whose integer ``key`` is among ``keys`` (one column).

    The database is asked for about ``group`` keys at a time, each group by one task.
    Keys that would need over ``most_groups`` groups are not sent: the whole table is
    then read and joined with them, so the driver never holds more than that many.
    NULL keys match nothing. ``quoted_key`` is the key as the database's SQL writes it,
    where that differs from its name.
    """
    wanted = keys.select(F.col(keys.columns[0]).cast("bigint").alias("_key")).dropna().distinct()
    groups = -(-wanted.count() // group)
    if groups > most_groups:
        rows = read_jdbc(spark, url, table, schema, key, properties=properties)
        return rows.join(wanted, F.col(key) == F.col("_key"), "left_semi")
    listed = wanted.groupBy(F.pmod(F.xxhash64("_key"), F.lit(max(1, groups)))).agg(
        F.array_join(F.collect_list(F.col("_key").cast("string")), ", ").alias("keys")
    )
    predicates = [f"{quoted_key or key} IN ({row['keys']})" for row in listed.collect()] or ["1 = 0"]
    declared = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    options = {**(properties or {}), "customSchema": declared}
    return conform(spark.read.jdbc(url, table, predicates=predicates, properties=options), schema)


def save_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write a dimension snapshot and return it read back, fixed for reruns and replays."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
