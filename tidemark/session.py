"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the operators rely on or benefit from. AQE splits the hot join keys
# of CDC tables (one order can own a large share of all detail rows) and
# coalesces small shuffle partitions; the RocksDB state store keeps large join
# state off the JVM heap and is required by the list-state outer-join operator.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "tidemark",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep snapshots, checkpoints and output folders there, so that every
    executor sees them and they survive the loss of any one machine.
    """
    directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        try:
            directory = spark.sparkContext.getCheckpointDir()
        except Exception:
            directory = None
    if not directory:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return directory.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the named job, under the shared folder."""
    return f"{shared_dir(spark)}/tidemark-runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and return it read back.

    For a batch job that reads one derived table several times (an outer join
    reads each side in its inner and anti-join parts): without it each read
    would decode the raw records again, since the parts prune different
    columns and Spark cannot share their scans. A reliable checkpoint, unlike
    a cache, survives the loss of the executors that computed it.
    """
    return df.checkpoint(eager=True)
