"""Consumer-group offsets: where a group left off on each topic partition."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources import topics as topic_source


def committed_offsets(commits: DataFrame, group: str) -> DataFrame:
    """topic, partition, committed_offset: each partition's latest commit by the group.

    The latest commit is the one with the greatest commit time; on a tie the
    greater offset counts.
    """
    return (
        commits.filter(F.col("group_id") == F.lit(group))
        .groupBy("topic", "partition")
        .agg(
            F.max_by(F.col("committed_offset"), F.struct("commit_time", "committed_offset")).alias(
                "committed_offset"
            )
        )
    )


def resume_from_commits(
    records: DataFrame, commits: DataFrame, group: str, topics: str | Iterable[str]
) -> DataFrame:
    """Distinct records of the listed topics at or after the group's committed offsets.

    A partition without a commit starts at its latest offset, so none of its
    existing records are returned. The commit table has one row per
    partition, a size bounded by the topics' partition count, so it is
    broadcast.
    """
    start = F.broadcast(committed_offsets(commits, group))
    listed = topic_source.subscribed(records, topics)
    joined = listed.join(start, ["topic", "partition"], "inner").filter(
        F.col("offset") >= F.col("committed_offset")
    )
    return topic_source.distinct_records(joined.select(*topic_source.LOG_COLUMNS))


def group_backlog(records: DataFrame, commits: DataFrame, group: str, topics: str | Iterable[str]) -> DataFrame:
    """Where a group starts on each partition that has records, and how many await it.

    ``start_offset`` is the group's commit, or -1 (the latest offset) without one;
    ``end_offset`` follows the last record; ``backlog`` counts the distinct records
    from the start on, none where there is no commit.
    """
    listed = topic_source.subscribed(records, topics).select(*topic_source.COORDINATES).distinct()
    committed = F.broadcast(committed_offsets(commits, group))
    waiting = F.coalesce(F.col("offset") >= F.col("committed_offset"), F.lit(False))
    return (
        listed.join(committed, ["topic", "partition"], "left")
        .groupBy("topic", "partition")
        .agg(
            F.coalesce(F.max("committed_offset"), F.lit(-1).cast("long")).alias("start_offset"),
            (F.max("offset") + 1).alias("end_offset"),
            F.count_if(waiting).alias("backlog"),
        )
    )


def starting_offsets_json(
    commits: DataFrame, group: str, topics: str | Iterable[str], partitions: dict[str, Iterable[int]]
) -> str:
    """The ``startingOffsets`` option of Spark's Kafka source for a group's commits.

    ``partitions`` lists every partition of each topic, as the source rejects an
    option that leaves one out. Partitions without a commit start at the latest
    offset (-1). Collects one row per committed partition to the driver, a size
    bounded by the partition count.
    """
    names = topic_source.parse_topic_list(topics)
    missing = [name for name in names if name not in partitions]
    if missing:
        raise ValueError(f"no partitions are listed for {missing}")
    rows = committed_offsets(commits, group).filter(F.col("topic").isin(names)).collect()
    committed = {(row["topic"], row["partition"]): int(row["committed_offset"]) for row in rows}
    return json.dumps(
        {name: {str(p): committed.get((name, p), -1) for p in partitions[name]} for name in names}
    )
