"""Equi-joins, interval joins and dimension joins with ``SELECT *`` column naming.

Output columns are all left columns, then all right columns; a right column
whose name is taken (compared without case) gets the smallest free numeric
suffix, starting at 0. The names are unique, so results can be written out.

Outer joins are built as the inner join plus the unmatched rows of each
preserved side (an anti-join against the other side's distinct keys). On CDC
tables one order can own a large share of the detail rows. Spark's adaptive
execution can split such a hot key for inner and anti joins, but not for
the streamed side of a full or right outer sort-merge join, so composing the
outer join keeps every part splittable. The inner and anti parts read the
same key-partitioned shuffle of the large side, which Spark reuses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import times

INNER, LEFT, RIGHT, FULL = "inner", "left", "right", "full"
JOIN_TYPES = (INNER, LEFT, RIGHT, FULL)


def star_names(left: Sequence[str], right: Sequence[str]) -> list[str]:
    """Names for the right columns under ``SELECT *`` naming."""
    taken = {name.lower() for name in left}
    renamed = []
    for name in right:
        new = name
        if new.lower() in taken:
            n = 0
            while f"{name}{n}".lower() in taken:
                n += 1
            new = f"{name}{n}"
        taken.add(new.lower())
        renamed.append(new)
    return renamed


def star_right(left: DataFrame, right: DataFrame) -> DataFrame:
    """``right`` with its columns renamed so they can follow ``left``'s."""
    names = star_names(left.columns, right.columns)
    return right.select(*[F.col(f"`{old}`").alias(new) for old, new in zip(right.columns, names)])


def _key_name(left: DataFrame, right: DataFrame, right_key: str) -> str:
    return star_names(left.columns, right.columns)[right.columns.index(right_key)]


def _typed_padding(df: DataFrame, other: DataFrame, order: list[str]) -> DataFrame:
    """Pad ``df`` with NULL columns of ``other``'s types, in ``order``."""
    types = dict(other.dtypes)
    present = set(df.columns)
    return df.select(
        *[F.col(c) if c in present else F.lit(None).cast(types[c]).alias(c) for c in order]
    )


def equi_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = INNER,
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``left[left_key] = right[right_key]`` with ``SELECT *`` naming.

    NULL keys never match. ``condition`` is an extra predicate over the
    output column names, for example an interval bound. Unmatched rows of a
    preserved side are padded with NULLs and keep their multiplicity.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}, not {how!r}")
    renamed = star_right(left, right)
    rkey = _key_name(left, right, right_key)
    on = F.col(left_key) == F.col(rkey)
    if condition is not None:
        on = on & condition
    pairs = left.join(renamed, on, "inner")
    if how == INNER:
        return pairs
    order = left.columns + renamed.columns
    parts = [pairs]
    if how in (LEFT, FULL):
        parts.append(_typed_padding(_unmatched(left, left_key, renamed, rkey, condition), renamed, order))
    if how in (RIGHT, FULL):
        parts.append(_typed_padding(_unmatched(renamed, rkey, left, left_key, condition), left, order))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def unique_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """All left rows with the one right row of their key, or NULLs; names as in ``SELECT *``.

    ``right_key`` is unique, so a hot left key can be split over tasks.
    """
    return left.join(star_right(left, right), F.col(left_key) == F.col(_key_name(left, right, right_key)), "left")


def _unmatched(
    side: DataFrame, key: str, other: DataFrame, other_key: str, condition: Column | None
) -> DataFrame:
    """Rows of ``side`` with no partner in ``other``."""
    if condition is None:
        # Only the distinct keys of the other side are needed; the partial
        # aggregate runs before the shuffle, so a hot key costs one row per task.
        keys = other.select(F.col(other_key).alias("_match_key")).dropna().distinct()
        return side.join(keys, F.col(key) == F.col("_match_key"), "left_anti")
    return side.join(other, (F.col(key) == F.col(other_key)) & condition, "left_anti")


def time_of(df: DataFrame, name: str) -> Column:
    """The named time column as a timestamp; a text time is read strictly as UTC."""
    return times.strict_timestamp(F.col(name)) if dict(df.dtypes)[name] == "string" else F.col(name)


def hot_keys(rows: DataFrame, key: str, partitions: int) -> dict[int, int]:
    """Integer keys with more rows than an even share of one partition, and how many shares they hold.

    At most ``partitions`` keys can be that frequent. ``rows`` may be a sample.
    """
    counts = rows.rollup(key).agg(F.count("*").alias("_rows"), F.grouping(key).alias("_all"))
    # The total and a group of NULL keys may come on top of the hot keys.
    most = counts.orderBy(F.desc("_all"), F.desc("_rows")).limit(partitions + 2).collect()
    total = most[0]["_rows"] if most else 0
    return {
        row[key]: -(-row["_rows"] * partitions // total)
        for row in most
        if row[key] is not None and row["_rows"] * partitions > total
    }


def _parts_of(key: str, hot: dict[int, int]) -> Column:
    if not hot:
        return F.lit(1)
    known = F.create_map(*[F.lit(x).cast("bigint") for pair in hot.items() for x in pair])
    return F.coalesce(F.try_element_at(known, F.col(key).cast("bigint")), F.lit(1).cast("bigint"))


def spread(left: DataFrame, right: DataFrame, left_key: str, right_key: str, hot: dict[int, int]) -> tuple[DataFrame, DataFrame]:
    """Deal the left rows of each hot key over its parts and repeat its right rows in each of them.

    Joined where ``_part = _right_part``, the pairs are the same, but the left rows of
    a hot key are kept in several state partitions of a stream join. All other keys
    have one part, so only the right rows of hot keys are repeated.
    """
    part = F.pmod(F.xxhash64(*left.columns), _parts_of(left_key, hot))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), _parts_of(right_key, hot) - 1))
    return left.withColumn("_part", part.cast("bigint")), right.withColumn("_right_part", every)


def interval_condition(
    left_time: Column,
    right_time: Column,
    lower_seconds: int = 240,
    upper_seconds: int = 240,
) -> Column:
    """``left_time - lower <= right_time <= left_time + upper``, bounds included.

    The bounds are interval arithmetic, which a watermarked stream join reads to
    tell when state can be dropped.
    """
    lower, upper = (F.make_dt_interval(secs=F.lit(seconds)) for seconds in (lower_seconds, upper_seconds))
    return (right_time >= left_time - lower) & (right_time <= left_time + upper)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    lower_seconds: int = 240,
    upper_seconds: int = 240,
) -> DataFrame:
    """Inner equi-join whose right time lies within the bounds around the left time.

    A text time on either side is read strictly as UTC. Rows with a NULL key
    or time never match.
    """
    renamed = star_right(left, right)
    rkey = _key_name(left, right, right_key)
    rtime = _key_name(left, right, right_time)

    on = (F.col(left_key) == F.col(rkey)) & interval_condition(
        time_of(left, left_time), time_of(renamed, rtime), lower_seconds, upper_seconds
    )
    return left.join(renamed, on, "inner")


def dimension_join(
    facts: DataFrame,
    dimension: DataFrame,
    fact_key: str,
    dimension_key: str = "id",
) -> DataFrame:
    """Inner join of facts with a dimension; NULL and unmatched keys give no row.

    Spark broadcasts the dimension when its size in bytes allows it. Pass a saved
    snapshot so that reruns see the same rows and Spark knows that size.
    """
    renamed = star_right(facts, dimension)
    dkey = _key_name(facts, dimension, dimension_key)
    return facts.join(renamed, F.col(fact_key) == F.col(dkey), "inner")
