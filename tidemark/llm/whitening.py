"""Whitening of vectors by a covariance that is added up exactly.

Entries are turned into whole numbers, so all sums are exact and do not depend on how
the rows are spread. Only squares are added up: those of every dimension, and those of
the sum of every two dimensions. Since (a + b)^2 = a^2 + b^2 + 2ab, the differences of
these variances give every cross-covariance. A dimension is centred before squaring.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 64
OFFSET = 1_000_000
# Whole numbers stay within this, so that sums of squares fit 38 digits.
_MOST = 1 << 45


def whole_numbers(column: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and the whole numbers of those, a row for each.

    A vector is unusable when it is null or has an entry that is null or not finite.
    Shorter vectors end in zeros.
    """
    usable = column.is_valid().to_numpy(zero_copy_only=False).copy()
    lengths = column.drop_null().value_lengths().to_numpy()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    row = np.repeat(np.arange(len(lengths)), lengths)
    good = np.bincount(row[~np.isfinite(flat)], minlength=len(lengths)) == 0
    usable[usable] = good
    entries = np.zeros((len(lengths), lengths.max(initial=0) if width is None else width))
    entries[row, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    return usable, np.clip(np.floor(STEPS * entries[good]), -_MOST, _MOST).astype(np.int64) + OFFSET


def _exact(numbers: np.ndarray, factor: int) -> np.ndarray:
    """The numbers in a type in which squares of ``factor`` times as much stay exact."""
    peak = max(1, int(np.abs(numbers).max(initial=0))) * factor
    return numbers if peak**2 * max(numbers.shape) < 1 << 62 else numbers.astype(object)


def pair_squares(centred: np.ndarray) -> np.ndarray:
    """Sums over all rows of the squared sum of every two dimensions.

    The diagonal holds the squares of single dimensions; entries below it stay 0.
    """
    centred = _exact(centred, 2)
    found = np.zeros((centred.shape[1],) * 2, object)
    for number in range(centred.shape[1]):
        found[number, number] = int((centred[:, number] ** 2).sum())
        sums = centred[:, number + 1 :] + centred[:, number : number + 1]
        found[number, number + 1 :] = (sums * sums).sum(axis=0)
    return found


def covariance(squares: np.ndarray, sums: list[int], rows: int) -> np.ndarray:
    """The covariance matrix from ``pair_squares`` of all rows and each dimension's sum."""
    width = len(sums)
    spread = [[rows * int(squares[i, j]) - (sums[i] + (i != j) * sums[j]) ** 2 for j in range(width)] for i in range(width)]
    found = np.zeros((width, width))
    for i in range(width):
        found[i, i] = spread[i][i] / rows**2
        for j in range(i + 1, width):
            found[i, j] = found[j, i] = (spread[i][j] - spread[i][i] - spread[j][j]) / (2 * rows**2)
    return found


def _add_up(vectors: DataFrame, part: Callable[[pa.Array], np.ndarray], kind: str) -> dict[tuple[int, int], int | float]:
    """Sums of the matrices that ``part`` gives for batches of vectors, by row and column."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((0, 0), object)
        for batch in batches:
            found = part(batch.column(0))
            if found.size > total.size:
                total, smaller = found.astype(object), total
                total[: len(smaller), : smaller.shape[1]] += smaller
            else:
                total[: len(found), : found.shape[1]] += found
        i, j = np.nonzero(total)
        values = [Decimal(int(x)) if "decimal" in kind else float(x) for x in total[i, j]]
        exact = pa.decimal128(38, 0) if "decimal" in kind else pa.float64()
        yield pa.RecordBatch.from_arrays(
            [pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(values, exact)], ["i", "j", "total"]
        )

    summed = vectors.mapInArrow(add, f"i int, j int, total {kind}").groupBy("i", "j").agg(F.sum("total").alias("total"))
    return {(row.i, row.j): int(row.total) if "decimal" in kind else row.total for row in summed.collect()}


def _sums(column: pa.Array) -> np.ndarray:
    """Per dimension the sum and the number of entries, behind a row with the number of vectors."""
    usable, numbers = whole_numbers(column)
    found = np.zeros((numbers.shape[1] + 1, 2), object)
    found[0] = len(numbers), 0
    found[1:, 0] = numbers.astype(object).sum(axis=0) if len(numbers) else 0
    found[1:, 1] = len(numbers)
    return found


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 32) -> DataFrame:
    """Project vectors on their principal components, scaled to a variance of 1.

    Every entry c becomes the whole number floor(64 * c) + 1,000,000. Returns, for each
    usable vector, a row for each of at most ``components`` components: the key under
    its own name, ``component`` (from 1, by falling variance), ``n`` (usable vectors),
    ``deviation`` (squared distance from the mean, times n squared, exact; null where
    it exceeds a long), ``whitened``, ``explained`` (the component's share of the whole
    variance) and ``identity_error`` (how far the covariance of all whitened values is
    from the identity at most, as measured on them).

    Vectors that are null or have an entry that is null or not finite are left out;
    shorter vectors end in zeros. Entries are cut off at 5e11. Directions without variance are
    no components, so one vector alone, or equal ones, give no rows; nor does an empty
    table. Keys may be null or repeated, and other columns are ignored. The driver holds
    matrices with a row and a column for each dimension, never vectors.
    """
    only = vectors.select(vector)
    first = _add_up(only, _sums, "decimal(38,0)")
    n = first.get((0, 0), 0)
    width = max((i for i, _ in first), default=0)
    # Vectors that lack a dimension have the whole number of zero there.
    sums = [first.get((i, 0), 0) + (n - first.get((i, 1), 0)) * OFFSET for i in range(1, width + 1)]
    middle = np.array([one // n for one in sums], np.int64)
    left = [one % n for one in sums]

    squares = np.zeros((width, width), object)
    centred = lambda column: whole_numbers(column, width)[1] - middle
    for (i, j), total in _add_up(only, lambda column: pair_squares(centred(column)), "decimal(38,0)").items():
        squares[i, j] = total
    spread = covariance(squares, left, n)
    variances, directions = np.linalg.eigh(spread)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > width * np.finfo(float).eps * variances.max(initial=0)]
    scaled = directions[:, order] / np.sqrt(variances[order])
    explained = (variances[order] / max(np.trace(spread), np.finfo(float).tiny)).tolist()

    project = lambda numbers: (numbers - np.array(left) / max(n, 1)) @ scaled

    def moments(column: pa.Array) -> np.ndarray:
        """Sums and products of whitened values, with a column of ones for the sums."""
        values = project(centred(column))
        values = np.column_stack([np.ones(len(values)), values])
        return values.T @ values

    seen = np.zeros((len(order) + 1,) * 2)
    for at, total in _add_up(only, moments, "double").items():
        seen[at] = total / n
    off = seen[1:, 1:] - np.outer(seen[0, 1:], seen[0, 1:]) - np.eye(len(order))
    identity_error = float(np.abs(off).max(initial=0))

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, numbers = whole_numbers(batch.column(1), width)
            values = project(numbers - middle)
            far = _exact(numbers - middle, 2 * n) * n - np.array(left, object if n >= 1 << 62 else np.int64)
            far = [one if one < 1 << 63 else None for one in (far**2).sum(axis=1).tolist()]
            ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
            lists = pa.ListArray.from_arrays(ends, pa.array(values.ravel()))
            keys = batch.column(0).filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays([keys, pa.array(far, pa.int64()), lists], ["id", "deviation", "values"])

    kind = vectors.schema[key].dataType.simpleString()
    rows = vectors.select(key, vector).mapInArrow(whitened, f"id {kind}, deviation long, values array<double>")
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return rows.select("id", "deviation", F.posexplode("values").alias("at", "whitened")).select(
        F.col("id").alias(key),
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "at").alias("explained"),
        F.lit(identity_error).alias("identity_error"),
    )
