"""Token ids of a corpus in files that keep every short document cheap to reach.

Each document's ids are compressed on their own with zstandard and a dictionary
that all documents share, so that even short ones shrink well. Documents lie in
ascending key order in blocks of about a megabyte. A block keeps the sizes of its
documents as an offset index, and the hash of its dictionary. One document is read
by decompressing its own bytes alone.

The files are written and read by Spark, so they can lie in any store it reaches:
``blocks`` holds the blocks and ``dictionary`` the one dictionary.
"""

from __future__ import annotations

import functools
import hashlib
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.labels import hashed_sample
from tidemark.llm.word_tokens import ID_TYPE, word_tokenizer

BLOCK_BYTES = 1 << 20
# Texts that are encoded together.
_AT_ONCE = 200
# What one document adds at most to the samples that the dictionary is trained on.
SAMPLE_BYTES = 1 << 15

_BLOCKS = """part int, start long, dictionary_hash string, first_key long, last_key long,
    keys array<long>, n_tokens array<long>, sizes array<long>, payload binary"""


def _pack_ids(ids: np.ndarray) -> bytes:
    """Ids as 16-bit integers where they fit, behind a byte that gives their width."""
    narrow = not len(ids) or ids.max() < 1 << 16
    return (b"\x02" + ids.astype("<u2").tobytes()) if narrow else (b"\x04" + ids.astype("<u4").tobytes())


def _unpack_ids(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(ID_TYPE)


def train_dictionary(
    documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", rows: int = 1000, size: int = 65536
) -> bytes:
    """A zstandard dictionary from the serialized ids of about ``rows`` documents of the whole table.

    Samples that are too few or too short to train on are the dictionary themselves;
    without any it is empty, which is valid too.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), _AT_ONCE):
                encoded = words.encode_batch(batch.column(0).slice(at, _AT_ONCE).to_pylist())
                packed = [_pack_ids(np.frombuffer(ids, ID_TYPE))[:SAMPLE_BYTES] for ids in encoded]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["ids"])

    chosen = hashed_sample(documents.select(key, text), rows, key, text).select(text)
    # Copies teach nothing new, and without them the samples stay within their bytes.
    samples = sorted(bytes(row.ids) for row in chosen.mapInArrow(pack, "ids binary").distinct().collect())
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    parts: int | None = None,
) -> None:
    """Encode every whole text, append ``end_id`` and write the files to a new folder.

    Null texts count as empty and hold the end id alone. Rows without a key come
    first, and repeated keys lie side by side. An empty table gives files without
    blocks. Only key and text are read. ``parts`` is the number of key ranges that
    are written in parallel, by default the session's shuffle partitions.
    """
    spark = documents.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dictionary = train_dictionary(documents, tokenizer, key, text)
    digest = hashlib.sha256(dictionary).hexdigest()
    cuts = [at / parts for at in range(1, parts)]
    bounds = documents.select(F.percentile_approx(F.col(key).cast("long"), cuts or [0.5])).first()[0]
    bounds = np.array(bounds or [], "i8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary)
        press = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=False)
        words, end = word_tokenizer(tokenizer), np.array([end_id], ID_TYPE).tobytes()
        for batch in batches:
            for at in range(0, len(batch), _AT_ONCE):
                some = batch.slice(at, _AT_ONCE)
                ids = [np.frombuffer(one + end, ID_TYPE) for one in words.encode_batch(some.column(1).to_pylist())]
                keys = some.column(0)
                part = np.searchsorted(bounds, keys.fill_null(np.iinfo("i8").min).to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.minimum(part, parts - 1), pa.int32()),
                        keys,
                        pa.array([len(one) for one in ids], pa.int64()),
                        pa.array([press.compress(_pack_ids(one)) for one in ids], pa.binary()),
                    ],
                    ["part", "key", "n_tokens", "frame"],
                )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, rows, held = None, 0, [], 0

        def block() -> pa.RecordBatch:
            keys, counts, frames = zip(*rows)
            known = [one for one in keys if one is not None]
            values = [
                part, start, digest, min(known, default=None), max(known, default=None),
                keys, counts, [len(one) for one in frames], b"".join(frames),
            ]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        for batch in batches:
            for new_part, one, count, frame in zip(*(column.to_pylist() for column in batch.columns)):
                if rows and (new_part != part or held >= BLOCK_BYTES):
                    yield block()
                    start, rows, held = (start + sum(row[1] for row in rows)) * (new_part == part), [], 0
                part = new_part
                rows.append((one, count, frame))
                held += len(frame)
        if rows:
            yield block()

    whole, many = pa.int64(), pa.list_(pa.int64())
    types = [pa.int32(), whole, pa.string(), whole, whole, many, many, many, pa.binary()]
    names = [field.split()[0] for field in _BLOCKS.split(",")]
    frames = documents.select(F.col(key).cast("long"), text).mapInArrow(
        encode, "part int, key long, n_tokens long, frame binary"
    )
    (
        frames.repartitionById(parts, "part")
        .sortWithinPartitions("part", "key")
        .mapInArrow(build, _BLOCKS)
        .write.option("compression", "uncompressed")
        .parquet(f"{path}/blocks")
    )
    spark.createDataFrame([(digest, dictionary)], "hash string, dictionary binary").write.parquet(
        f"{path}/dictionary"
    )


def read_tokens(spark: SparkSession, path: str, keys: list[int] | None = None) -> DataFrame:
    """Documents from the files: ``key``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` are
    little-endian unsigned 32-bit integers. With ``keys``, only blocks that can hold
    these keys are read and only their documents are decompressed.
    """
    digest, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    blocks = spark.read.parquet(f"{path}/blocks")
    # One number for each key range that was written.
    counts = blocks.select("part", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    totals = dict(counts.groupBy("part").sum("n").collect())
    order = sorted(totals)
    before = dict(zip(order, np.cumsum([0, *(totals[part] for part in order)]).tolist()))
    if keys is not None:
        holds = [F.lit(one).between(F.col("first_key"), F.col("last_key")) for one in keys]
        blocks = blocks.where(functools.reduce(operator.or_, holds, F.lit(False)))
    wanted = None if keys is None else set(keys)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary)
        press = zstandard.ZstdDecompressor(dict_data=shared)
        for batch in batches:
            for block in batch.to_pylist():
                if block["dictionary_hash"] != digest:
                    raise ValueError("a block was written with another dictionary")
                ends = np.cumsum(block["sizes"])
                starts = before[block["part"]] + block["start"] + np.cumsum([0, *block["n_tokens"][:-1]])
                chosen = [i for i, one in enumerate(block["keys"]) if wanted is None or one in wanted]
                ids = [
                    _unpack_ids(press.decompress(block["payload"][ends[i] - block["sizes"][i] : ends[i]])).tobytes()
                    for i in chosen
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block["keys"][i] for i in chosen], pa.int64()),
                        pa.array(starts[chosen], pa.int64()),
                        pa.array([len(one) // ID_TYPE.itemsize for one in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["key", "start", "n_tokens", "ids"],
                )

    return blocks.mapInArrow(unpack, "key long, start long, n_tokens long, ids binary")

