"""How far the word use of each source departs from other sources of its language.

A text is cut into terms by one byte table, which lowers A-Z and blanks everything in
ASCII that is no letter. Each text is counted on its own; a task adds up the counts
of its texts per language and source, so only distinct terms leave it. Languages are
compared on the terms that enough of their documents hold.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize

# Lower-case letters and all bytes of other alphabets stay; A-Z are lowered; the rest are blanks.
TERM_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 97 <= byte <= 122 or byte >= 128 else 32 for byte in range(256)
)
# Shares are whole numbers of this many parts.
PARTS = 10**9


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in a text of UTF-8 bytes."""
    return Counter(text.translate(TERM_BYTES).split())


def shares(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(PARTS * (count + 2) / (total + 2 * terms)), exact for totals below 2**53.

    The division is done in three steps of a thousand, which keeps within 64 bits.
    """
    whole, rest, scale = np.int64(0), np.asarray(counts, np.int64) + 2, np.asarray(total, np.int64) + 2 * terms
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, scale)
        whole = whole * 1000 + more
    return 1 + whole


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / (p + q)), a term's part in how far two shares are apart."""
    return (p - q) ** 2 // (p + q)


def count_terms(documents: DataFrame, text: str, lang: str, source: str, most: int = 300_000) -> DataFrame:
    """``docs`` and ``count`` of each ``term`` by ``lang`` and ``source``.

    Each language and source also has a row with an empty term, so that groups whose
    texts hold no term are known. A task hands on its sums whenever it holds over
    ``most`` distinct terms, which bounds its memory.
    """

    def sums(groups: dict) -> pa.RecordBatch:
        rows = [
            (*group, term, docs[term], count)
            for group, (counts, docs) in groups.items()
            for term, count in [(b"", 0), *counts.items()]
        ]
        langs, sources, terms, docs, counts = zip(*rows)
        texts = [pa.array(one, pa.binary()).view(pa.string()) for one in (langs, sources, terms)]
        return pa.RecordBatch.from_arrays(
            [*texts, pa.array(docs, pa.int64()), pa.array(counts, pa.int64())],
            ["lang", "source", "term", "docs", "count"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, held = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            columns = [column.cast(pa.binary()) for column in batch.columns]
            for *group, value in zip(*columns):
                counts, docs = groups[tuple(one.as_py() for one in group)]
                found, before = term_counts(value.as_py()), len(counts)
                counts.update(found)
                docs.update(found.keys())
                held += len(counts) - before
                if held > most:
                    yield sums(groups)
                    groups.clear()
                    held = 0
        if groups:
            yield sums(groups)

    filled = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (lang, source, text)]
    counted = documents.select(*filled).mapInArrow(count, "lang string, source string, term string, docs long, count long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"))


def compare_sources(
    documents: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    least_docs: int = 10,
    top: int = 10,
) -> DataFrame:
    """Each source's distance from the other sources of its language, and its own words.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part
    ``pair`` the item is another source of the language and the value sums the
    divergence of all terms that at least ``least_docs`` documents of the language
    hold. In part ``term`` the items are the ``top`` terms that the source uses more
    than its language does, by their divergence. Ranks begin at 1 with the largest
    value; equal values rank by item.

    Null texts, languages and sources count as empty. Sources without terms are
    compared as well; in a language without common terms every distance is 0. Repeated
    rows count as often as they occur. An empty table gives an empty result, and other
    columns are ignored. The list of sources is held in memory; the result holds a
    row for every two of them.
    """
    counts = materialize(count_terms(documents, text, lang, source))
    groups = counts.where("term = ''").select("lang", "source")
    kept = materialize(
        counts.where("term != ''")
        .groupBy("lang", "term")
        .agg(
            F.sum("docs").alias("docs"),
            F.sum("count").alias("total"),
            F.collect_list(F.struct("source", "count")).alias("sources"),
        )
        .where(F.col("docs") >= least_docs)
    )
    terms = {row.lang: row.terms for row in kept.groupBy("lang").agg(F.count("*").alias("terms")).collect()}
    totals = kept.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sizes: dict[str, dict[str, int]] = defaultdict(dict)
    for row in groups.join(totals, ["lang", "source"], "left").orderBy("lang", "source").collect():
        sizes[row.lang][row.source] = row.total or 0

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for one in pc.unique(batch["lang"]).to_pylist():
                rows = batch.filter(pc.equal(batch["lang"], one))
                names, total = pa.array(sizes[one], pa.string()), np.array(list(sizes[one].values()))
                entries = rows["sources"].flatten()
                row = np.repeat(np.arange(len(rows)), rows["sources"].value_lengths())
                column = pc.index_in(entries.field("source"), names).to_numpy()
                found = np.zeros((len(rows), len(names)), np.int64)
                found[row, column] = entries.field("count").to_numpy()
                p = shares(found, total, terms[one])
                pairs = sums.setdefault(one, np.zeros((len(names), len(names)), np.int64))
                for number in range(len(names)):
                    pairs[number] += divergence(p, p[:, number : number + 1]).sum(axis=0)
                q = shares(rows["total"].to_numpy(), total.sum(), terms[one])[:, None]
                row, column = np.nonzero((found > 0) & (p > q))
                yield _parts(one, names.take(column), "term", rows["term"].take(row), divergence(p, q)[row, column])
        for one, pairs in sums.items():
            names = pa.array(sizes[one], pa.string())
            row, column = np.nonzero(~np.eye(len(names), dtype=bool))
            yield _parts(one, names.take(row), "pair", names.take(column), pairs[row, column])

    schema = "lang string, source string, part string, item string, value long"
    compared = kept.select("lang", "term", "total", "sources").mapInArrow(compare, schema)
    compared = materialize(compared)
    distances = compared.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = (
        groups.join(groups.withColumnRenamed("source", "item"), "lang")
        .where("source != item")
        .join(distances, ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    own = compared.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(own)


def _parts(lang: str, sources: pa.Array, part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
    same = [pa.repeat(pa.scalar(one, pa.string()), len(values)) for one in (lang, part)]
    return pa.RecordBatch.from_arrays(
        [same[0], sources, same[1], items, pa.array(values, pa.int64())], ["lang", "source", "part", "item", "value"]
    )
