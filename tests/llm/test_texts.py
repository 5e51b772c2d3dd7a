"""Corpus operators on small made-up rows, against brute force and exact round trips."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import byte_bpe, exact_dedup, packing, shards, simhash, token_store
from tidemark.llm.components import connected_components

SCHEMA = "doc_id long, text string, start string, kept string"
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def made_up_rows():
    """Null, empty, repeated, near-equal and long texts, with columns named like results."""
    pick = random.Random(4)
    long_text = " ".join(pick.choice("ab cde fgh éñ ß 漢字 12 x.y".split()) for _ in range(30_000))
    texts = [None, "", " \n\t", "One two.", "ONE TWO.", "Één twee", "één twee", "a", "<|endoftext|> 's I'll", long_text, long_text + " end"]
    rows = [(number, text, "x", None) for number, text in enumerate(texts)]
    return [*rows, (None, "One two.", None, None), (None, None, None, None), rows[3], rows[3]]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_exact_copies_equal_brute_force(documents, empty):
    groups = defaultdict(list)
    for key, text, *_ in made_up_rows():
        groups[hashlib.sha256(lowered(text).encode()).hexdigest()].append(key)
    expected = sorted(
        (str(key), str(max((k for k in keys if k is not None), default=None)), len(keys), digest)
        for digest, keys in groups.items()
        for key in keys
    )
    for support in (0.001, 0.3):
        found = exact_dedup.find_copies(documents, support=support).collect()
        assert expected == sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found)
        assert sum(row.kept for row in found) == len(groups)
    left = exact_dedup.drop_copies(documents)
    assert left.columns == documents.columns and left.count() == len(groups)
    clashing = documents.select("*", *(F.lit(1).alias(name) for name in ("text_sha256", "_keep", "_digest", "count", "kept_")))
    left = exact_dedup.drop_copies(clashing)
    assert left.columns == clashing.columns and left.count() == len(groups)
    assert exact_dedup.find_copies(empty).count() == 0


def test_shards_are_even_and_gapless(spark, documents, empty):
    many = spark.range(1003).selectExpr("id doc_id", "string(id) text")
    for table, count in ((many, 1003), (documents, len(made_up_rows()))):
        slots = defaultdict(list)
        for row in shards.assign_shards(table, 7).collect():
            slots[row.shard].append(row.slot)
        assert sum(map(len, slots.values())) == count
        sizes = [len(slots[shard]) for shard in range(7)]
        assert max(sizes) - min(sizes) <= 1
        assert all(sorted(one) == list(range(len(one))) for one in slots.values())
    assert shards.assign_shards(empty, 7).count() == 0


def test_any_near_fingerprints_meet_under_some_mask():
    pick = random.Random(2)
    for radius in (1, 2, 3):
        masks = simhash.covering_masks(radius)
        for _ in range(2000):
            flips = sum(1 << bit for bit in pick.sample(range(64), radius))
            assert any(mask & flips == 0 for mask in masks)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[n : n + 3]), 42) for n in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(one >> bit & 1 for one in hashes) > len(hashes))


def test_fingerprints_equal_the_plain_rule():
    for _, text, *_ in made_up_rows():
        assert simhash.fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_near_groups_equal_brute_force(spark, documents, empty):
    pick = random.Random(3)
    centre = pick.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in pick.sample(range(48, 64), pick.randint(0, 6))) for _ in range(300)}
    prints |= {pick.getrandbits(64) for _ in range(100)}
    values = np.array(sorted(one - (one >> 63 << 64) for one in prints))
    near = [[((int(a) ^ int(b)) % 2**64).bit_count() <= 3 for a in values] for b in values]
    first = simhash.star_links(np.array(near))
    frame = spark.createDataFrame([(int(v),) for v in values], "print long")
    for block in (32, 1024):
        roots = dict(connected_components(simhash.near_pairs(frame, 3, block)).collect())
        assert [roots.get(int(v), int(v)) for v in values] == values[first].tolist()
    found = {r.doc_id: r for r in simhash.near_duplicates(documents).collect() if r.doc_id is not None}
    assert {found[key].fingerprint for key in (0, 1, 2)} == {"0" * 16}
    assert found[4].component_id == 3 and found[2].component_id == 0
    assert simhash.near_duplicates(empty).count() == 0 and simhash.keep_first(empty).count() == 0


def test_components_of_a_long_chain(spark):
    pick = random.Random(5)
    names = pick.sample(range(10_000), 200)
    links = spark.createDataFrame(list(zip(names, names[1:])), "a long, b long")
    assert dict(connected_components(links).collect()) == {n: min(names) for n in names if n != min(names)}


def expected_ids(text):
    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_stored_tokens_come_back_in_order(spark, documents, empty, scratch):
    token_store.write_tokens(documents, f"{scratch}/tokens", WORDS, end_id=2, parts=4)
    rows = sorted(token_store.read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda row: row.start)
    keys = [row.key for row in rows]
    assert keys == sorted(keys, key=lambda key: (key is not None, key))
    texts, at = {(key, zlib.crc32(np.array([*expected_ids(text), 2], "<u4"))) for key, text, *_ in made_up_rows()}, 0
    for row in rows:
        assert row.start == at and (row.key, zlib.crc32(row.ids)) in texts
        at += row.n_tokens
    assert len(rows) == len(made_up_rows())
    assert [row.key for row in token_store.read_tokens(spark, f"{scratch}/tokens", [9]).collect()] == [9]
    token_store.write_tokens(empty, f"{scratch}/no-tokens", WORDS, end_id=2)
    assert token_store.read_tokens(spark, f"{scratch}/no-tokens").count() == 0


def test_dictionary_fits_the_whole_table(spark):
    first = F.concat(F.lit("the river and the old town "), F.col("id").cast("string"))
    last = F.concat(F.lit("seven purple lanterns hang above a quiet harbour "), F.col("id").cast("string"))
    documents = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 1500, first).otherwise(last).alias("text"))
    dictionary = token_store.train_dictionary(documents, WORDS)
    for words in ("river and the old town", "purple lanterns hang above a quiet"):
        assert np.array(expected_ids(" " + words), "<u2").tobytes() in dictionary
    assert token_store.train_dictionary(documents.limit(2), WORDS)
    assert token_store.train_dictionary(documents.limit(0), WORDS) == b""


def test_recently_used_entries_are_kept():
    known = byte_bpe.RecentlyUsed(8)
    for number in range(20):
        keys = {"always", number}
        missing = known.missing(keys)
        assert missing == ({"always", number} if number == 0 else {number})
        known.recent.update((key, key) for key in missing)
        assert all(known.recent[key] == key for key in keys) and len(known.recent) + len(known.older) <= 9


def test_packed_pieces_hold_every_token_once(documents, empty):
    rows = packing.pack_documents(documents.where("doc_id is not null").dropDuplicates(["doc_id"]), WORDS, end_id=1).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    texts = {key: text for key, text, *_ in made_up_rows() if key is not None}
    for key, text in texts.items():
        joined = b"".join(row.ids for row in sorted(pieces[key], key=lambda row: row.start))
        assert np.frombuffer(joined, "<u4").tolist() == [*expected_ids(text), 1]
    for one in sequences.values():
        one.sort(key=lambda row: row.offset)
        assert [row.offset for row in one] == [sum(r.length for r in one[:n]) for n in range(len(one))]
        assert sum(row.length for row in one) <= 2048
    assert packing.pack_documents(empty, WORDS, end_id=1).count() == 0


def test_packing_keeps_all_limits():
    pick = random.Random(6)
    packer = packing.Packer(tokens=100, segments=4, loss_tokens=60)
    lengths = [pick.randint(1, 90) for _ in range(300)]
    packer.add([(n, 0, np.zeros(length), pick.randint(0, length)) for n, length in enumerate(lengths)])
    total = 0
    while packer.pool:
        pieces = packer.fill()
        assert pieces and len(pieces) <= 4
        assert sum(len(ids) for _, _, ids, _ in pieces) <= 100
        assert sum(max(0, len(ids) - prompt) for _, _, ids, prompt in pieces) <= 60
        total += sum(len(ids) for _, _, ids, _ in pieces)
    assert total == sum(lengths)


def test_pieces_merged_together_equal_pieces_merged_alone():
    pick, own = random.Random(2), byte_bpe.encoder(BYTES)
    # Pieces made up for the test; lengths from 2 bytes on share one call.
    for most in (2, 3, 16, 17, 200):
        pieces = ["".join(pick.choices("aeinrst 漢é", k=most)).encode()[: pick.randint(2, most)] for _ in range(50)]
        assert own.merge_many(pieces) == [own.merge_one(piece) for piece in pieces]


def test_byte_tokens_equal_the_library(spark, documents):
    with open(BYTES, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("same", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick, own = random.Random(1), byte_bpe.encoder(BYTES)
    signs = [*"abé'’.,9 \n\t\x1c\x85\xa0漢", "'s", "  ", " \n", "the", " and"]
    texts = ["".join(pick.choices(signs, k=pick.randint(0, 20))) for _ in range(3000)] + ["ab" * 3000, " " * 900]
    for text, ids in zip(texts, own.encode_batch(texts)):
        ids = np.frombuffer(ids, "<u4")
        assert ids.tolist() == library.encode_ordinary(text)
        assert own.decode(ids) == text.encode()
    found = byte_bpe.encode_documents(documents, BYTES).withColumn("back", byte_bpe.decoded("ids", BYTES)).collect()
    assert sorted(bytes(row.back) for row in found) == sorted((text or "").encode() for _, text, *_ in made_up_rows())
