"""Byte-level BPE encoding and decoding with segment trees.

A piece of text starts as single bytes, and the neighbouring pair of lowest rank is
merged until no pair has a rank. A segment tree over the byte positions holds the
rank of the pair that begins at each position, and its root gives the leftmost pair
of lowest rank. A merge changes three positions: each change walks up the tree once.

Distinct pieces of similar length are merged side by side in numpy, one tree each.
"""

from __future__ import annotations

import base64
import functools
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How texts are cut before encoding: contractions, words, numbers and signs with the
# space before them, and runs of white space.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_NONE = np.int64(1 << 62)
# Pieces up to this many bytes are merged side by side; longer ones one by one.
_SHORT = 256
_AT_ONCE = 4096
# Below this, what Python and the split pattern take for a letter is the same.
_LATIN_END = "\u0250"
# Texts whose new words are merged together.
_TEXTS = 1000


class RecentlyUsed:
    """A dictionary of about ``most`` entries that gives up those not used for longest.

    New and used entries are kept in ``recent``. When that holds half of all entries it
    becomes ``older``, whose unused entries are dropped the next time.
    """

    def __init__(self, most: int):
        self.recent, self.older, self._half = {}, {}, most // 2

    def missing(self, keys: set) -> set:
        """The keys without an entry; all others are in ``recent`` afterwards."""
        new = keys.difference(self.recent)
        if len(self.recent) + len(new) > self._half:
            self.recent, self.older = {}, self.recent
            new = keys
        known = new.intersection(self.older)
        self.recent.update((key, self.older[key]) for key in known)
        return new - known


class BytePairEncoder:
    """Encodes and decodes by a file of base64 tokens and ranks; a token's id is its rank.

    The ids of about ``cache_words`` recently used words, and of as many pieces of words,
    are kept, so memory stays bounded whatever the texts hold.
    """

    def __init__(self, path: str, pattern: str = PATTERN, cache_words: int = 150_000):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._bytes = np.array([ranks[bytes([byte])] for byte in range(256)], np.int64)
        pairs = {
            (ranks[token[:cut]] << 32) + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self._pairs = pairs
        self._keys = np.array(sorted(pairs), np.int64)
        self._ranks = np.array([pairs[key] for key in self._keys.tolist()], np.int64)
        self._pattern = regex.compile(pattern)
        self._whole = {token: np.uint32(rank).astype("<u4").tobytes() for token, rank in ranks.items()}
        self._first, self._later, self._pieces = (RecentlyUsed(cache_words) for _ in range(3))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 32) + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where((self._keys[at] == keys) & (right >= 0), self._ranks[at], _NONE)

    def merge_many(self, pieces: list[bytes]) -> list[bytes]:
        """Ids (little-endian 32-bit) of pieces of similar length, merged side by side."""
        count, size = len(pieces), 1 << max(1, (max(map(len, pieces)) - 1).bit_length())
        lengths = np.array([len(piece) for piece in pieces])
        data = np.frombuffer(b"".join(piece.ljust(size, b"\0") for piece in pieces), np.uint8)
        spots = np.arange(size)
        # One column more, without a token, stands behind the last byte.
        ids = np.full((count, size + 1), -1, np.int64)
        ids[:, :size] = np.where(spots < lengths[:, None], self._bytes[data.reshape(count, size)], -1)
        after = np.tile(np.minimum(np.arange(1, size + 2), size), (count, 1))
        before = np.tile(np.arange(-1, size), (count, 1))
        tree = np.full((count, 2 * size), _NONE)
        ranks = self._rank(ids[:, :-1], ids[:, 1:])
        tree[:, size:] = np.where(ranks < _NONE, ranks * size + spots, _NONE)
        for level in range(size.bit_length() - 2, -1, -1):
            low = 1 << level
            tree[:, low : 2 * low] = tree[:, 2 * low : 4 * low].reshape(count, low, 2).min(axis=2)
        live, line = np.flatnonzero(tree[:, 1] < _NONE), tree.reshape(-1)
        while len(live):
            rank, spot = np.divmod(tree[live, 1], size)
            gone = after[live, spot]
            follows, leads = after[live, gone], before[live, spot]
            ids[live, spot], ids[live, gone] = rank, -1
            after[live, spot], before[live, follows] = follows, spot
            left = np.where(leads >= 0, ids[live, leads], -1)
            fresh = self._rank(np.concatenate([rank, left]), np.concatenate([ids[live, follows], rank]))
            changed = np.concatenate([spot, np.where(leads >= 0, leads, spot)])
            own = np.where(leads >= 0, fresh[len(live) :], fresh[: len(live)])
            fresh = np.concatenate([fresh[: len(live)], own])
            rows = np.concatenate([live, live, live])
            leaves = np.concatenate([changed, gone])
            values = np.where(fresh < _NONE, fresh * size + changed, _NONE)
            tree[rows, size + leaves] = np.concatenate([values, np.full(len(live), _NONE)])
            # The tree as one line of nodes, in which a row's root is at ``roots`` + 1.
            roots, nodes = rows * (2 * size), size + leaves
            for _ in range(size.bit_length() - 1):
                below = roots + (nodes & ~1)
                nodes = nodes >> 1
                line[roots + nodes] = np.minimum(line[below], line[below + 1])
            live = live[tree[live, 1] < _NONE]
        kept = ids >= 0
        coded, ends = ids[kept].astype("<u4").tobytes(), 4 * np.cumsum(kept.sum(axis=1))
        return [coded[start:end] for start, end in itertools.pairwise([0, *ends.tolist()])]

    def merge_one(self, piece: bytes) -> bytes:
        """Ids of one long piece, with the same tree in plain lists."""
        size, none, pairs = 1 << (len(piece) - 1).bit_length(), int(_NONE), self._pairs
        ids = [int(self._bytes[byte]) for byte in piece] + [-1]
        after, before = list(range(1, len(piece) + 2)), list(range(-1, len(piece)))

        def entry(spot: int) -> int:
            follows = ids[after[spot]]
            rank = pairs.get((ids[spot] << 32) + follows) if follows >= 0 else None
            return none if rank is None else rank * size + spot

        tree = [none] * size + [entry(spot) for spot in range(len(piece))]
        tree += [none] * (2 * size - len(tree))
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            rank, spot = divmod(tree[1], size)
            gone = after[spot]
            ids[spot], ids[gone] = rank, -1
            after[spot] = after[gone]
            before[after[spot]] = spot
            for leaf in {gone, spot, max(before[spot], 0)}:
                node = size + leaf
                tree[node] = none if ids[leaf] < 0 else entry(leaf)
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return np.array([one for one in ids if one >= 0], "<u4").tobytes()

    def _merge(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each piece with its ids. A piece that is a token as a whole needs no merging."""
        classes = {}
        for piece in pieces:
            coded = piece.encode("utf-8", "replace")
            if coded in self._whole:
                yield piece, self._whole[coded]
            elif len(coded) > _SHORT:
                yield piece, self.merge_one(coded)
            else:
                names, bytes_ = classes.setdefault((len(coded) - 1).bit_length(), ([], []))
                names.append(piece)
                bytes_.append(coded)
        for names, alike in classes.values():
            for at in range(0, len(alike), _AT_ONCE):
                yield from zip(names[at : at + _AT_ONCE], self.merge_many(alike[at : at + _AT_ONCE]))

    def _learn(self, words: set[str], space: str, known: RecentlyUsed) -> dict[str, bytes]:
        """The ids of at least the given words, each with ``space`` before it."""
        new, cut = known.missing(words), self._pattern.findall
        whole = {word for word in new if word.isalpha() and (word.isascii() or max(word) < _LATIN_END)}
        parts = {word: cut(space + word) for word in new - whole}
        fresh = self._pieces.missing({space + word for word in whole}.union(*parts.values()))
        ids = self._pieces.recent
        ids.update(self._merge(fresh))
        known.recent.update((word, ids[space + word]) for word in whole)
        known.recent.update((word, b"".join([ids[piece] for piece in pieces])) for word, pieces in parts.items())
        return known.recent

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Per text, the ids of the whole text as little-endian 32-bit integers; null is empty."""
        split = [_words(text or "") for text in texts]
        first = self._learn({words[0] for words in split}, "", self._first)
        later = self._learn(set().union(*(words[1:] for words in split)), " ", self._later)
        return [first[words[0]] + b"".join(map(later.__getitem__, words[1:])) for words in split]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that a text's ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_SPACES = re.compile(r"\s ")
_WORD_START = re.compile(r" (?=\S)")


def _words(text: str) -> list[str]:
    """Cut a text at spaces where no piece of the split pattern can reach across.

    A space begins a new piece when the character before it is no white space or
    the one behind it is none. All parts but the first have lost their leading space.
    """
    return _WORD_START.split(text) if _SPACES.search(text) else text.split(" ")


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> BytePairEncoder:
    """The encoder of this Python worker, kept across the tasks that it runs."""
    return BytePairEncoder(path)


def encode_documents(
    documents: DataFrame, ranks: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The token ids of every whole text, as ``ids`` beside the key.

    Null and empty texts have no ids. Keys may be null or repeated; each row is
    encoded on its own. An empty table gives an empty result. Other columns are
    not read. ``ranks`` is the path of the rank file on every machine.
    """
    kind = documents.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _TEXTS):
                some = batch.slice(at, _TEXTS)
                found = encoder(ranks).encode_batch(some.column(1).to_pylist())
                ends = np.cumsum([0, *(len(one) // 4 for one in found)]).astype(np.int32)
                ids = pa.array(np.frombuffer(b"".join(found), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.ListArray.from_arrays(pa.array(ends), ids)], [key, "ids"]
                )

    return documents.select(key, text).mapInArrow(encode, f"{key} {kind}, ids array<int>")


def decoded(ids: str, ranks: str) -> Column:
    """The bytes that a column of token ids stands for."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([encoder(ranks).decode(one.values.to_numpy()) for one in batch], pa.binary())

    return decode(ids)
