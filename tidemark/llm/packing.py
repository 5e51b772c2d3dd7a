"""Packing of token sequences under several limits at once.

Sequences for training are limited in their tokens, in the number of examples they
hold and in the tokens that bear loss. Placing examples is vector bin packing: each
is a vector of what it takes from every limit. A sequence is filled by taking, time
after time, the example whose vector has the largest dot product with the room left,
so examples that need much of what is plentiful go first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.word_tokens import ID_TYPE, word_tokenizer

# Examples among which a sequence chooses; they are held in a task's memory.
POOL = 2048
# Shorter pieces than this are not cut off to fill a sequence.
LEAST_PIECE = 8


class Packer:
    """Fills sequences from a pool of examples and cuts examples to fill gaps.

    An example is ``(name, start, ids, prompt)``: the piece of document ``name`` that
    begins at token ``start``, whose first ``prompt`` tokens bear no loss.
    """

    def __init__(self, tokens: int, segments: int, loss_tokens: int):
        self.limits = np.array([tokens, segments, loss_tokens], float)
        self.pool: list[tuple] = []
        self.needs = np.zeros((0, 3))

    def add(self, examples: list[tuple]) -> None:
        needs = [(len(ids), 1, max(0, len(ids) - prompt)) for _, _, ids, prompt in examples]
        self.pool += examples
        self.needs = np.concatenate([self.needs, np.array(needs, float).reshape(-1, 3)])

    def fill(self) -> list[tuple]:
        """Take one sequence's pieces out of the pool."""
        room, pieces, taken = self.limits.copy(), [], []
        free = np.ones(len(self.pool), bool)
        scaled = self.needs / self.limits**2
        while free.any() and room[0] > 0 and room[1] > 0:
            fits = free & (self.needs <= room).all(axis=1)
            if fits.any() and room[1] > 1:
                best = int(np.where(fits, scaled @ room, -1).argmax())
                pieces.append(self.pool[best])
                room -= self.needs[best]
            else:
                # Nothing fits whole, or it is the last place: the longest example gives a piece.
                best = int(np.where(free, self.needs[:, 0], -1).argmax())
                name, start, ids, prompt = self.pool[best]
                cut = int(min(len(ids), room[0], prompt + room[2]))
                if cut < min(LEAST_PIECE, len(ids)):
                    break
                pieces.append((name, start, ids[:cut], prompt))
                room -= (cut, 1, max(0, cut - prompt))
                if cut < len(ids):
                    self.pool[best] = (name, start + cut, ids[cut:], max(0, prompt - cut))
                    rest = len(ids) - cut
                    self.needs[best] = rest, 1, max(0, rest - max(0, prompt - cut))
                    free[best] = False
                    continue
            free[best] = False
            taken.append(best)
        for i in sorted(taken, reverse=True):
            del self.pool[i]
        self.needs = np.delete(self.needs, taken, axis=0)
        return pieces


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    prompt_tokens: str | None = None,
    tokens: int = 2048,
    segments: int = 256,
    loss_tokens: int | None = None,
) -> DataFrame:
    """Pack all tokens of all texts into sequences of at most ``tokens`` tokens.

    A document is its text's ids and ``end_id``. Returns one row per piece: the key
    under its own name, ``start`` (tokens of the document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the sequence) and
    ``ids`` (little-endian unsigned 32-bit integers). Every token lies in exactly one
    piece, and only the last sequences of a task can have much padding.

    ``prompt_tokens`` names a column with the number of leading tokens that bear no
    loss; without it all tokens bear loss. ``loss_tokens`` limits the others in each
    sequence. Null texts count as empty and hold the end id alone; null or negative
    prompts count as none. Keys may be null or repeated. Texts of any length are cut.
    An empty table gives an empty result. Only the named columns are read.

    Each task packs the rows it reads, so nothing is shuffled.
    """
    limits = (tokens, segments, loss_tokens or tokens)
    prompt = F.greatest(F.coalesce(F.col(prompt_tokens), F.lit(0)), F.lit(0)) if prompt_tokens else F.lit(0)
    kind = documents.schema[key].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, words = Packer(*limits), word_tokenizer(tokenizer)
        end, number = np.array([end_id], ID_TYPE).tobytes(), TaskContext.get().partitionId() << 36
        type_of_key = None

        def write(sequences: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal number
            rows = []
            for pieces in sequences:
                at = 0
                for (name, total), start, ids, _ in pieces:
                    rows.append((name, start, len(ids), total, number, at, ids.tobytes()))
                    at += len(ids)
                number += 1
            columns = list(zip(*rows))
            types = [type_of_key, *[pa.int64()] * 5, pa.binary()]
            names = [key, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            type_of_key = batch.schema.field(0).type
            for at in range(0, len(batch), 200):
                names, texts, prompts = (column.to_pylist() for column in batch.slice(at, 200).columns)
                examples, done = [], []
                for name, ids, leading in zip(names, words.encode_batch(texts), prompts):
                    ids = np.frombuffer(ids + end, ID_TYPE)
                    # Whole sequences of a long document need no packing, where loss allows them.
                    whole = len(ids) // tokens * tokens if limits[2] >= tokens else 0
                    done += [[((name, len(ids)), s, ids[s : s + tokens], 0)] for s in range(0, whole, tokens)]
                    if whole < len(ids):
                        examples.append(((name, len(ids)), whole, ids[whole:], max(0, leading - whole)))
                packer.add(examples)
                while len(packer.pool) > POOL:
                    done.append(packer.fill())
                if done:
                    yield write(done)
        while packer.pool:
            yield write([packer.fill()])

    return documents.select(key, text, prompt.cast("long")).mapInArrow(
        pack,
        f"{key} {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )
