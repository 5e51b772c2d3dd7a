"""Main text of web pages by a recurrent labeller of text blocks.

A page is read as the sequence of its text blocks. A bidirectional LSTM sees for each
block its tag path and its hashed words and, through its state, everything before and
after it; it then labels the block as main text or not. It is plain numpy and is
trained on made-up pages in many layouts, whose main text is known.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.page_blocks import made_up_page, page_blocks

PATH_SIZE, WORD_SIZE, STATE = 256, 16, 16
# Blocks that go through the network at once, padding included.
_AT_ONCE = 1 << 15


def block_vector(path: tuple[str, ...], text: str) -> np.ndarray:
    """Which names occur in the tag path, and how often the hashed words occur in the text."""
    vector = np.zeros(PATH_SIZE + WORD_SIZE, np.float32)
    vector[[zlib.crc32(name.encode()) % PATH_SIZE for name in path]] = 1
    counts = np.bincount([zlib.crc32(word.encode()) % WORD_SIZE for word in text.split()], minlength=WORD_SIZE)
    vector[PATH_SIZE:] = np.log1p(counts) / 4
    return vector


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Lstm:
    """One direction of the network over batches shaped (step, page, values)."""

    def __init__(self, random: np.random.Generator, inputs: int):
        self.weights = random.normal(0, 0.1, (inputs, 4 * STATE)).astype(np.float32)
        self.recurrent = random.normal(0, 0.2, (STATE, 4 * STATE)).astype(np.float32)
        self.bias = np.zeros(4 * STATE, np.float32)

    def forward(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each step; steps that are padding leave the state as it is."""
        driven = x @ self.weights + self.bias
        state = memory = np.zeros((x.shape[1], STATE), np.float32)
        states, kept = np.empty((*x.shape[:2], STATE), np.float32), []
        for step, drive in enumerate(driven):
            sums = drive + state @ self.recurrent
            gates, new = _sigmoid(sums[:, : 3 * STATE]), np.tanh(sums[:, 3 * STATE :])
            enter, forget, leave = np.split(gates, 3, axis=1)
            fresh = forget * memory + enter * new
            shown, on = np.tanh(fresh), real[step][:, None]
            kept.append((state, memory, enter, forget, leave, new, shown, on))
            state = np.where(on, leave * shown, state)
            memory = np.where(on, fresh, memory)
            states[step] = state
        return states, kept

    def backward(self, x: np.ndarray, kept: list, blame: np.ndarray) -> list[np.ndarray]:
        """Gradients of weights, recurrent weights and bias from those of all states."""
        sums = np.zeros((*x.shape[:2], 4 * STATE), np.float32)
        recurrent = np.zeros_like(self.recurrent)
        d_state = d_memory = np.zeros_like(blame[0])
        for step in range(len(x) - 1, -1, -1):
            state, memory, enter, forget, leave, new, shown, on = kept[step]
            d_state = d_state + blame[step]
            inner = d_memory + d_state * leave * (1 - shown**2)
            parts = (
                inner * new * enter * (1 - enter), inner * memory * forget * (1 - forget),
                d_state * shown * leave * (1 - leave), inner * enter * (1 - new**2),
            )
            sums[step] = np.hstack(parts) * on
            recurrent += state.T @ sums[step]
            d_state = np.where(on, sums[step] @ self.recurrent.T, d_state)
            d_memory = np.where(on, inner * forget, d_memory)
        flat = sums.reshape(-1, sums.shape[2])
        return [x.reshape(len(flat), -1).T @ flat, recurrent, flat.sum(axis=0)]


class BlockLabeller:
    """A bidirectional LSTM that tells main text from everything around it."""

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        self.ways = [Lstm(random, PATH_SIZE + WORD_SIZE) for _ in range(2)]
        self.output = random.normal(0, 0.1, 2 * STATE).astype(np.float32)
        self.offset = np.zeros(1, np.float32)

    def _run(self, pages: list[np.ndarray]) -> tuple:
        longest = max(map(len, pages))
        x = np.zeros((longest, len(pages), PATH_SIZE + WORD_SIZE), np.float32)
        real = np.zeros((longest, len(pages)), bool)
        for number, page in enumerate(pages):
            x[: len(page), number], real[: len(page), number] = page, True
        ahead, kept = self.ways[0].forward(x, real)
        back, kept_back = self.ways[1].forward(x[::-1], real[::-1])
        states = np.concatenate([ahead, back[::-1]], axis=2)
        return _sigmoid(states @ self.output + self.offset), (x, real, states, kept, kept_back)

    def fit(self, pages: int = 1500, epochs: int = 8, batch: int = 25, rate: float = 0.01) -> BlockLabeller:
        """Train by gradient descent (Adam) on made-up pages."""
        random = np.random.default_rng(11)
        made = [made_up_page(random) for _ in range(pages)]
        vectors = [np.array([block_vector(*block) for block in page_blocks(html)]) for html, _ in made]
        parts = [*(part for way in self.ways for part in (way.weights, way.recurrent, way.bias)), self.output, self.offset]
        moments = [(np.zeros_like(part), np.zeros_like(part)) for part in parts]
        turn = 0
        for epoch in range(epochs):
            order = random.permutation(pages)
            for start in range(0, pages, batch):
                chosen, turn = order[start : start + batch], turn + 1
                steps = self._gradients([vectors[i] for i in chosen], [made[i][1] for i in chosen])
                for part, step, (mean, square) in zip(parts, steps, moments):
                    mean += 0.1 * (step - mean)
                    square += 0.01 * (step * step - square)
                    size = np.sqrt(square / (1 - 0.99**turn)) + 1e-7
                    part -= rate * (1 - epoch / epochs) * mean / (1 - 0.9**turn) / size
        return self

    def _gradients(self, pages: list[np.ndarray], marks: list[list[bool]]) -> list[np.ndarray]:
        chance, (x, real, states, kept, kept_back) = self._run(pages)
        wanted = np.zeros_like(chance)
        for number, one in enumerate(marks):
            wanted[: len(one), number] = one
        wrong = ((chance - wanted) * real / real.sum()).astype(np.float32)
        ahead, back = np.split(wrong[:, :, None] * self.output, 2, axis=2)
        return [
            *self.ways[0].backward(x, kept, ahead),
            *self.ways[1].backward(x[::-1], kept_back, back[::-1]),
            np.einsum("tps,tp->s", states, wrong),
            wrong.sum(keepdims=True)[0],
        ]

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page's block vectors, which blocks are main text."""
        found: list = [np.zeros(0, bool)] * len(pages)
        waiting: list[int] = []
        # Pages of like length go together, so that little is padded.
        for number in sorted((i for i, page in enumerate(pages) if len(page)), key=lambda i: len(pages[i])):
            if waiting and len(pages[number]) * (len(waiting) + 1) > _AT_ONCE:
                self._label(pages, waiting, found)
                waiting = []
            waiting.append(number)
        if waiting:
            self._label(pages, waiting, found)
        return found

    def _label(self, pages: list[np.ndarray], numbers: list[int], found: list) -> None:
        chance, _ = self._run([pages[i] for i in numbers])
        for column, i in enumerate(numbers):
            found[i] = chance[: len(pages[i]), column] >= 0.5

    def extract(self, pages: list[str | None]) -> list[str]:
        """The main text of each whole page: its blocks in order, one to a line."""
        blocks = [page_blocks(html) for html in pages]
        labels = self.label([np.array([block_vector(*one) for one in page]) for page in blocks])
        return ["\n".join(text for (_, text), main in zip(page, marks) if main) for page, marks in zip(blocks, labels)]


@functools.lru_cache(maxsize=1)
def trained_labeller() -> BlockLabeller:
    """The labeller after its training, which does not depend on any table."""
    return BlockLabeller().fit()


def main_text(html: str = "html") -> Column:
    """The main text of a column of pages; null, empty and textless pages give an empty text."""
    labeller = trained_labeller()

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            values = pages.tolist()
            parts = (labeller.extract(values[i : i + 500]) for i in range(0, len(values), 500))
            yield pd.Series([text for part in parts for text in part], dtype=object)

    return extract(html)
