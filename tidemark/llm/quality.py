"""Text quality from a small convolutional network over bytes.

A document is cut into overlapping chunks that cover all of it. Learned filters
slide over the bytes of a chunk, and each filter keeps its strongest response
there. The document's mean and strongest responses over all chunks make up one
probability. Everything is plain numpy, so it runs in any Spark task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.labels import labelled_texts

# Chunks start every STEP bytes and overlap by the width of a filter and more.
CHUNK, STEP = 256, 224
WIDTH, STRIDE = 8, 2
# Numbers that stand for a byte, and chunks that go through the filters at once.
CODE, AT_ONCE = 8, 128


def _byte_codes(seed: int = 5) -> np.ndarray:
    """A vector for each byte: its character class, and random numbers that tell bytes apart."""
    codes = np.random.default_rng(seed).normal(0, 0.5, (256, CODE)).astype(np.float32)
    for byte in range(256):
        char = chr(byte)
        sign = char.isprintable() and not char.isalnum() and not char.isspace()
        if byte < 128:
            codes[byte, :4] = char.islower(), char.isupper(), char.isspace(), sign
    codes[0] = 0
    return codes


def chunks(text: str | None) -> np.ndarray:
    """The bytes of a whole text in overlapping chunks; an empty text is one empty chunk."""
    data = (text or "").encode("utf-8", "surrogatepass")
    n = max(1, -(-(len(data) - CHUNK + STEP) // STEP))
    padded = np.zeros((n - 1) * STEP + CHUNK, np.uint8)
    padded[: len(data)] = np.frombuffer(data, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


class ByteConvNet:
    """Filters over bytes, max-pooled by chunk, and a logistic layer over a document's chunks."""

    def __init__(self, filters: int = 32, seed: int = 1):
        random = np.random.default_rng(seed)
        self.codes = _byte_codes()
        self.filters = random.normal(0, 0.25, (WIDTH * CODE, filters)).astype(np.float32)
        self.bias = np.zeros(filters, np.float32)
        self.weights = np.zeros(2 * filters, np.float32)
        self.offset = np.zeros(1, np.float32)

    def _windows(self, part: np.ndarray) -> np.ndarray:
        coded = self.codes[part].reshape(len(part), -1)
        return np.lib.stride_tricks.sliding_window_view(coded, WIDTH * CODE, axis=1)[:, :: STRIDE * CODE]

    def _pool(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter in each chunk, and the byte where it begins."""
        best, begins = [], []
        for start in range(0, len(data), AT_ONCE):
            windows = self._windows(data[start : start + AT_ONCE])
            response = windows.reshape(-1, WIDTH * CODE) @ self.filters
            response = response.reshape(*windows.shape[:2], -1)
            at = response.argmax(axis=1)
            best.append(np.take_along_axis(response, at[:, None], axis=1)[:, 0])
            begins.append(at * STRIDE)
        return np.concatenate(best), np.concatenate(begins)

    def _pooled(self, texts: list[str | None]) -> tuple:
        parts = [chunks(text) for text in texts]
        sizes = np.array([len(part) for part in parts])
        data = np.concatenate(parts)
        best, begins = self._pool(data)
        active = np.maximum(best + self.bias, 0)
        starts = np.cumsum(sizes) - sizes
        mean = np.add.reduceat(active, starts) / sizes[:, None]
        strongest = np.maximum.reduceat(active, starts)
        return np.hstack([mean, strongest]), (data, sizes, active, begins)

    def _probability(self, features: np.ndarray) -> np.ndarray:
        logits = (features @ self.weights + self.offset).astype(float)
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability of label 1 for each whole text, null and empty ones included."""
        slices = [texts[i : i + AT_ONCE] for i in range(0, len(texts), AT_ONCE)]
        return np.concatenate([np.zeros(0), *(self._probability(self._pooled(x)[0]) for x in slices)])

    def fit(
        self, texts: list, labels: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.02
    ) -> ByteConvNet:
        """Learn filters and weights by gradient descent (Adam) on whole labelled texts."""
        parts = [self.filters, self.bias, self.weights, self.offset]
        moments = [(np.zeros_like(part), np.zeros_like(part)) for part in parts]
        random, turn = np.random.default_rng(0), 0
        for epoch in range(epochs):
            order = random.permutation(len(texts))
            for start in range(0, len(order), batch):
                chosen = order[start : start + batch]
                turn += 1
                steps = self._gradients([texts[i] for i in chosen], labels[chosen])
                slower = rate * (1 - epoch / epochs)
                for part, step, (mean, square) in zip(parts, steps, moments):
                    mean += 0.1 * (step - mean)
                    square += 0.01 * (step * step - square)
                    size = np.sqrt(square / (1 - 0.99**turn)) + 1e-7
                    part -= slower * mean / (1 - 0.9**turn) / size
        return self

    def _gradients(self, texts: list[str | None], labels: np.ndarray) -> list[np.ndarray]:
        features, (data, sizes, active, begins) = self._pooled(texts)
        wrong = ((self._probability(features) - labels) / len(texts)).astype(np.float32)
        mean, strongest = np.split(wrong[:, None] * self.weights, 2, axis=1)
        owner = np.repeat(np.arange(len(texts)), sizes)
        top = active == features[owner, active.shape[1] :]
        blame = (mean / sizes[:, None])[owner] + strongest[owner] * top
        blame = (blame * (active > 0)).astype(np.float32)
        seen = data[np.arange(len(data))[:, None, None], begins[:, :, None] + np.arange(WIDTH)]
        coded = self.codes[seen].reshape(*begins.shape, -1)
        return [
            np.einsum("cfk,cf->kf", coded, blame),
            blame.sum(axis=0),
            features.T.astype(np.float32) @ wrong,
            wrong.sum(keepdims=True),
        ]


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = 5000) -> ByteConvNet:
    """Train the network on at most ``rows`` documents with a ``quality`` label of 0 or 1.

    Without any such document the network stays untrained and scores every text 0.5.
    """
    sample = labelled_texts(documents, labels, "quality", (0, 1), rows).toPandas()
    net = ByteConvNet()
    if len(sample):
        net.fit(sample["text"].tolist(), sample["label"].to_numpy(np.float32))
    return net


def quality_score(net: ByteConvNet, text: str = "text") -> Column:
    """The network's probability that a text is of good quality, as a column."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(net.score(texts.tolist()))

    return score(text)
