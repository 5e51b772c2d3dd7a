"""Toxicity categories from a chain of linear models over word features.

The categories are predicted one after another. Each model sees the words of the
text and the probabilities of the categories before it. In training those
probabilities come from models that have not seen the row (out-of-fold), so that
later models learn how far to trust them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.labels import labelled_texts
from tidemark.session import materialize

_WORD = re.compile(r"[^\W\d_]+")
# Beginnings of words count as features of their own, for inflected and compound forms.
_BEGINNINGS = (4, 5)

CATEGORIES = ("first_kind", "second_kind", "toxic")


def features(text: str | None) -> set[str]:
    """The distinct words of a whole text and the beginnings of its longer words."""
    found = set(_WORD.findall((text or "").lower()))
    starts = {f"{word[:n]}*" for n in _BEGINNINGS for word in found if len(word) >= n}
    return found | starts


def _fit_linear(x: np.ndarray, y: np.ndarray, turns: int = 150, penalty: float = 1e-4) -> np.ndarray:
    """Logistic regression by accelerated gradient descent; the last column of x is constant."""
    weights, last = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    rate = 4 / max(1.0, np.square(x).sum(axis=1).mean())
    for turn in range(turns):
        ahead = weights + turn / (turn + 3) * (weights - last)
        wrong = _sigmoid(x @ ahead) - y
        last, weights = weights, ahead - rate * (wrong @ x / len(x) + penalty * ahead)
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class ClassifierChain:
    """Linear models for several categories, each fed with the probabilities before it.

    ``columns`` gives each known feature its column in the models' input.
    """

    def __init__(self, categories: tuple[str, ...], columns: dict[str, int]):
        self.categories = categories
        self.columns = columns
        self.weights = [np.zeros(len(columns) + 1 + number) for number in range(len(categories))]

    def known(self, found: set[str]) -> list[int]:
        """The columns of a text's features."""
        return [self.columns[name] for name in self.columns.keys() & found]

    def matrix(self, rows: list) -> np.ndarray:
        """Ones in the given columns of each row, and in the last column of all rows."""
        x = np.zeros((len(rows), len(self.columns) + 1), np.float32)
        x[:, -1] = 1
        for number, columns in enumerate(rows):
            x[number, columns] = 1
        return x

    def fit(self, x: np.ndarray, labels: np.ndarray, folds: int = 3) -> ClassifierChain:
        """Train on a matrix of features and a 0/1 matrix with a column for each category."""
        fold = np.random.default_rng(0).permutation(len(x)) % folds
        for number in range(len(self.categories)):
            y = labels[:, number]
            self.weights[number] = _fit_linear(x, y)
            unseen = np.zeros(len(x), np.float32)
            for out in range(folds) if number + 1 < len(self.categories) else ():
                unseen[fold == out] = _sigmoid(x[fold == out] @ _fit_linear(x[fold != out], y[fold != out]))
            x = np.column_stack([unseen, x])
        return self

    def score(self, texts: list[str | None]) -> np.ndarray:
        """A row of category probabilities for each whole text; null counts as empty."""
        if not self.columns:
            return np.zeros((len(texts), len(self.weights)))
        x = self.matrix([self.known(features(text)) for text in texts])
        for weights in self.weights:
            x = np.column_stack([_sigmoid(x @ weights), x])
        return x[:, : len(self.weights)][:, ::-1]


def two_kinds(x: np.ndarray) -> np.ndarray:
    """Split rows in two by the direction in which their features differ most."""
    centred = x - x.mean(axis=0)
    _, directions = np.linalg.eigh(centred.T @ centred)
    return centred @ directions[:, -1] > 0


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = 3000, most: int = 1000) -> ClassifierChain:
    """Train the chain on at most ``rows`` toxic and ``rows`` clean documents by their ``toxic`` label.

    Its features are the ``most`` words and beginnings of words that are most clearly
    commoner in toxic texts. Its last category is the label itself. The two before it
    split the toxic texts by the features in which they differ most.

    Texts are read, and features counted, in Spark tasks; the driver gets the numbers of
    each sampled text's features only. Without any toxic document, or any that differs
    from clean ones, every score is 0. Null texts have no features; null labels are passed over.
    """

    @F.pandas_udf("array<string>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: sorted(features(text)))

    classes = [labelled_texts(documents, labels, "toxic", (value,), rows) for value in (0, 1)]
    texts = classes[0].unionByName(classes[1]).select(F.col("label").cast("int").alias("label"), "text")
    sample = materialize(texts.select("label", found("text").alias("features")))
    share = sample.agg(F.avg("label")).first()[0] or 0
    if not 0 < share < 1:
        return ClassifierChain(CATEGORIES, {})
    counted = sample.select("label", F.explode("features").alias("feature")).groupBy("feature")
    expected = F.col("total") * share
    clear = (F.col("marked") - expected) / F.sqrt(expected * (1 - share))
    chosen = (
        counted.agg(F.count("*").alias("total"), F.sum("label").alias("marked"))
        .where((F.col("total") >= 4) & (clear >= 3))
        .orderBy(clear.desc(), "feature")
        .limit(most)
    )
    chain = ClassifierChain(CATEGORIES, {row.feature: number for number, row in enumerate(chosen.collect())})

    @F.pandas_udf("array<int>")
    def numbers(found: pd.Series) -> pd.Series:
        return found.map(lambda one: sorted(chain.known(set(one))))

    known = sorted((row.label, row.known) for row in sample.select("label", numbers("features").alias("known")).collect())
    toxic = np.array([label for label, _ in known], np.float32)
    if not chain.columns:
        return chain
    x = chain.matrix([columns for _, columns in known])
    second = np.zeros(len(x), np.float32)
    second[toxic > 0] = two_kinds(x[toxic > 0])
    return chain.fit(x, np.column_stack([toxic - second, second, toxic]))


def toxicity_scores(chain: ClassifierChain, text: str = "text") -> Column:
    """A struct column with the probability of each category."""

    @F.pandas_udf(", ".join(f"{name} double" for name in chain.categories))
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            values, step = texts.tolist(), 500
            parts = [chain.score(values[i : i + step]) for i in range(0, len(values), step)]
            yield pd.DataFrame(np.concatenate([np.zeros((0, len(chain.categories))), *parts]), columns=chain.categories)

    return score(text)
