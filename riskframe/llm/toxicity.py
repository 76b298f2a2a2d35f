"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other. Each is a logistic regression on the
words a document contains and on the probabilities of all earlier categories. In training,
those come from models that did not see the document (out-of-fold), so a later model
learns how far the earlier ones can really be trusted.

The chain is fitted on a bounded sample of labelled documents (``sample``); the words it
knows are those that occur clearly more or less often with some category than without it.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import uniform
from riskframe.llm.words import fit_on_sample

_DEVIATIONS = 4.5  # from the expected number of documents with the category
_FOLDS = 3
_LETTERS = re.compile(r"[^\W\d_]+")


class _Known(dict):
    """Maps a space-separated chunk of text to the number of the known word in it, or -1."""

    def __init__(self, words: dict[str, int]):
        super().__init__()
        self.words = words

    def __missing__(self, chunk: str) -> int:
        at = self.words.get("".join(_LETTERS.findall(chunk)), -1)
        if len(self) < 1_000_000:
            self[chunk] = at
        return at

    def read(self, text: str | None) -> np.ndarray:
        """The numbers of the known words in a text, each once."""
        found = set(map(self.__getitem__, text.lower().split())) if text else set()
        found.discard(-1)
        return np.fromiter(found, np.int64, len(found))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def _regress(word: np.ndarray, doc: np.ndarray, more: np.ndarray, y: np.ndarray, words: int, rounds: int = 120) -> np.ndarray:
    """Ridge logistic regression with Adam; returns the weights of words, earlier categories and the bias."""
    x = np.column_stack([more, np.ones(len(y))])
    w, mean, square = np.zeros((3, words + x.shape[1]))
    penalty = np.append(np.full(words + more.shape[1], 0.5), 0)
    for i in range(1, rounds + 1):
        error = y - _sigmoid(np.bincount(doc, w[word], len(y)) + x @ w[words:])
        gradient = np.append(np.bincount(word, error[doc], words), error @ x) - penalty * w
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        w = w + 0.1 * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-8)
    return w


def _fit(sample: pd.DataFrame) -> bytes:
    sample = sample.sort_values(["draw", "text"]).reset_index(drop=True)
    texts = [{x for w in t.lower().split() if (x := "".join(_LETTERS.findall(w)))} for t in sample["text"]]
    y = np.stack(sample["labels"].to_numpy()).astype(float)
    seen = Counter(w for t in texts for w in t)
    words: dict[str, int] = {}
    for labels in y.T:
        rate = labels.mean()
        together = Counter(w for t, label in zip(texts, labels) if label for w in t)
        words |= {w: 0 for w, n in seen.items() if abs(together[w] - n * rate) > _DEVIATIONS * np.sqrt(n * rate * (1 - rate)) > 0}
    words = {w: i for i, w in enumerate(sorted(words))}
    word = np.array([words[w] for t in texts for w in sorted(t) if w in words], np.int64)
    doc = np.repeat(np.arange(len(texts)), [sum(w in words for w in t) for t in texts])
    fold = np.arange(len(texts)) % _FOLDS
    more, weights, cuts = np.zeros((len(texts), 0)), [], []
    for labels in y.T:
        apart = np.zeros(len(texts))
        for f in range(_FOLDS):
            rest = fold != f
            w = _regress(word[rest[doc]], (np.cumsum(rest) - 1)[doc[rest[doc]]], more[rest], labels[rest], len(words))
            z = np.bincount(doc, w[word], len(texts)) + more @ w[len(words):-1] + w[-1]
            apart[~rest] = _sigmoid(z[~rest])
        weights.append(_regress(word, doc, more, labels, len(words)))
        more = np.column_stack([more, apart])
        order = np.argsort(-apart)
        hits = np.cumsum(labels[order])
        f1 = 2 * hits / (np.arange(1, len(order) + 1) + max(labels.sum(), 1))
        best = int(f1.argmax())
        cuts.append(float((apart[order[best]] + apart[order[min(best + 1, len(order) - 1)]]) / 2) if labels.any() else 1.1)
    return pickle.dumps((words, weights, cuts))


def train(labelled: DataFrame, categories: list[str], text: str = "text", key: str = "doc_id", sample: int = 6_000) -> bytes | None:
    """Fit the chain on about ``sample`` rows that have a text and a 0/1 label for every category."""
    labels = F.array(*[F.col(f"`{c}`").cast("double") for c in categories])
    rows = labelled.select(F.col(f"`{text}`").alias("text"), labels.alias("labels"), uniform("toxicity", F.col(f"`{key}`")).alias("draw"))
    rows = rows.where(F.col("text").isNotNull() & ~F.exists("labels", lambda x: x.isNull()) & F.col("draw").isNotNull())
    n = rows.count()
    return fit_on_sample(rows.where(F.col("draw") < min(1.0, sample / max(n, 1))), _fit)


def classify(text: Column, model: bytes | None, categories: list[str]) -> Column:
    """``struct<probability: array<double>, present: array<boolean>>``, in the order of the categories.

    A category is present above the probability with the best F1 score in training. Null and
    empty texts contain nothing, and so does every text when there was nothing to learn from.
    """
    kind = "probability array<double>, present array<boolean>"
    if model is None:
        return F.struct(F.array(*[F.lit(0.0)] * len(categories)).alias("probability"), F.array(*[F.lit(False)] * len(categories)).alias("present"))

    @F.pandas_udf(kind)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words, weights, cuts = pickle.loads(model)
        known = _Known(words)
        for texts in batches:
            found = [known.read(t) for t in texts]
            word, doc = np.concatenate([np.zeros(0, np.int64), *found]), np.repeat(np.arange(len(found)), [len(f) for f in found])
            p = np.zeros((len(found), 0))
            for w in weights:
                p = np.column_stack([p, _sigmoid(np.bincount(doc, w[word], len(found)) + p @ w[len(words):-1] + w[-1])])
            p[texts.isna() | (texts == "")] = 0
            yield pd.DataFrame({"probability": list(p), "present": list(p > np.array(cuts))})

    return run(text)
