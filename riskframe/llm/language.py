"""Language identification with a linear-chain conditional random field over words.

Every word gets a score per language from its affixes and character n-grams (one hashed
weight per n-gram; n-grams that touch the word's ends are its affixes) and from a
lexicon entry of the whole word. Learned transitions tie neighbouring words together, so
a text that switches language is labelled run by run. Forward-backward gives each word's
probability per language, and a document takes the language with the highest mean.

The model is fitted on a bounded sample of labelled documents (``docs_per_language``).
Labels are per document, so the training sequences splice runs of words from documents
of different languages, which is what teaches the transitions.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.words import fit_on_sample
from riskframe.operators.sampling import sample_per_class

UNDETERMINED = "und"
FEATURES = 1 << 16
_SPAN = 400_000  # words labelled at once, which bounds a task's memory


def _letters(chunk: str) -> str:
    """The letters of a chunk; number signs such as ``½`` are none."""
    return chunk if chunk.isalpha() else "".join(filter(str.isalpha, chunk))


def _word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed feature ids of all words in a row, and where each word's ids start."""
    joined = "".join(f"^{w}$" for w in words)
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words)), lengths)
    ids, owner = [], []
    code = codes.copy()
    for n in (2, 3, 4):
        code = code[:-1] * np.uint64(1_000_003) + codes[n - 1:]
        inside = word[: len(code)] == word[n - 1:]
        ids.append(((code[inside] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64))
        owner.append(word[: len(code)][inside])
    ids.append(np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) & (FEATURES - 1) for w in words),
                           np.int64, len(words)))
    owner.append(np.arange(len(words)))
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(ids)[order], np.searchsorted(owner[order], np.arange(len(words)))


def _marginals(emission: np.ndarray, sizes: np.ndarray, transition: np.ndarray, pairs: np.ndarray | None = None) -> np.ndarray:
    """Forward-backward over sequences laid end to end, all advancing together.

    Longer sequences come first, so the ones still running at a step are the leading
    rows. Returns one probability per word and language. The expected number of each
    transition is added to ``pairs``, if given.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    running = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    e = np.exp(emission - emission.max(1, keepdims=True))
    t = np.exp(transition - transition.max()).astype(e.dtype)
    p = np.empty_like(e)
    state = np.ones((len(sizes), e.shape[1]), e.dtype)
    for i, n in enumerate(running):
        at = starts[:n] + i
        state = (state[:n] @ t if i else state) * e[at]
        state /= state.sum(1, keepdims=True)
        p[at] = state
    state = np.ones((len(sizes), e.shape[1]), e.dtype)
    for i in range(len(running) - 1, -1, -1):
        n = running[i]
        at = starts[:n] + i
        p[at] *= state[:n]
        ahead = e[at] * state[:n]
        if pairs is not None and i:  # the words before still hold their forward half
            both = p[at - 1][:, :, None] * t * ahead[:, None, :]
            pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
        back = ahead @ t.T
        state[:n] = back / back.sum(1, keepdims=True)
    return p / p.sum(1, keepdims=True)


def _fit(sample: pd.DataFrame, rounds: int = 30, sequences: int = 4000, length: int = 24) -> bytes:
    """Maximise the sequences' likelihood with Adam; returns languages, weights and transitions."""
    rng = np.random.default_rng(7)
    sample = sample.sort_values(["lang", "text"], kind="stable")
    streams = {lang: words for lang, texts in sample.groupby("lang")["text"]
               if (words := [x for t in texts for w in t.lower().split() if (x := _letters(w))])}
    languages = sorted(streams)
    if not languages:
        return b""
    k = len(languages)
    vocabulary: dict[str, int] = {}
    coded = [np.fromiter((vocabulary.setdefault(w, len(vocabulary)) for w in streams[lang]), np.int64) for lang in languages]
    switch = rng.random((sequences, length)) < 1 / 12
    switch[:, 0] = True
    drawn = rng.integers(0, k, (sequences, length))
    offset = rng.random((sequences, length))
    run = np.maximum.accumulate(np.where(switch, np.arange(length), 0), axis=1)
    y = np.take_along_axis(drawn, run, 1)
    start, ahead = np.take_along_axis(offset, run, 1), np.arange(length) - run
    sizes = np.array([len(c) for c in coded])
    base = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    words = np.concatenate(coded)[base[y] + ((start * sizes[y]).astype(np.int64) + ahead) % sizes[y]].ravel()
    y = y.ravel()
    used, words = np.unique(words, return_inverse=True)
    spelled = list(vocabulary)
    ids, starts = _word_features([spelled[i] for i in used])
    owner = np.repeat(np.arange(len(used)), np.diff(np.append(starts, len(ids))))
    inner = np.arange(1, len(y)) % length != 0
    goal = np.zeros((k, k))
    np.add.at(goal, (y[:-1][inner], y[1:][inner]), 1)
    params = [np.zeros((FEATURES, k)), np.zeros((k, k))]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for i in range(1, rounds + 1):
        weights, transition = params
        emission = np.add.reduceat(weights[ids], starts, axis=0)[words]
        pairs = np.zeros((k, k))
        p = _marginals(emission, np.full(sequences, length), transition, pairs)
        error = -p
        error[np.arange(len(y)), y] += 1
        by_word = np.stack([np.bincount(words, error[:, j], len(used)) for j in range(k)], 1)
        by_feature = np.stack([np.bincount(ids, by_word[owner, j], FEATURES) for j in range(k)], 1)
        for j, gradient in enumerate((by_feature / sequences - 1e-5 * weights,
                                      (goal - pairs) / sequences - 1e-3 * transition)):
            mean[j] = 0.9 * mean[j] + 0.1 * gradient
            square[j] = 0.99 * square[j] + 0.01 * gradient ** 2
            params[j] = params[j] + 0.2 * (mean[j] / (1 - 0.9 ** i)) / (np.sqrt(square[j] / (1 - 0.99 ** i)) + 1e-8)
    out = io.BytesIO()
    np.savez(out, languages=np.array(languages), weights=params[0].astype(np.float32), transition=params[1])
    return out.getvalue()


class _Words(dict):
    """Numbers the space-separated chunks of lower-cased text; chunks without letters are -1."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []
        self.size = 0

    def __missing__(self, chunk: str) -> int:
        letters = _letters(chunk)
        if letters:
            self.new.append(letters)
            self.size += 1
        at = self[chunk] = self.size - 1 if letters else -1
        return at


class _Labeller:
    """Applies a fitted model; remembers the scores of words it has seen."""

    def __init__(self, model: bytes):
        with np.load(io.BytesIO(model)) as m:
            self.languages, self.weights, self.transition = m["languages"].tolist(), m["weights"], m["transition"]
        self._forget()

    def _forget(self) -> None:
        self.known = _Words()
        self.scores = np.zeros((0, len(self.languages)), np.float32)

    def spans(self, texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Positions of texts that have letters, their word counts, and a probability row per word."""
        at, held, size = [], [], 0
        for i, text in enumerate(texts):
            words = np.array(list(map(self.known.__getitem__, text.lower().split())), np.int64) if text else np.zeros(0)
            words = words[words >= 0]
            if len(words):
                at.append(i)
                held.append(words)
                size += len(words)
            if size >= _SPAN:
                yield self._marginals(at, held)
                at, held, size = [], [], 0
                if len(self.known) > 1_000_000:
                    self._forget()
        if held:
            yield self._marginals(at, held)

    def _marginals(self, at: list[int], held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if self.known.new:
            ids, starts = _word_features(self.known.new)
            self.scores = np.concatenate([self.scores, np.add.reduceat(self.weights[ids], starts, axis=0)])
            self.known.new = []
        sizes = np.array([len(words) for words in held])
        return np.array(at), sizes, _marginals(self.scores[np.concatenate(held)], sizes, self.transition)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          docs_per_language: int = 200) -> bytes | None:
    """Fit the model on about ``docs_per_language`` documents of each language.

    Rows without text or language teach nothing. None when no labelled word is left.
    """
    rows = labelled.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang"))
    rows = rows.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    return fit_on_sample(sample_per_class(rows, "lang", "key", docs_per_language).select("lang", "text"), _fit) or None


def identify(text: Column, model: bytes | None) -> Column:
    """``struct<lang: string, score: double>`` of each text.

    ``score`` is the mean probability of ``lang`` over the text's words. A text that is
    null or has no letter is ``und`` with score 0, and so is every text when there is no
    model. Equal means go to the alphabetically first language.
    """
    if model is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))

    @F.pandas_udf("lang string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = _Labeller(model)
        for texts in batches:
            lang, score = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
            for at, sizes, p in labeller.spans(texts):
                mean = np.add.reduceat(p, np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]
                best = mean.argmax(1)
                lang[at] = np.array(labeller.languages, dtype=object)[best]
                score[at] = np.clip(mean[np.arange(len(best)), best], 0, 1)
            yield pd.DataFrame({"lang": lang, "score": score})

    return run(text)


def label_words(text: Column, model: bytes) -> Column:
    """The language of each space-separated word that has letters, in order; empty where there is none."""
    @F.pandas_udf("array<string>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        labeller = _Labeller(model)
        for texts in batches:
            out: list[list[str]] = [[] for _ in range(len(texts))]
            for at, sizes, p in labeller.spans(texts):
                labels = np.array(labeller.languages, dtype=object)[p.argmax(1)]
                for i, part in zip(at, np.split(labels, np.cumsum(sizes)[:-1])):
                    out[i] = part.tolist()
            yield pd.Series(out)

    return run(text)


def keep_identified(docs: DataFrame, model: bytes | None, least: float = 0.5) -> DataFrame:
    """Documents that have letters and whose language is told with a score of ``least`` or more.

    At the default, one language has to account for half of a text's words. Without a model
    there is no score, and all documents with letters stay.
    """
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(F.col("text"), model)
    return docs.where((found["lang"] != UNDETERMINED) & (found["score"] >= least))
