"""Scoring documents with prediction by partial matching, next to a word-frequency base.

The model is a trie of byte contexts with counts from the training documents. A byte is
predicted from the longest context that was seen (up to ``ORDER`` bytes); if it never
followed there, an escape leads to the next shorter context, where the bytes already
ruled out are excluded. The escape's share is estimated by the number of different
bytes seen in the context.

Training documents are split by group (their language), and each group has a trie. Which
one a text belongs to is not looked up but summed over: the text's probability is the mean
over the tries, weighted by their share of the training documents.

Texts are read as lower-cased bytes with an end mark, and contexts run across spaces, so
the order of words counts. A context of ``ORDER`` bytes and the next byte are one number,
and a document's score is the sum over its numbers. Each distinct one is scored once, in a
table dealt out by the last ``SHARED + 1`` bytes of the context: all longer contexts that an
escape can pass on its way lie in the same task. Only the counts of still shorter contexts,
which can be no more than the sequences of three bytes in use, travel to all tasks.
The scores of the most frequent numbers and words travel to all tasks too, as tables of
bounded size that cover most of a text; the others are joined, so none is left out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import whole_groups
from riskframe.llm.words import ascii_words
from riskframe.sources.storage import fresh_dir

ORDER = 5
END = b"\n"  # cannot occur in a word
TEXT_END = b"\xff"  # cannot occur in UTF-8
SHARED = 2  # contexts up to this length are known to all tasks
GROUPS = 64  # tries at most, one column each; languages beyond the largest 63 share the last one
FREQUENT_CONTEXTS = 1 << 19  # held by every task with up to eight tries; fewer with more
FREQUENT_WORDS = 1 << 17
CHUNK = 1 << 19  # bytes of text that are looked at together
HELD = 1 << 21  # counts that a task gathers before it passes them on


def _positions(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts and their end marks: its context and itself as one number
    of ``ORDER + 1`` bytes (zeros before the text), and the text it belongs to."""
    before = bytes(ORDER)
    data = np.frombuffer(b"".join(before + t + TEXT_END for t in texts), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    codes = data.copy()
    for back in range(1, ORDER + 1):
        codes[back:] |= data[:-back] << np.uint64(8 * back)
    owner = np.repeat(np.arange(len(texts)), sizes)
    return codes[np.arange(len(owner)) + ORDER * (owner + 1)], owner


def _chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The lower-cased texts in order, about ``CHUNK`` bytes at a time."""
    held, size = [], 0
    for text in texts:
        held.append(text.encode("utf-8", "replace").lower() if text else b"")
        size += len(held[-1]) + 1
        if size >= CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


class Trie:
    """The counts of all contexts, as sorted arrays per context length.

    ``shorter`` has the levels of the shortest contexts where ``codes`` are not all there are.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray, shorter: list[dict] | None = None):
        self.levels = []
        codes, counts = codes.astype(np.uint64), counts.astype(np.float64)
        for order in range(ORDER, -1, -1):
            if shorter and order < len(shorter):
                self._exclude(shorter[0], order)
                self.levels += shorter
                break
            codes, which = np.unique(codes & np.uint64((1 << 8 * (order + 1)) - 1), return_inverse=True)
            counts = np.bincount(which, counts, len(codes)) if len(codes) else counts
            contexts, owner = np.unique(codes >> np.uint64(8), return_inverse=True)
            level = {"codes": codes, "counts": counts, "contexts": contexts,
                     "total": np.bincount(owner, counts, len(contexts)), "distinct": np.bincount(owner, minlength=len(contexts)).astype(float)}
            self._exclude(level, order)
            self.levels.append(level)

    def _exclude(self, level: dict, order: int) -> None:
        """Note what the bytes of the last level's contexts weigh in this one: excluded after an escape."""
        if self.levels:
            above = self.levels[-1]
            at = np.searchsorted(level["codes"], above["codes"] & np.uint64((1 << 8 * (order + 1)) - 1))
            parent = np.searchsorted(above["contexts"], above["codes"] >> np.uint64(8))
            above["excluded"] = np.bincount(parent, level["counts"][at], len(above["contexts"]))

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """log10 of each byte's probability after its context."""
        out = np.zeros(len(codes))
        open_, total_out, distinct_out = np.arange(len(codes)), np.zeros(len(codes)), np.zeros(len(codes))
        for order, level in zip(range(ORDER, -1, -1), self.levels):
            if not len(open_) or not len(level["codes"]):
                continue
            code = codes[open_] & np.uint64((1 << 8 * (order + 1)) - 1)
            at = np.minimum(np.searchsorted(level["contexts"], code >> np.uint64(8)), len(level["contexts"]) - 1)
            known = level["contexts"][at] == code >> np.uint64(8)
            symbol = np.minimum(np.searchsorted(level["codes"], code), len(level["codes"]) - 1)
            count = np.where(level["codes"][symbol] == code, level["counts"][symbol], 0)
            total, distinct = level["total"][at] - total_out[open_], level["distinct"][at] - distinct_out[open_]
            share = np.where(count > 0, count, distinct)
            out[open_] += np.where(known & (distinct > 0), np.log10(np.maximum(share, 1e-300) / np.maximum(total + distinct, 1e-300)), 0)
            if order:
                total_out[open_] = np.where(known, level["excluded"][at], 0)
                distinct_out[open_] = np.where(known, level["distinct"][at], 0)
            open_ = open_[count == 0]
        unseen = 256 - len(self.levels[-1]["codes"])
        out[open_] -= np.log10(max(unseen, 1))
        return out


def _at_least(df: DataFrame, count: str, most: int) -> int:
    """A small number such that at most ``most`` rows have that count or more."""
    step = F.floor(8 * F.log2(count)).alias("p")
    sizes = df.where(f"{count} > 0").groupBy(step).agg(F.count("*").alias("n"), F.min(count).alias("least")).orderBy(F.desc("p")).collect()
    floor, rows = 1 << 62, 0
    for r in sizes:
        rows += r["n"]
        if rows > most:
            break
        floor = r["least"]
    return floor


def vocabulary(docs: DataFrame, groups: int) -> DataFrame:
    """``(word, n, n0, n1, ...)``: every word of ``docs(text, group)`` and how often training
    documents have it, in all and by group. A null ``group`` marks a text to learn nothing from."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, texts in batch["text"].groupby(batch["group"].fillna(-1).astype(int)):
                words: Counter = Counter()
                for text in texts:
                    words.update(ascii_words(text))
                    words[END] += 1
                counts = np.fromiter(words.values(), np.int64, len(words)) * (group >= 0)
                yield pd.DataFrame({"word": list(words), "group": max(group, 0), "n": counts})

    words = docs.select("text", "group").mapInPandas(count, "word binary, group int, n long")
    by_group = [F.sum(F.when(F.col("group") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(groups)]
    return words.groupBy("word").agg(F.sum("n").alias("n"), *by_group)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, which = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(which, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def context_counts(docs: DataFrame, groups: int) -> DataFrame:
    """``(code, n, n0, n1, ...)``: how often each byte follows each context in all texts of
    ``docs(text, group)``, and in the training texts of each group."""
    bits = 8 * (ORDER + 1)

    def rows(keys: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"code": (keys & np.uint64((1 << bits) - 1)).astype(np.int64),
                             "group": (keys >> np.uint64(bits)).astype(np.int32), "n": counts})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, held = [], 0
        for batch in batches:
            group, done = batch["group"].fillna(groups).to_numpy().astype(np.uint64) << np.uint64(bits), 0
            for texts in _chunks(batch["text"]):
                codes, owner = _positions(texts)
                parts.append(np.unique(codes | group[done + owner], return_counts=True))
                done += len(texts)
                held += len(parts[-1][0])
                if held > 2 * HELD:
                    parts = [_merged(parts)]
                    held = len(parts[0][0])
                    if held > HELD:
                        yield rows(*parts[0])
                        parts, held = [], 0
        if parts:
            yield rows(*_merged(parts))

    by_group = [F.sum(F.when(F.col("group") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(groups)]
    found = docs.select("text", "group").mapInPandas(count, "code long, group int, n long")
    return found.groupBy("code").agg(F.sum("n").alias("n"), *by_group)


def score_contexts(contexts: DataFrame, groups: list[int]) -> DataFrame:
    """``(code, n, s0, s1, ...)``: log10 of each byte's probability after its context in each of the groups' tries."""
    counts = [f"n{i}" for i in groups]
    short = contexts.groupBy(F.col("code").bitwiseAND((1 << 8 * (SHARED + 1)) - 1).alias("code")).agg(*[F.sum(c).alias(c) for c in counts]).toPandas()
    shorter = []
    for c in counts:
        seen = short[short[c] > 0]
        shorter.append(Trie(seen["code"].to_numpy(), seen[c].to_numpy()).levels[-SHARED - 1:])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "ending"):
            codes, out = rows["code"].to_numpy().astype(np.uint64), rows[["code", "n"]].copy()
            for i, c, levels in zip(groups, counts, shorter):
                n = rows[c].to_numpy()
                out[f"s{i}"] = Trie(codes[n > 0], n[n > 0], levels).log10(codes)
            yield out

    ending = F.shiftright("code", 8).bitwiseAND((1 << 8 * (SHARED + 1)) - 1)
    dealt = contexts.select("code", "n", *counts, ending.alias("ending")).repartition("ending").sortWithinPartitions("ending")
    return dealt.mapInPandas(score, "code long, n long, " + ", ".join(f"s{i} double" for i in groups))


def score_documents(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", group: str = "lang") -> DataFrame:
    """Score all documents, learning from those that are not ``held_out``.

    Returns ``key, held_out, n_tokens, n_known, train_tokens, base_score, score``; scores
    are log10 probabilities. A null text is empty and consists of its end mark. Repeated
    keys are documents of their own.
    """
    spark = docs.sparkSession
    learn = ~F.coalesce(held_out, F.lit(False))
    sizes = docs.where(learn).groupBy(F.col(f"`{group}`").alias("g")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "g")
    named = [r["g"] for r in sizes.limit(GROUPS - 1).collect()]
    number = F.lit(len(named))
    for i, name in enumerate(named):
        number = F.when(F.col(f"`{group}`").eqNullSafe(F.lit(name)), i).otherwise(number)
    n = len(named) + 1
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{key}`").alias("key"), (~learn).alias("held_out"),
                       F.col(f"`{text}`").alias("text"), F.when(learn, number).alias("group"))
    folder = fresh_dir(spark, "ppm")
    vocabulary(rows, n).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    ends = words.where(F.col("word") == F.lit(END)).select(*[f"n{i}" for i in range(n)]).first() or [0] * n
    used = [i for i in range(n) if ends[i]] or [0]
    shares = [float(np.log10(max(ends[i], 1) / max(sum(ends), 1))) for i in used]
    each = [f"s{i}" for i in used]
    context_counts(rows, n).write.parquet(f"{folder}/contexts")
    score_contexts(spark.read.parquet(f"{folder}/contexts"), used).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    frequent_code = _at_least(scored, "n", min(FREQUENT_CONTEXTS, 8 * FREQUENT_CONTEXTS // len(each)))
    top = scored.where(F.col("n") >= frequent_code).select("code", *each).toArrow()
    codes = top["code"].to_numpy()
    scores = np.zeros((len(codes) + 1, len(each)))  # the last row is for codes that are not frequent
    for i, c in enumerate(each):
        scores[:-1, i] = top[c].to_numpy()
    del top
    words = words.withColumn("base", F.log10((F.col("n") + 0.5) / F.lit(total + 0.5 * (distinct + 1))))
    frequent = _at_least(words, "n", FREQUENT_WORDS)
    top = words.where(F.col("n") >= frequent).select("word", "base").toPandas()
    place = {bytes(w): i for i, w in enumerate(top["word"])}
    values = top["base"].to_numpy()
    del top
    doubles = ", ".join(f"{c} double" for c in each)

    def sum_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row of sums for each document, and a row for each of its words and codes that is not frequent."""
        zeros = {"key": None, "held_out": None, "n_tokens": 0, "n_known": 0} | dict.fromkeys(["base", *each], 0.0)
        index = pd.Index(codes)
        for batch in batches:
            sums, rare, owner = [], [], []
            for row, text in zip(batch["row"], batch["text"]):
                found = [*ascii_words(text), END]
                at = np.array([place.get(w, -1) for w in found])
                if (at < 0).any():
                    others = [found[i] for i in np.nonzero(at < 0)[0]]
                    rare += others
                    owner += [row] * len(others)
                at = at[at >= 0]
                sums.append((len(found), len(at), values[at].sum()))
            if rare:
                yield pd.DataFrame({"row": owner, "word": rare}).assign(code=0, **zeros)
            totals, done = [np.zeros((0, len(each)))], 0
            for texts in _chunks(batch["text"]):
                found, text = _positions(texts)
                found = found.astype(np.int64)
                at = index.get_indexer(found)
                totals.append(np.add.reduceat(scores[at], np.searchsorted(text, np.arange(len(texts)))))
                others = np.nonzero(at < 0)[0]
                if len(others):
                    yield pd.DataFrame({"row": batch["row"].to_numpy()[done + text[others]], "word": b"", "code": found[others]}).assign(**zeros)
                done += len(texts)
            # The key of a document's own row is no word, so these rows spread over all tasks.
            own = pd.DataFrame(sums, columns=["n_tokens", "n_known", "base"]).assign(
                row=batch["row"], key=batch["key"], held_out=batch["held_out"], word=[b"\n%d" % r for r in batch["row"]], code=0)
            own[each] = np.concatenate(totals)
            yield own

    kind = rows.schema["key"].dataType.simpleString()
    parts = rows.select("row", "key", "held_out", "text").mapInPandas(
        sum_up, f"row long, key {kind}, held_out boolean, word binary, code long, n_tokens long, n_known long, base double, {doubles}")
    names = ("base", *each)
    rare_words = words.where(F.col("n") < frequent).select(
        "word", F.lit(0).cast("long").alias("code"), "n", F.col("base").alias("w_base"), *[F.lit(0.0).alias(f"w_{c}") for c in each])
    rare_codes = scored.where(F.col("n") < frequent_code).select(
        F.lit(b"").alias("word"), "code", F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("w_base"), *[F.col(c).alias(f"w_{c}") for c in each])
    sums = parts.join(rare_words.union(rare_codes), ["word", "code"], "left").groupBy("row").agg(
        F.max("key").alias("key"), F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.count_if(F.col("n") > 0)).alias("n_known"),
        *[F.sum(F.col(c) + F.coalesce(f"w_{c}", F.lit(0.0))).alias(c) for c in names])
    weighted = [F.col(c) + F.lit(share) for c, share in zip(each, shares)]
    best = F.greatest(*weighted) if len(weighted) > 1 else weighted[0]
    mean = best + F.log10(sum(F.pow(F.lit(10.0), w - best) for w in weighted))
    return sums.select(F.col("key").alias(key), "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                       F.col("base").alias("base_score"), mean.alias("score"))
