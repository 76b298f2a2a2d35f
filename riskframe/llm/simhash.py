"""Near-duplicate documents by SimHash fingerprints and a covering code.

A fingerprint has 64 bits, one vote per word shingle and bit. To find all fingerprints
that differ in at most two bits without comparing everything, the code words of a
covering code serve as anchors: nine [7,4] Hamming codes side by side cover 63 bits, so
every 64-bit word has exactly one anchor at most one bit away per block (bit 63 is left
free). A fingerprint is replicated to every anchor that covers it or a word one bit away
from it: covering radius plus half the threshold, from both sides of a pair. Two
fingerprints at distance two or less have such a word in common, so they meet at its
anchor. There they are matched by these common words, which takes time in proportion to
the anchor's fingerprints, not to their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components, whole_groups
from riskframe.llm.words import ascii_words
from riskframe.sources.storage import checkpoint

MAX_BITS = 2
_FLIPS = np.concatenate([[0], np.uint64(1) << np.arange(64, dtype=np.uint64)]).astype(np.uint64)


def _fingerprint(text: str | None, shingle: int) -> int:
    words = ascii_words(text)
    if not words:
        return 0
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(b" ".join(words), 42)]
    else:
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        hashes = [xxhash.xxh64_intdigest(joined[a:b], 42)
                  for a, b in zip(starts[: 1 - shingle or None].tolist(), ends[shingle - 1:].tolist())]
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 100_000):
        part = np.array(hashes[i:i + 100_000], "<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * votes > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text's word shingles as a signed 64-bit number.

    Shingles count as often as they occur; a text with fewer words is one shingle; a text
    without words, or null, has fingerprint 0. A bit is set if it is set in more than half
    of the shingles' XXH64 hashes (seed 42).
    """
    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle) for t in texts], dtype="int64")

    return run(text)


def anchor_of(words: np.ndarray) -> np.ndarray:
    """The code word that covers each 64-bit word.

    Bit ``9 * p + b`` is position ``p + 1`` of block ``b``, so one operation treats all
    nine blocks. A Hamming syndrome is the position of the bit to correct.
    """
    lane = np.uint64(511)
    p = [(words >> np.uint64(9 * i)) & lane for i in range(7)]
    syndrome = [p[0] ^ p[2] ^ p[4] ^ p[6], p[1] ^ p[2] ^ p[5] ^ p[6], p[3] ^ p[4] ^ p[5] ^ p[6]]
    out = words & np.uint64((1 << 63) - 1)
    for i in range(7):
        hit = lane
        for j, s in enumerate(syndrome):
            hit = hit & (s if (i + 1) >> j & 1 else s ^ lane)
        out = out ^ (hit << np.uint64(9 * i))
    return out


def _replicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["fp"].to_numpy().view(np.uint64)
        anchors = np.sort(anchor_of(prints[:, None] ^ _FLIPS), axis=1)
        new = np.concatenate([np.ones((len(anchors), 1), bool), anchors[:, 1:] != anchors[:, :-1]], axis=1)
        yield pd.DataFrame({"anchor": anchors[new].view(np.int64),
                            "fp": np.repeat(prints, new.sum(1)).view(np.int64)})


def _match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of each anchor's fingerprints to the first one that shares a common word."""
    for group in whole_groups(batches, "anchor"):
        shared = group["anchor"].duplicated(keep=False).to_numpy()
        prints, anchors = (group[c].to_numpy()[shared].view(np.uint64) for c in ("fp", "anchor"))
        if not len(prints):
            continue
        words = prints[:, None] ^ _FLIPS
        mine = anchor_of(words) == anchors[:, None]
        owner = np.nonzero(mine)[0]
        words = words[mine]
        order = np.lexsort((prints[owner], words))
        words, found = words[order], prints[owner[order]]
        head = np.concatenate([[True], words[1:] != words[:-1]])
        first = found[np.maximum.accumulate(np.where(head, np.arange(len(found)), 0))]
        yield pd.DataFrame({"a": found.view(np.int64), "b": first.view(np.int64)})[found != first].drop_duplicates()


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fp`` at most two bits apart.

    Every link joins two such fingerprints; a pair may be linked through others instead.
    """
    cells = prints.select("fp").mapInPandas(_replicate, "anchor long, fp long")
    cells = cells.repartition("anchor").sortWithinPartitions("anchor")
    return cells.mapInPandas(_match, "a long, b long")


def _grouped(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``(key, text_hash, fp, component, component_id)`` per document; component is a fingerprint that its group shares."""
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(f"`{text}`").alias("text_hash"), fingerprint(F.col(f"`{text}`"), shingle).alias("fp"))
    rows = checkpoint(rows)
    nodes = rows.groupBy("fp").agg(F.min("key").alias("first"))
    groups = connected_components(fingerprint_links(nodes))
    joined = nodes.join(groups, nodes["fp"] == groups["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    named = checkpoint(joined.join(smallest, "component").select("fp", "component", "component_id"))
    return rows.join(named, "fp")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``(key, fp, component_id)`` per document; component_id is the smallest key of its group.

    Documents with one fingerprint form one node, so a group of copies costs no more than
    a single document. Rows with a null key take part and never name a component unless
    the whole group has none. An empty table gives no rows.
    """
    return _grouped(docs, key, text, shingle).select(F.col("key").alias(key), "fp", "component_id")


def keep_first_of_groups(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest ``doc_id``.

    A document is told by its ``doc_id`` and text together, so different texts under one
    ``doc_id``, or under none, each stay if their groups differ.
    """
    found = _grouped(docs, "doc_id", "text", shingle)
    first = found.groupBy("component").agg(F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "text_hash")).alias("first"))
    kept = first.select(F.col("first.key").alias("__kept"), F.col("first.text_hash").alias("__kept_hash"))
    rows = docs.withColumn("__hash", F.xxhash64("text"))
    rows = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("__kept")) & (F.col("__hash") == F.col("__kept_hash")), "left_semi")
    return rows.dropDuplicates(["doc_id", "__hash"]).drop("__hash")
