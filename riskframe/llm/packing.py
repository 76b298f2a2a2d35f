"""Best-fit packing of tokenized documents into sequences of fixed length.

Documents longer than a sequence are cut into full pieces and a rest. Packing goes
through the piece lengths from the longest down. In each step all pieces of one length
meet the open sequences, sorted by gap: each piece goes to the smallest gap it fits (its
successor), ranks decide which piece gets which sequence, and the gaps are updated.

Pieces of equal length are interchangeable, and so are equal gaps. The steps therefore
run on run lengths, of which there are at most as many as a sequence has tokens, and
their outcome is a table of ranges: "the n-th to m-th pieces of this length go to these
sequences at this offset". All work that grows with the corpus is distributed: encoding,
counting, ranking the pieces of each length, and joining them to the ranges.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskframe.llm.tokens import WordIds
from riskframe.sources.storage import checkpoint

_SHARDS = 64


def encoded_pieces(text: Column, tokenizer_file: str, capacity: int, end_id: int = 0) -> Column:
    """``struct<tokens: long, checksums: array<long>>``: a text's length with its end token, and the
    crc32 of each piece's ids as little-endian unsigned 32-bit numbers."""
    end = end_id.to_bytes(4, "little")

    @F.pandas_udf("tokens long, checksums array<long>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = WordIds(tokenizer_file)
        for texts in batches:
            tokens, checksums = [], []
            for text in texts:
                ids = words.encode(text) + end
                tokens.append(len(ids) // 4)
                checksums.append([zlib.crc32(ids[i:i + 4 * capacity]) for i in range(0, len(ids), 4 * capacity)])
            yield pd.DataFrame({"tokens": tokens, "checksums": checksums})

    return run(text)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces per length; returns ``(length, first, n, sequence, offset)``.

    Pieces ``first .. first + n - 1`` of that length go to ``n`` consecutive sequences from
    ``sequence`` on, each at ``offset``.
    """
    open_runs: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of sequences (first, n)
    gaps: list[int] = []
    placed, sequences = [], 0
    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                start, n = open_runs[gap].pop()
            else:
                gap, start = capacity, sequences
                n = -(-left // (capacity // length))
                sequences += n
            took = min(n, left)
            if took < n:
                open_runs.setdefault(gap, []).append((start + took, n - took))
                if gap not in gaps[at:at + 1]:
                    insort(gaps, gap)
            elif at < len(gaps) and gaps[at] == gap and not open_runs[gap]:
                gaps.pop(at)
            placed.append((length, first, took, start, capacity - gap))
            first, left = first + took, left - took
            if gap > length:
                if not open_runs.setdefault(gap - length, []):
                    insort(gaps, gap - length)
                open_runs[gap - length].append((start, took))
    return placed


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``key, piece, start, length, ids_crc32, sequence_id, offset``.

    A null or empty text is a document of just its end token. Only documents longer than
    ``capacity`` are cut. Repeated keys are documents of their own.
    """
    encoded = docs.select(F.col(f"`{key}`").alias("key"), encoded_pieces(F.col(f"`{text}`"), tokenizer_file, capacity).alias("e"))
    pieces = encoded.select("key", "e.tokens", F.posexplode("e.checksums").alias("piece", "ids_crc32"))
    start = F.col("piece").cast("long") * capacity
    pieces = checkpoint(pieces.select("key", "piece", start.alias("start"), F.least(F.col("tokens") - start, F.lit(capacity)).alias("length"),
                                      "ids_crc32", F.pmod(F.xxhash64("key", "piece", "ids_crc32"), F.lit(_SHARDS)).alias("shard")))
    # A full piece is a sequence of its own and needs no place; their sequences are numbered below zero.
    full = pieces.withColumn("sequence_id", -1 - F.monotonically_increasing_id()).where(F.col("length") == capacity).select(
        F.col("key").alias(key), "piece", "start", "length", "ids_crc32", "sequence_id", F.lit(0).cast("long").alias("offset"))
    pieces = pieces.where(F.col("length") < capacity)
    per_shard = pieces.groupBy("length", "shard").agg(F.count("*").alias("n"))
    plan = best_fit({r["length"]: r["n"] for r in per_shard.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    ranges = docs.sparkSession.createDataFrame(plan, "length long, first long, n long, sequence long, offset long")

    earlier = W.partitionBy("length").orderBy("shard").rowsBetween(W.unboundedPreceding, -1)
    before = per_shard.select("length", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    nth = F.row_number().over(W.partitionBy("length", "shard").orderBy("key", "piece", "ids_crc32")) - 1
    ranked = pieces.withColumn("nth", nth).join(F.broadcast(before), ["length", "shard"])
    ranked = ranked.withColumn("nth", F.col("nth") + F.col("before"))
    # Both small tables are bounded by the sequence length, whatever the number of documents.
    r = F.broadcast(ranges).alias("r")
    inside = (ranked["length"] == F.col("r.length")) & (F.col("nth") >= F.col("r.first")) & (F.col("nth") < F.col("r.first") + F.col("r.n"))
    return full.union(ranked.join(r, inside).select(
        F.col("key").alias(key), "piece", "start", ranked["length"], "ids_crc32",
        (F.col("r.sequence") + F.col("nth") - F.col("r.first")).alias("sequence_id"), F.col("r.offset")))
