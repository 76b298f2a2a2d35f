"""Connected components and group-wise work on tables of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.sources.storage import checkpoint


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup the batches of a partition sorted by ``key`` so that no group is cut.

    Many small groups come together in one frame, which spares a call per group.
    Memory holds one batch and one group.
    """
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch[key].iloc[-1]
        if held and held[-1][key].iloc[-1] == last and batch[key].iloc[0] == last:
            held.append(batch)
            continue
        cut = int((batch[key] != last).to_numpy().nonzero()[0][-1]) + 1 if batch[key].iloc[0] != last else 0
        done = pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
        if len(done):
            yield done
        held = [batch.iloc[cut:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component is its smallest node.

    Alternates two star steps until nothing changes: every node's larger neighbours move
    to its smallest neighbour, then every node and its smaller neighbours do. The number
    of rounds grows with the logarithm of the longest chain. Links stay on the executors;
    each round is cut from its lineage by a checkpoint.
    """
    def oriented(df: DataFrame) -> DataFrame:
        return df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first())

    edges = checkpoint(oriented(links))
    before = mark(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = oriented(large)
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(low)
        edges = checkpoint(oriented(small))
        now = mark(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
