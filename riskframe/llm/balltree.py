"""Exact top-k search by inner product with a ball tree per shard.

Vectors are dealt to regions by nearness, and regions to shards of bounded size. Each
shard's ball tree is built once and kept as a row of a table. A query visits regions in the
order of the largest inner product they can hold: first one, then eight more, and so on.
Between these waves it carries on its k-th score over all shards seen so far, so that later
waves leave out every region that cannot reach it. Inside a shard the same rule opens the nodes.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskframe.sources.storage import checkpoint

_SAMPLE = 4096  # vectors that the regions are laid out by; every vector is dealt and searched
_ANSWER = "asker long, query_id long, vec_id long, score long"


def _reach(centres: np.ndarray, radii: np.ndarray, query: np.ndarray) -> np.ndarray:
    """The largest inner product with ``query`` that each ball can hold."""
    limits = centres @ query + radii * np.linalg.norm(query)
    return limits + 1e-9 * np.abs(limits) + 0.5  # scores are whole numbers: rounding must not cut one off


class BallTree:
    """Splits points at the median between two far ones until leaves are small."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, leaf: int):
        self.order = np.arange(len(points))
        self.centres, self.radii, self.parts = [], [], []  # parts: a node's children or its points
        todo = [(0, len(points), None)]
        while todo:
            start, end, parent = todo.pop()
            x = points[self.order[start:end]]
            centre = x.mean(0)
            away = ((x - centre) ** 2).sum(1)
            node = len(self.radii)
            self.centres.append(centre)
            self.radii.append(np.sqrt(away.max()))
            self.parts.append((start, end, []))
            if parent is not None:
                self.parts[parent][2].append(node)
            if end - start > leaf and away.max() > 0:
                far = x[away.argmax()]
                line = x @ (x[((x - far) ** 2).sum(1).argmax()] - far)
                self.order[start:end] = self.order[start:end][np.argsort(line, kind="stable")]
                middle = (start + end) // 2
                todo += [(start, middle, node), (middle, end, node)]
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)
        self.points, self.ids = points[self.order], ids[self.order]

    def search(self, query: np.ndarray, own: int, k: int, bound: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` points scoring ``bound`` or more, equal scores by id."""
        limits = _reach(self.centres, self.radii, query)
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        heap = [(-limits[0], 0)]
        while heap and -heap[0][0] >= bound:
            start, end, children = self.parts[heapq.heappop(heap)[1]]
            if children:
                for child in children:
                    heapq.heappush(heap, (-limits[child], child))
                continue
            found = self.points[start:end] @ query
            good = (found >= bound) & (self.ids[start:end] != own)
            if good.any():
                ids, scores = np.concatenate([ids, self.ids[start:end][good]]), np.concatenate([scores, found[good]])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    bound = scores[-1]
        return ids, scores


def _regions(vectors: DataFrame, leaf: int, share: float) -> dict[int, np.ndarray]:
    """Centres of the regions for each vector size, from a sample of about ``_SAMPLE`` rows."""
    sample: dict[int, list] = {}
    for (v,) in vectors.select("v").sample(share, seed=1).collect():
        sample.setdefault(len(v), []).append(v)
    trees = {size: BallTree(np.array(v), np.arange(len(v)), leaf) for size, v in sample.items()}
    return {size: t.centres[[not children for _, _, children in t.parts]] for size, t in trees.items()}


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 20, shard_rows: int = 4_096, block_rows: int = 16_384,
                 leaf_rows: int = 512) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` largest inner products, ties to the smaller id.

    Both tables are ``(vec_id, v)`` with whole-numbered components below 2^53 in sum of
    products; rows with a query's own id are no candidates, nor are vectors of another size. Rows without an id
    or without components take no part. A repeated query row is answered once for each time it occurs.
    Queries without candidates, and empty tables, give no rows.
    """
    def rows(df: DataFrame) -> DataFrame:
        return df.where("vec_id is not null and size(v) > 0").select("vec_id", "v")

    vectors = rows(vectors)
    asked = checkpoint(rows(queries).select(F.col("vec_id").alias("query_id"), F.col("v").alias("x")))
    asked = asked.withColumn("asker", F.monotonically_increasing_id())
    n = max(1, vectors.count())
    blocks = -(-asked.count() // block_rows)
    centres = _regions(vectors, max(16, _SAMPLE * shard_rows // max(n, _SAMPLE)), min(1.0, _SAMPLE / n))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, same in batch.groupby(batch["v"].map(len)):
                region, away = np.full(len(same), -1), np.zeros(len(same))
                if size in centres:
                    x, c = np.stack(same["v"].to_numpy()), centres[size]
                    region = (x @ c.T - (c ** 2).sum(1) / 2).argmax(1)
                    away = np.linalg.norm(x - c[region], axis=1)
                yield same.assign(size=size, region=region, away=away)

    def build(held: pd.DataFrame) -> pd.DataFrame:
        tree = BallTree(np.stack(held["v"].to_numpy()), held["vec_id"].to_numpy(), leaf_rows)
        return pd.DataFrame({"size": held["size"].iloc[:1], "region": held["region"].iloc[:1], "tree": [pickle.dumps(tree)]})

    dealt = checkpoint(vectors.mapInPandas(deal, "vec_id long, v array<double>, size int, region int, away double"))
    regions = dealt.groupBy("size", "region").agg(F.count("*").alias("members"), F.max("away").alias("radius"))
    radii = {(r["size"], r["region"]): r["radius"] for r in regions.where("region >= 0").collect()}
    parts = dealt.withColumn("spot", F.monotonically_increasing_id()).join(regions.drop("radius"), ["size", "region"])
    parts = parts.withColumn("part", F.col("spot") % F.ceil(F.col("members") / shard_rows))
    trees = checkpoint(parts.select("size", "region", "part", "vec_id", "v").groupBy("size", "region", "part").applyInPandas(
        build, "size int, region int, tree binary")).withColumn("shard", F.monotonically_increasing_id())

    def visit(start: int, end: int):
        """Names the regions at these places of each query's order that can still reach its bound."""
        def aim(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                picks = []
                for x, bound in zip(batch["x"], batch["bound"]):
                    if len(x) not in centres:
                        picks.append([-1] if start == 0 else [])
                        continue
                    c = centres[len(x)]
                    limits = _reach(c, np.array([radii.get((len(x), i), -np.inf) for i in range(len(c))]), x)
                    picks.append([i for i in np.argsort(-limits, kind="stable")[start:end] if limits[i] >= bound and limits[i] > -np.inf])
                yield batch.assign(size=batch["x"].map(len), region=picks).explode("region").dropna(subset="region").astype({"region": int})
        return aim

    def answer(q: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        out = [(np.zeros(0, np.int64),) * 4]
        tree = pickle.loads(t["tree"].iloc[0]) if len(q) else None
        for asker, query, x, bound in zip(q["asker"], q["query_id"], q["x"], q["bound"]):
            ids, scores = tree.search(x, query, k, bound)
            out.append((np.full(len(ids), asker), np.full(len(ids), query), ids, scores.astype(np.int64)))
        return pd.DataFrame(dict(zip(("asker", "query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    rank = F.row_number().over(W.partitionBy("asker").orderBy(F.desc("score"), "vec_id"))
    best = asked.sparkSession.createDataFrame([], _ANSWER + ", rank int")
    start, end = 0, 1
    while start < max(map(len, centres.values()), default=0):
        bounds = best.groupBy("asker").agg(F.min("score").alias("low"), F.count("*").alias("n")).where(F.col("n") == k)
        bound = F.coalesce(F.col("low").cast("double"), F.lit(float("-inf"))).alias("bound")
        visits = asked.join(bounds, "asker", "left").select("asker", "query_id", "x", bound).mapInPandas(
            visit(start, end), "asker long, query_id long, x array<double>, bound double, size int, region int")
        visits = visits.join(trees.select("size", "region", "shard"), ["size", "region"]).withColumn("block", F.col("asker") % blocks)
        visited = visits.select(F.col("shard").alias("at"), F.col("block").alias("for_block")).distinct()
        held = trees.join(visited, F.col("shard") == F.col("at")).select("at", "for_block", "tree")
        found = visits.groupBy("shard", "block").cogroup(held.groupBy("at", "for_block")).applyInPandas(answer, _ANSWER)
        best = checkpoint(best.drop("rank").union(found).withColumn("rank", rank).where(F.col("rank") <= k))
        start, end = end, end * 8 + 1
    return best.select("query_id", "rank", "vec_id", "score")
