"""Hard negatives for contrastive training: near rows of another label, found with cover trees.

A negative is hard when it scores almost as high as a positive, so each pair of an anchor and a
positive asks for the best rows of other labels inside a window below the positive's score.

Candidates are dealt to shards by the nearest of some pivot vectors, and each shard's cover
tree is built once. One more component raises all its vectors to the same length, so they lie on
a sphere and a ball's radius bounds the inner products of all it covers, from above and
below. Nodes are opened best first; those outside the window are skipped and leaves are computed
exactly. Anchors visit the most promising shard first, then twice as many each time, and
carry their k-th best score along, so later shards send little.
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

_SHRINK = 0.85  # a level's covering radius against that of the level above
_CROWD = 128  # points a ball must hold on average for a level to be worth having
_ANSWER = "anchor long, place int, vec_id long, score long"


class CoverTree:
    """Balls within balls over points raised to one length; each level's radius is smaller by a fixed share.

    The centres of a level lie further apart than its radius and cover all points. A node stays a
    leaf when its points are so scattered that smaller balls would hold only a few each.
    """

    def __init__(self, points: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        squares = (points ** 2).sum(1)
        self.length = float(np.sqrt(squares.max()))
        raised = np.column_stack([points, np.sqrt(np.maximum(squares.max() - squares, 0.0))])
        order = np.arange(len(points))
        centres, radii, self.parts = [], [], []  # parts: where a node's points lie, and its children
        todo = [(0, len(points), -1)]
        while todo:
            start, end, parent = todo.pop()
            here = order[start:end]
            away = ((raised[here] - raised[here[0]]) ** 2).sum(1)
            radius = float(np.sqrt(away.max()))
            if parent >= 0:
                self.parts[parent][2].append(len(radii))
            if radius and (owner := self._balls(raised[here], away, _SHRINK * radius)) is not None:
                by_ball = np.argsort(owner, kind="stable")
                order[start:end] = here[by_ball]
                edges = start + np.concatenate([[0], np.cumsum(np.bincount(owner))])
                todo += [(int(a), int(b), len(radii)) for a, b in zip(edges, edges[1:])]
            centres.append(points[here[0]])
            radii.append(radius)
            self.parts.append((start, end, []))
        self.centres = np.array(centres)
        half = np.clip(np.array(radii) / max(2 * self.length, 1e-300), 0.0, 1.0)
        self.angles = 2 * np.arcsin(half)
        self.points, self.ids, self.labels = points[order], ids[order], labels[order]

    @staticmethod
    def _balls(points: np.ndarray, away: np.ndarray, radius: float) -> np.ndarray | None:
        """Each point's ball of the next level, the centre first in its ball; None if there would be too many."""
        owner, count, away = np.zeros(len(points), np.int64), 1, away.copy()
        while away.max() > radius ** 2:
            if count * _CROWD >= len(points):
                return None
            far = int(away.argmax())
            gap = ((points - points[far]) ** 2).sum(1)
            closer = gap < away
            owner[closer], away[closer] = count, gap[closer]
            count += 1
        return owner

    def search(self, query: np.ndarray, allowed: np.ndarray, low: float, high: float, k: int,
               products: dict[int, np.ndarray], limits: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` allowed points with scores from ``low`` to ``high``, equal scores by id."""
        least, most = limits
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        heap = [(-min(most[0], high), 0)]
        while heap and -heap[0][0] >= low:
            node = heapq.heappop(heap)[1]
            start, end, children = self.parts[node]
            for child in children:
                if most[child] >= low and least[child] <= high:
                    heapq.heappush(heap, (-min(most[child], high), child))
            if children:
                continue
            if node not in products:
                products[node] = self.points[start:end] @ query
            found = products[node]
            good = (found >= low) & (found <= high) & allowed[start:end]
            if good.any():
                ids, scores = np.concatenate([ids, self.ids[start:end][good]]), np.concatenate([scores, found[good]])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    low = scores[-1]
        return ids, scores


def product_limits(queries: np.ndarray, centres: np.ndarray, angles: np.ndarray, lengths: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and largest inner product of each query with anything in each ball."""
    scale = np.linalg.norm(queries, axis=1)[:, None] * lengths
    apart = np.arccos(np.clip(queries @ centres.T / np.maximum(scale, 1e-300), -1.0, 1.0))
    slack = 0.5 + 1e-7 * scale  # scores are whole numbers: rounding must not cut one off
    return scale * np.cos(np.minimum(apart + angles, np.pi)) - slack, scale * np.cos(np.maximum(apart - angles, 0.0)) + slack


class TreeShards:
    """Cover trees over ``rows(vec_id, label string, x array<double>)``, one per shard of about ``shard_rows``."""

    def __init__(self, rows: DataFrame, shard_rows: int = 16_384):
        n = rows.count()
        pivots = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(-(-n // shard_rows)).select("x").collect()
        pivots = np.array([r["x"] for r in pivots])

        @F.pandas_udf("int")
        def nearest(x: pd.Series) -> pd.Series:
            v = np.stack(x.to_numpy())
            return pd.Series((v @ pivots.T - (pivots ** 2).sum(1) / 2).argmax(1).astype(np.int32))

        def build(shard: pd.DataFrame) -> pd.DataFrame:
            tree = CoverTree(np.stack(shard["x"].to_numpy()), shard["vec_id"].to_numpy(), shard["label"].to_numpy().astype(str))
            return pd.DataFrame({"tree": [pickle.dumps(tree)], "centre": [tree.centres[0]], "angle": [tree.angles[0]], "length": [tree.length]})

        # A crowded cell, be it of copies, is split evenly by row.
        rows = checkpoint(rows.withColumn("cell", nearest("x")))
        sizes = rows.groupBy("cell").count().select("cell", F.ceil(F.col("count") / shard_rows).alias("parts"))
        dealt = rows.withColumn("row", F.monotonically_increasing_id()).join(F.broadcast(sizes), "cell")
        built = dealt.groupBy("cell", F.col("row") % F.col("parts")).applyInPandas(build, "tree binary, centre array<double>, angle double, length double")
        self.trees = checkpoint(built).withColumn("shard", F.monotonically_increasing_id())
        found = self.trees.select("shard", "centre", "angle", "length").collect()  # one row per shard
        self.ids = np.array([r["shard"] for r in found])
        self.centres = np.array([r["centre"] for r in found])
        self.angles, self.lengths = np.array([r["angle"] for r in found]), np.array([r["length"] for r in found])

    def best(self, asked: DataFrame, k: int, same_label: bool, block_rows: int = 16_384) -> DataFrame:
        """``(anchor, place, vec_id, score)``: the best ``k`` rows in each window of each anchor.

        ``asked`` is ``(anchor, vec_id, label, x, windows array<struct<place, low, high>>)``. A row with the
        anchor's own id is no candidate.
        """
        blocks = max(1, -(-asked.count() // block_rows))
        asked = checkpoint(asked.withColumn("block", F.col("anchor") % blocks))
        held = self.trees.select("shard", "tree", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1))).alias("block"))
        answers = None
        first = 0
        while first < len(self.ids):
            last = min(2 * first + 1, len(self.ids))
            routed = asked.withColumn("shard", F.explode(self._route(first, last)("x", "windows")))
            found = routed.groupBy("shard", "block").cogroup(held.groupBy("shard", "block")).applyInPandas(_answer(k, same_label), _ANSWER)
            rank = F.row_number().over(W.partitionBy("anchor", "place").orderBy(F.desc("score"), "vec_id"))
            merged = found if answers is None else answers.union(found)
            answers = checkpoint(merged.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank"))
            first = last
            if first < len(self.ids):
                asked = self._raise_bounds(asked, answers, k)
        return answers

    @staticmethod
    def _raise_bounds(asked: DataFrame, answers: DataFrame, k: int) -> DataFrame:
        """Windows start at the k-th best score where there is one."""
        full = answers.groupBy("anchor", "place").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") == k)
        least = full.groupBy("anchor").agg(F.map_from_entries(F.collect_list(F.struct("place", F.col("least").cast("double")))).alias("least"))
        raised = F.transform("windows", lambda w: w.withField("low", F.greatest(w["low"], F.try_element_at("least", w["place"]))))
        return checkpoint(asked.join(least, "anchor", "left").withColumn("windows", F.when(F.col("least").isNull(), F.col("windows")).otherwise(raised)).drop("least"))

    def _route(self, first: int, last: int):
        ids, centres, angles, lengths = self.ids, self.centres, self.angles, self.lengths

        @F.pandas_udf("array<long>")
        def route(x: pd.Series, windows: pd.Series) -> pd.Series:
            """The shards ranked from ``first`` to ``last`` that can hold something for a window."""
            out = []
            for i in range(0, len(x), 256):
                least, most = product_limits(np.stack(x[i:i + 256].to_numpy()), centres, angles, lengths)
                for low, high, asking in zip(least, most, windows[i:i + 256]):
                    turn = np.argsort(-high, kind="stable")[first:last]
                    wanted = (high[turn] >= min(w["low"] for w in asking)) & (low[turn] <= max(w["high"] for w in asking))
                    out.append(ids[turn[wanted]])
            return pd.Series(out)

        return route


def _answer(k: int, same_label: bool):
    def answer(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = [(np.zeros(0, np.int64),) * 4]
        if len(asking) and len(held):
            tree: CoverTree = pickle.loads(held["tree"][0])
            least, most = product_limits(np.stack(asking["x"].to_numpy()), tree.centres, tree.angles, tree.length)
            for i, (anchor, own, label, x, windows) in enumerate(zip(*(asking[c] for c in ("anchor", "vec_id", "label", "x", "windows")))):
                allowed = ((tree.labels == label) == same_label) & (tree.ids != own)
                products: dict[int, np.ndarray] = {}
                for w in windows:
                    ids, scores = tree.search(x, allowed, w["low"], w["high"], k, products, (least[i], most[i]))
                    out.append((np.full(len(ids), anchor), np.full(len(ids), w["place"]), ids, scores.astype(np.int64)))
        return pd.DataFrame(dict(zip(("anchor", "place", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    return answer


def hard_negatives(vectors: DataFrame, is_anchor: F.Column, key: str = "vec_id", label: str = "label", vector: str = "x",
                   positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90), shard_rows: int = 16_384) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Scores are inner products with the anchor; higher ones come first, equal ones by id. An anchor's
    positives are its best other rows of the same label; a positive's negatives are the best rows of
    other labels that score from ``band[0]`` to ``band[1]`` per cent of it. A negative positive score
    leaves no window, so such pairs have no rows.

    ``vector`` holds whole-numbered doubles whose products stay below 2^53. Rows without id, label or
    vector and vectors of another size than most take no part. Rows that share an id are candidates and
    anchors of their own, but never candidates for each other. An empty table gives no rows.
    """
    rows = vectors.select(
        F.col(f"`{key}`").cast("long").alias("vec_id"), F.col(f"`{label}`").cast("string").alias("label"),
        F.col(f"`{vector}`").cast("array<double>").alias("x"), F.coalesce(is_anchor, F.lit(False)).alias("asks")).dropna()
    rows = checkpoint(rows)
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    out = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if usual is None or not usual["size"]:
        return vectors.sparkSession.createDataFrame([], out)
    rows = rows.where(F.size("x") == usual["size"])
    shards = TreeShards(rows.drop("asks"), shard_rows)
    anchors = checkpoint(rows.where("asks").drop("asks").withColumn("anchor", F.monotonically_increasing_id()))

    def window(place: F.Column, low: F.Column, high: F.Column) -> F.Column:
        return F.struct(place.cast("int").alias("place"), low.cast("double").alias("low"), high.cast("double").alias("high"))

    whole = F.array(window(F.lit(0), F.lit(float("-inf")), F.lit(float("inf"))))
    best = shards.best(anchors.withColumn("windows", whole), positives, same_label=True)
    order = W.partitionBy("anchor").orderBy(F.desc("score"), "vec_id")
    pairs = checkpoint(best.select("anchor", F.row_number().over(order).alias("place"), F.col("vec_id").alias("positive_id"),
                                   F.col("score").alias("positive_score")))
    low, high = (F.col("positive_score") * share / 100 for share in band)
    windows = pairs.where("positive_score >= 0").groupBy("anchor").agg(F.collect_list(window(F.col("place"), F.ceil(low), F.floor(high))).alias("windows"))
    found = shards.best(anchors.join(windows, "anchor"), negatives, same_label=False)
    rank = F.row_number().over(W.partitionBy("anchor", "place").orderBy(F.desc("score"), "vec_id"))
    found = found.select("anchor", "place", rank.alias("rank"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(pairs, ["anchor", "place"]).join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
