"""Hard negatives against all pairs, and the cover tree's own promises."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import negatives, queries


def _slow(rows, positives=5, negatives=10, band=(30, 90)):
    """``rows`` are (id, label, vector, is anchor)."""
    out = []
    for own, label, x, asks in rows:
        if not asks:
            continue
        scored = sorted((-int(np.dot(v, x)), i, other == label) for i, other, v, _ in rows if i != own)
        for p, positive, _ in [s for s in scored if s[2]][:positives]:
            fits = [(i, -s) for s, i, same in scored if not same and band[0] * -p <= 100 * -s <= band[1] * -p][:negatives]
            out += [(own, positive, rank, i, -p, s) for rank, (i, s) in enumerate(fits, 1)]
    return sorted(out)


def _points(n, size, seed):
    """Scattered points, tight groups and exact copies, on a grid."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, size)) * 20
    x[n // 4:n // 2] = x[0] + rng.normal(size=(n // 2 - n // 4, size))
    x[n // 2:n // 2 + n // 8] = x[1]
    return np.floor(x)


@pytest.mark.parametrize("size", [2, 16])
def test_the_tree_covers_all_points_and_misses_none(size):
    x = _points(3000, size, size)
    tree = negatives.CoverTree(x, np.arange(3000), np.zeros(3000, str))
    assert sorted(tree.ids) == list(range(3000)) and any(children for _, _, children in tree.parts)
    for (start, end, children), centre, angle in zip(tree.parts, tree.centres, tree.angles):
        for query in x[:5]:
            least, most = negatives.product_limits(query[None], centre[None], np.array([angle]), tree.length)
            found = tree.points[start:end] @ query
            assert least[0, 0] <= found.min() and found.max() <= most[0, 0]
        assert not children or sum(tree.parts[c][1] - tree.parts[c][0] for c in children) == end - start
    for query in x[::500]:
        limits = negatives.product_limits(query[None], tree.centres, tree.angles, tree.length)
        products = x @ query
        low, high = np.quantile(products, 0.3), np.quantile(products, 0.8)
        ids, scores = tree.search(query, np.ones(3000, bool), low, high, 7, {}, (limits[0][0], limits[1][0]))
        assert list(zip(-scores, ids)) == sorted((-p, i) for i, p in enumerate(products) if low <= p <= high)[:7]


def test_negatives_match_all_pairs_over_several_shards(spark):
    x = _points(500, 6, 3)
    rows = [(i, int(i % 4), v.tolist(), i % 25 == 0) for i, v in enumerate(x)]
    odd = [(None, 1, rows[0][2], True), (600, None, rows[0][2], True), (601, 1, None, True), (602, 1, [1.0], True), (603, 1, [], None)]
    df = spark.createDataFrame([r + (0, "x") for r in rows + odd], "vec_id long, label int, x array<double>, asks boolean, score int, shard string")
    got = negatives.hard_negatives(df.repartition(3), F.col("asks"), positives=3, negatives=4, shard_rows=40)
    assert sorted(tuple(r) for r in got.collect()) == _slow(rows, 3, 4)
    assert negatives.hard_negatives(df.limit(0), F.col("asks")).count() == 0
    assert negatives.hard_negatives(df.where("vec_id >= 601"), F.col("asks")).count() == 0


def test_rows_that_share_an_id_are_anchors_of_their_own(spark):
    rows = [(1, 0, [9.0, 1.0], True), (1, 0, [1.0, 9.0], True), (2, 0, [10.0, 1.0], False), (3, 0, [1.0, 10.0], False),
            (4, 1, [7.0, 0.0], False), (5, 1, [0.0, 7.0], False)]
    df = spark.createDataFrame(rows, "vec_id long, label int, x array<double>, asks boolean")
    got = negatives.hard_negatives(df, F.col("asks"), positives=1, negatives=1)
    assert sorted((r["positive_id"], r["negative_id"]) for r in got.collect()) == [(2, 4), (3, 5)]


def test_hard_negative_query_matches_all_pairs(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = []
    for i, v, label in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect():
        if label is not None and v and None not in v and np.isfinite(v).all():
            rows.append((i, (label + 1) % 10 if i % 7 == 0 else label, np.floor(np.array(v) * 256), i % 100 == 0))
    assert sorted(tuple(r) for r in queries.hard_negatives(spark, folder).collect()) == _slow(rows)
