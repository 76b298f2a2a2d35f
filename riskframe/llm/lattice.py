"""Near-duplicate embeddings by E8 lattice hashing.

In each of several tables a vector is projected at random to eight dimensions and
decoded to the nearest point of the E8 lattice, the densest packing there, so that close
vectors tend to share a point. It is also entered at the nearest point of the other half
of the lattice, a neighbouring cell. Vectors that share a cell are compared by cosine.

Equal vectors are merged first. Cells and groups with many vectors are cut into blocks
that are compared two by two in separate tasks, so no cell is ever capped or held whole.
A cell only reports which vectors hang together; links are then counted once, within
each group of connected vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components, whole_groups
from riskframe.sources.storage import checkpoint

TABLES = 12
SCALE = 0.7
_BLOCK = 2048


def usable(vector: str) -> F.Column:
    """True for vectors without null or non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _even(y: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of even sum."""
    out = np.rint(y)
    odd = np.nonzero(out.sum(1) % 2)[0]
    miss = y[odd] - out[odd]
    worst = np.abs(miss).argmax(1)
    out[odd, worst] += np.where(miss[np.arange(len(odd)), worst] >= 0, 1, -1)
    return out


def nearest_points(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the nearest E8 point and the nearest one of the lattice's other half, doubled."""
    whole, half = _even(y), _even(y - 0.5) + 0.5
    closer = (((y - whole) ** 2).sum(1) <= ((y - half) ** 2).sum(1))[:, None]
    return (2 * np.where(closer, whole, half)).astype(np.int64), (2 * np.where(closer, half, whole)).astype(np.int64)


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    mix = np.random.default_rng(8).integers(1, 1 << 62, 8) | 1
    for batch in batches:
        for size, rows in batch.groupby(batch["v"].map(len)):
            x = _unit(rows["v"])
            for table in range(TABLES):
                plane = np.random.default_rng((table, size)).normal(size=(size, 8)) * SCALE
                cells = [((p * mix).sum(1) * TABLES + table) * 31 + size for p in nearest_points(x @ plane)]
                yield pd.DataFrame({"cell": np.concatenate(cells), "node": np.tile(rows["node"], 2)})


def _in_blocks(rows: DataFrame, group: str, nodes: DataFrame) -> DataFrame:
    """Nodes of groups with two or more members, once for every pair of blocks to compare.

    ``rows`` only names the nodes of each group; the vectors, and how often each occurs, come from
    ``nodes`` once single members are gone. ``task`` names the pair of blocks and ``side`` the
    block (both 0 when a block meets itself).
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / _BLOCK)
    mine = F.pmod(F.xxhash64("node"), F.col("blocks"))
    out = rows.join(sizes, group).withColumn("blocks", blocks).withColumn("mine", mine)
    out = out.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = F.xxhash64(group, F.least("mine", "other"), F.greatest("mine", "other"))
    out = out.select(task.alias("task"), (F.col("mine") > F.col("other")).cast("int").alias("side"), "node",
                     (F.col("mine") == F.col("other")).alias("own"))
    return out.join(nodes.select("node", "v", "copies"), "node").repartition("task").sortWithinPartitions("task")


def _tasks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, list[slice]]]:
    """Frames of whole tasks with one vector size: the rows, their unit vectors, and each task's rows."""
    for frame in whole_groups(batches, "task"):
        for _, rows in frame.groupby(frame["v"].map(len)):
            edges = np.flatnonzero(np.diff(rows["task"].to_numpy())) + 1
            yield rows, _unit(rows["v"]), [slice(a, b) for a, b in zip([0, *edges], [*edges, len(rows)]) if b - a > 1]


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """``(key, n_links, component_id, kept)`` per row.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest key
    reachable over links, and ``kept`` marks the row it names. Null and zero vectors and those
    with null or non-finite components link with nothing. Vectors of different sizes never
    link. Links join cosines of ``cosine`` and more only; hashing may miss a few of those.

    Rows are told apart by their vectors, not their keys: a repeated key on different vectors has a
    row with its own links for each, and rows without a key link like any other. A group made up of
    such rows alone has a null ``component_id``.
    """
    rows = vectors.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").alias("v"))
    good = usable("v") & F.exists("v", lambda x: x != 0)
    usable_rows = rows.where(good)
    nodes = checkpoint(usable_rows.groupBy("v").agg(F.min("key").alias("first"), F.count("*").alias("copies")))
    nodes = nodes.withColumn("node", F.monotonically_increasing_id())

    def connect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Ties the vectors of a task that hang together to the first of them."""
        for rows, unit, tasks in _tasks(batches):
            root = np.arange(len(rows))
            for task in tasks:
                close = unit[task] @ unit[task].T >= cosine
                np.fill_diagonal(close, True)
                label, before = np.arange(len(close)), None
                while before is None or (label != before).any():
                    before, label = label, np.where(close, label, len(close)).min(1)
                root[task] = label + task.start
            ids = rows["node"].to_numpy()
            yield pd.DataFrame({"a": ids, "b": ids[root]})[ids != ids[root]]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Counts the links between two blocks, or within one, for each of their vectors."""
        for rows, unit, tasks in _tasks(batches):
            own, side, copies = (rows[c].to_numpy() for c in ("own", "side", "copies"))
            links = np.zeros(len(rows), np.int64)
            for task in tasks:
                close = unit[task] @ unit[task].T >= cosine
                np.fill_diagonal(close, False)
                if not own[task.start]:
                    close &= side[task][:, None] != side[task]
                links[task] = close @ copies[task]
            yield pd.DataFrame({"node": rows["node"], "links": links})

    cells = nodes.select("node", "v").mapInPandas(_cells, "cell long, node long")
    groups = checkpoint(connected_components(_in_blocks(cells, "cell", nodes).mapInPandas(connect, "a long, b long")))
    links = _in_blocks(groups, "component", nodes).mapInPandas(count, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.select("node", "first").join(groups, "node").groupBy("component").agg(F.min("first").alias("name"))
    known = nodes.join(groups.join(named, "component"), "node", "left").join(links, "node", "left").select(
        F.col("v").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.when(F.col("component").isNull(), F.col("first")).otherwise(F.col("name")).alias("component_id"))
    linked = usable_rows.join(known, F.col("v") == F.col("same")).select("key", "n_links", "component_id")
    alone = rows.where(~good | F.col("v").isNull()).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return linked.union(alone).select(F.col("key").alias(key), "n_links", "component_id",
                                      F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))
