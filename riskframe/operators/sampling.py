"""Repeatable sampling, splitting and oversampling by key.

Spark's ``sample``, ``rand`` and ``randomSplit`` depend on partitioning, so a rerun on a
differently partitioned input picks other rows. Here every decision is a function of
a seed and the row's key alone (``riskframe.functions.columns.uniform``), which makes
the result the same on any cluster. Class sizes are the only statistics needed, and
there is one per class.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import q, uniform


def class_sizes(df: DataFrame, label: str) -> dict:
    return {r[label]: int(r["n"]) for r in
            df.where(q(label).isNotNull()).groupBy(q(label).alias(label)).agg(F.count("*").alias("n")).collect()}


def sample_per_class(df: DataFrame, label: str, key: str, n: int = 200, seed: int = 0) -> DataFrame:
    """Keep each row with probability ``min(1, n / size of its class)``; NULL labels never."""
    sizes = class_sizes(df, label)
    rate = None
    for k, size in sizes.items():
        r = F.lit(min(1.0, n / size))
        rate = F.when(q(label) == F.lit(k), r) if rate is None else rate.when(q(label) == F.lit(k), r)
    if rate is None:
        return df.limit(0)
    return df.where(q(label).isNotNull() & (uniform(f"sample-{seed}", q(key)) < rate))


def assign_splits(df: DataFrame, key: str, test: float = 0.2, folds: int = 3, seed: int = 0) -> DataFrame:
    """Add ``split`` (train or test) and ``fold`` (0..folds-1 for training rows, else NULL)."""
    u_split = uniform(f"split-{seed}", q(key))
    u_fold = uniform(f"fold-{seed}", q(key))
    is_test = u_split < F.lit(test)
    return df.withColumns({
        "split": F.when(is_test, F.lit("test")).otherwise(F.lit("train")),
        "fold": F.when(~is_test, F.floor(u_fold * folds).cast("int")),
    })


def count_copies(df: DataFrame, label: str, key: str, ratio: float = 1.0, seed: int = 0, out: str = "copies") -> DataFrame:
    """Add how often each row appears once the smaller class roughly matches ``ratio`` times the larger.

    With ``r = ratio * M / m``, each smaller-class row appears ``floor(r)`` times and once
    more with probability ``r - floor(r)``. Larger class rows appear once. Rows that would
    not appear, and those without a label, are left out.
    """
    sizes = class_sizes(df, label)
    if len(sizes) < 2:
        return df.where(q(label).isNotNull()).withColumn(out, F.lit(1))
    minority = min(sizes, key=lambda k: (sizes[k], k))
    majority = max(sizes, key=lambda k: (sizes[k], -k if isinstance(k, (int, float)) else 0))
    r = ratio * sizes[majority] / sizes[minority]
    whole = math.floor(r)
    extra = uniform(f"oversample-{seed}", q(key)) < F.lit(r - whole)
    copies = F.when(q(label) == F.lit(minority), F.lit(whole) + extra.cast("int")).otherwise(F.lit(1))
    return df.where(q(label).isNotNull()).withColumn(out, copies).where(q(out) > 0)


def oversample(df: DataFrame, label: str, key: str, ratio: float = 1.0, seed: int = 0) -> DataFrame:
    """Replicate rows of the smaller class as ``count_copies`` says; ``copy`` numbers the copies of a row from 1.

    The copies are generated in place with ``explode(sequence)``, so no row moves across
    the cluster.
    """
    counted = count_copies(df, label, key, ratio, seed, "__copies")
    return counted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).drop("__copies")
