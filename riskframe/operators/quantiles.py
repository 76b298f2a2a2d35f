"""Exact and approximate quantiles of many columns, optionally per group.

Spark's exact ``percentile`` keeps every distinct value of a group in one task's
memory, which does not survive a class holding billions of rows. ``exact_quantiles``
instead narrows down each wanted rank with equal-width bucket counts: every pass is
one distributed aggregate with map-side combining, and the driver only ever sees
``buckets`` counts per open search window. A window with few values left is resolved
by fetching its distinct values with their counts. Each pass shrinks a window by
about the bucket count, so a few passes reach any rank of a 10^12-row column.

Interpolation is linear at position ``(n - 1) * p`` of the sorted non-null values, as
in pandas, numpy and Spark's ``percentile``. NaN counts as missing.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.columns import present_double, q


def long_values(df: DataFrame, cols, by=()) -> DataFrame:
    """``(by..., column_name, v)`` with one row per present value, as doubles."""
    by = list(by)
    wide = df.select(*[q(b) for b in by], *[present_double(df, c).alias(c) for c in cols])
    return (wide.unpivot(by or [], list(cols), "column_name", "v")
            .where(F.col("v").isNotNull()))


def _group_schema(df: DataFrame, by) -> list[T.StructField]:
    return [T.StructField(b, df.schema[b].dataType, True) for b in by]


def exact_quantiles(df: DataFrame, cols, probs, by=(), buckets: int = 1024,
                    direct_limit: int = 1024) -> DataFrame:
    """Exact linearly interpolated quantiles.

    Returns ``(by..., column_name, n, p, value)``: one row per group and column with at
    least one present value, and per probability.
    """
    by = list(by)
    cols = list(cols)
    spark = df.sparkSession
    long = long_values(df, cols, by)
    keys = by + ["column_name"]
    finite = F.when(F.abs("v") < float("inf"), F.col("v"))
    stats = long.groupBy(*keys).agg(F.count("*").alias("n"), F.min(finite).alias("lo"), F.max(finite).alias("hi"),
                                    F.count_if(F.col("v") == float("-inf")).alias("lowest"),
                                    F.count_if(F.col("v") == float("inf")).alias("highest")).collect()

    # A search window: (group key, lo, hi, values below lo, values inside) -> ranks it must resolve.
    found: dict[tuple, float] = {}
    windows: dict[tuple, set] = defaultdict(set)
    group_n: dict[tuple, int] = {}
    for row in stats:
        gkey = tuple(row[k] for k in keys)
        n = int(row["n"])
        group_n[gkey] = n
        for p in probs:
            pos = (n - 1) * p
            for rank in {math.floor(pos), min(math.floor(pos) + 1, n - 1)}:
                if rank < row["lowest"]:
                    found[(gkey, rank)] = float("-inf")
                elif rank >= n - row["highest"]:
                    found[(gkey, rank)] = float("inf")
                elif row["lo"] == row["hi"]:
                    found[(gkey, rank)] = float(row["lo"])
                else:
                    inside = n - row["lowest"] - row["highest"]
                    windows[(gkey, float(row["lo"]), float(row["hi"]), row["lowest"], inside)].add(rank)

    while windows:
        items = list(windows.items())
        wrows = []
        for wid, ((gkey, lo, hi, _below, count), _ranks) in enumerate(items):
            wrows.append((*gkey, wid, lo, hi, count <= direct_limit))
        wschema = T.StructType(_group_schema(df, by) + [
            T.StructField("column_name", T.StringType(), False),
            T.StructField("wid", T.IntegerType(), False),
            T.StructField("wlo", T.DoubleType(), False),
            T.StructField("whi", T.DoubleType(), False),
            T.StructField("direct", T.BooleanType(), False),
        ])
        # The window table holds one row per open search window: bounded by groups x ranks.
        wdf = spark.createDataFrame(wrows, wschema)
        join_cond = [long[k].eqNullSafe(wdf[k]) for k in keys]
        joined = long.join(F.broadcast(wdf), join_cond).where(F.col("v").between(F.col("wlo"), F.col("whi")))
        half_span = F.col("whi") / 2 - F.col("wlo") / 2
        bucket = F.least(F.floor((F.col("v") / 2 - F.col("wlo") / 2) / half_span * buckets),
                         F.lit(buckets - 1)).cast("double")
        cell = F.when(F.col("direct"), F.col("v")).otherwise(bucket)
        cells = (joined.groupBy("wid", cell.alias("cell"))
                 .agg(F.count("*").alias("cnt"), F.min("v").alias("cmin"), F.max("v").alias("cmax"))
                 .collect())
        by_window: dict[int, list] = defaultdict(list)
        for c in cells:
            by_window[c["wid"]].append((c["cell"], int(c["cnt"]), c["cmin"], c["cmax"]))

        windows = defaultdict(set)
        for wid, ((gkey, lo, hi, below, count), ranks) in enumerate(items):
            ordered = sorted(by_window[wid])
            for rank in ranks:
                seen = below
                for _cell, cnt, cmin, cmax in ordered:
                    if rank < seen + cnt:
                        if cmin == cmax:
                            found[(gkey, rank)] = float(cmin)
                        elif (cmin, cmax, cnt) == (lo, hi, count):
                            raise ArithmeticError(f"no progress between {lo} and {hi}")
                        else:
                            windows[(gkey, float(cmin), float(cmax), seen, cnt)].add(rank)
                        break
                    seen += cnt

    out = []
    for gkey, n in group_n.items():
        for p in probs:
            pos = (n - 1) * p
            lo_rank = math.floor(pos)
            hi_rank = min(lo_rank + 1, n - 1)
            v_lo, v_hi = found[(gkey, lo_rank)], found[(gkey, hi_rank)]
            frac = pos - lo_rank
            value = v_lo + (v_hi - v_lo) * frac if frac and v_lo != v_hi else v_lo
            out.append((*gkey, n, float(p), value))
    schema = T.StructType(_group_schema(df, by) + [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("n", T.LongType(), False),
        T.StructField("p", T.DoubleType(), False),
        T.StructField("value", T.DoubleType(), True),
    ])
    return spark.createDataFrame(out, schema)


def approx_quantiles(df: DataFrame, cols, probs, by=(), accuracy: int = 10000) -> DataFrame:
    """Quantiles from Spark's mergeable sketch: rank error at most ``n / accuracy``.

    One pass with partial aggregation; memory per group is bounded by ``accuracy``.
    Returns the same shape as ``exact_quantiles``.
    """
    by = list(by)
    long = long_values(df, cols, by)
    keys = by + ["column_name"]
    probs = [float(p) for p in probs]
    agg = long.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.percentile_approx("v", F.array(*[F.lit(p) for p in probs]), accuracy).alias("qs"))
    return (agg.select(*keys, "n", F.posexplode("qs").alias("i", "value"))
            .withColumn("p", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1))
            .select(*keys, "n", "p", "value"))


def quantile_table(df: DataFrame, cols, probs, by=(), method: str = "exact") -> dict[tuple, dict]:
    """Collect quantiles into ``{(group..., column): {"n": n, p: value}}``.

    The result has one entry per group and column, so it is small whatever the data size.
    """
    fn = exact_quantiles if method == "exact" else approx_quantiles
    table: dict[tuple, dict] = defaultdict(dict)
    keys = list(by) + ["column_name"]
    for row in fn(df, cols, probs, by).collect():
        key = tuple(row[k] for k in keys)
        table[key]["n"] = int(row["n"])
        table[key][round(float(row["p"]), 10)] = row["value"]
    return table
