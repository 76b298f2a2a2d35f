"""Distribution comparisons between classes: histograms, kernel densities, value counts.

These replace the per-class plots of an exploratory notebook with tables computed on
all rows. The per-(class, column) parameters (range, bin count, bandwidth) are a few
numbers per group and are computed first; counting and smoothing then run as
distributed aggregates joined to those small tables.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.columns import q
from riskframe.operators.profile import value_counts
from riskframe.operators.quantiles import long_values, quantile_table

MAX_BINS = 1000
GRID_POINTS = 200


def auto_bins(n: int, lo: float, hi: float, q1: float, q3: float, max_bins: int = MAX_BINS) -> int:
    """The smaller of the Sturges and Freedman-Diaconis bin widths, as a bin count."""
    span = hi - lo
    if span == 0:
        return 1
    sturges = span / (math.log2(n) + 1)
    iqr = q3 - q1
    width = sturges if iqr == 0 else min(sturges, 2 * iqr / n ** (1 / 3))
    return int(min(max(math.ceil(span / width), 1), max_bins))


def histogram(df: DataFrame, label: str | None, cols, bins: int | str = "auto",
              max_bins: int = MAX_BINS) -> DataFrame:
    """``(label, column_name, bin, lo, hi, n)`` with equal-width bins, empty ones included.

    Each class and column has its own range. Bin ``b`` covers
    ``[min + (b-1)R/bins, min + bR/bins)``; the last bin also holds the maximum.
    """
    spark = df.sparkSession
    by = [label] if label else []
    src = df.where(q(label).isNotNull()) if label else df
    table = quantile_table(src, cols, [0.0, 0.25, 0.75, 1.0], by=by)
    rows = []
    for key, vals in table.items():
        n, lo, hi = vals["n"], vals[0.0], vals[1.0]
        count = auto_bins(n, lo, hi, vals[0.25], vals[0.75], max_bins) if bins == "auto" else int(bins)
        if hi == lo:
            count = 1
        rows.append((*key, lo, hi, count))
    key_fields = ([T.StructField(label, df.schema[label].dataType)] if label else []) + [
        T.StructField("column_name", T.StringType())]
    params = spark.createDataFrame(rows, T.StructType(key_fields + [
        T.StructField("vmin", T.DoubleType()), T.StructField("vmax", T.DoubleType()),
        T.StructField("bins", T.IntegerType())]))
    keys = by + ["column_name"]
    span = F.col("vmax") - F.col("vmin")
    # The parameter table has one row per class and column: safe to broadcast.
    values = long_values(src, cols, by).join(F.broadcast(params), keys)
    # A first guess from the scaled value, then one step either way so that a value on
    # an edge goes where the edges min + b * R / bins put it.
    guess = F.least(F.greatest(F.floor((F.col("v") - F.col("vmin")) * F.col("bins") / span) + 1, F.lit(1)),
                    F.col("bins"))
    def lo_of(b):
        return F.col("vmin") + (b - 1) * span / F.col("bins")

    fixed = (F.when((guess < F.col("bins")) & (F.col("v") >= lo_of(guess + 1)), guess + 1)
             .when((guess > 1) & (F.col("v") < lo_of(guess)), guess - 1).otherwise(guess))
    bin_no = F.when(span == 0, F.lit(1)).otherwise(fixed).cast("int")
    counts = values.groupBy(*keys, bin_no.alias("bin")).agg(F.count("*").alias("n"))
    grid = params.select(*keys, "vmin", "vmax", "bins", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    return (grid.join(counts, keys + ["bin"], "left")
            .select(*keys, "bin", (F.col("vmin") + (F.col("bin") - 1) * span / F.col("bins")).alias("lo"),
                    (F.col("vmin") + F.col("bin") * span / F.col("bins")).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def density(df: DataFrame, label: str | None, cols, points: int = GRID_POINTS) -> DataFrame:
    """``(label, column_name, point, x, density)``: Gaussian kernel density on a grid.

    Bandwidth is Scott's rule ``h = s * n^(-1/5)`` with the sample standard deviation;
    the grid runs from the minimum to the maximum in ``points`` steps. Groups with fewer
    than two values or no spread give no rows. Every task adds up its values' kernels on
    the grid, so only ``points`` sums per group and task are shuffled.
    """
    by = [label] if label else []
    src = df.where(q(label).isNotNull()) if label else df
    keys = by + ["column_name"]
    long = long_values(src, cols, by)
    params = (long.groupBy(*keys).agg(F.count("*").alias("n"), F.stddev_samp("v").alias("s"),
                                      F.min("v").alias("vmin"), F.max("v").alias("vmax"))
              .where((F.col("n") >= 2) & (F.col("s") > 0))
              .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    # One row per class and column.
    groups = [(*row, i) for i, row in enumerate(params.collect())]
    params = df.sparkSession.createDataFrame(groups, T.StructType([*params.schema.fields, T.StructField("group", T.IntegerType())]))
    shapes = [(g[-4], g[-3], g[-2]) for g in groups]  # vmin, vmax, h

    def kernel_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            group, value = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            for g in np.unique(group):
                low, high, h = shapes[g]
                v, times = np.unique(value[group == g], return_counts=True)
                x = low + np.arange(points) * (high - low) / (points - 1)
                sums[g] = sums.get(g, 0.0) + np.exp(-(((x[:, None] - v) / h) ** 2) / 2) @ times
        for g, found in sums.items():
            yield pa.RecordBatch.from_pydict({"group": pa.array([g] * points, pa.int32()), "point": pa.array(range(points), pa.int32()), "k": found})

    values = long.join(F.broadcast(params.select(*keys, "group")), keys).select("group", "v")
    sums = values.mapInArrow(kernel_sums, "group int, point int, k double").groupBy("group", "point").agg(F.sum("k").alias("k"))
    return sums.join(F.broadcast(params), "group").select(
        *keys, "point", (F.col("vmin") + F.col("point") * (F.col("vmax") - F.col("vmin")) / F.lit(points - 1)).alias("x"),
        (F.col("k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"))


def profile_distributions(df: DataFrame, label: str, float_cols, count_cols, sample: DataFrame | None = None
                          ) -> DataFrame:
    """``(label, column_name, kind, bucket, n)``: histograms of floats (kind ``bin``) and
    value counts of strings and integers (kind ``value``) in one long table.

    Pass a sampled frame as ``sample`` to profile a sample instead of all rows.
    """
    src = sample if sample is not None else df
    bins = histogram(src, label, float_cols).select(
        label, "column_name", F.lit("bin").alias("kind"), F.col("bin").cast("string").alias("bucket"), "n")
    values = value_counts(src, label, count_cols).select(
        label, "column_name", F.lit("value").alias("kind"), F.col("value").alias("bucket"), "n")
    return bins.unionByName(values)
