"""Missing values: sparse-column pruning and imputation by mean or mode.

Every imputer is split into *fit*, which returns a small statistics table with one row
per (class, column), and *apply*, which fills a frame from it. Statistics never grow
with the data, so they are collected and applied as literals in one ``select``; the
data itself never leaves the executors. With ``label=None`` the statistics ignore the
label, which is the leak-free form for modelling (fit on training rows only).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.columns import columns_by_role, numeric_columns, present, q
from riskframe.functions.frames import union_all
from riskframe.operators.profile import null_gap_by_class

_ALL = "__all__"


def drop_sparse_columns(df: DataFrame, label: str, cols=None, threshold: float = 50.0,
                        classes=(0, 1), exclude=()) -> DataFrame:
    """``(column_name, null_pct_0, null_pct_1, dropped)`` for each numeric column.

    A column is dropped when its rounded null percentage in either class is strictly
    above ``threshold`` (in percent). The label and ``exclude`` are never candidates.
    """
    gaps = null_gap_by_class(df, label, cols, classes=classes, exclude=exclude)
    a, b = (f"null_pct_{k}" for k in classes)
    worst = F.greatest(F.col(a), F.col(b))
    return gaps.select("column_name", a, b, F.coalesce(worst > F.lit(threshold), F.lit(False)).alias("dropped"))


def dropped_columns(decisions: DataFrame) -> list[str]:
    """The names marked ``dropped`` (one row per column, so collecting is cheap)."""
    return [r["column_name"] for r in decisions.where("dropped").select("column_name").collect()]


def fit_means(df: DataFrame, label: str | None, cols) -> DataFrame:
    """``(label, column_name, fill_number)``: mean of present (non-null, non-NaN) values."""
    keys = [q(label).alias(label)] if label else [F.lit(_ALL).alias("__group")]
    src = df.where(q(label).isNotNull()) if label else df
    if not cols:
        return src.select(*keys, F.lit("").alias("column_name"), F.lit(0.0).alias("fill_number")).limit(0)
    agg = src.groupBy(*keys).agg(*[F.avg(present(df, c)).alias(c) for c in cols])
    key = label or "__group"
    return agg.unpivot([key], list(cols), "column_name", "fill_number")


def fit_modes(df: DataFrame, label: str | None, cols) -> DataFrame:
    """``(label, column_name, fill_number, fill_text)``: most frequent present value.

    Integer columns fill ``fill_number`` and string columns ``fill_text``. Ties go to
    the smallest value. Values are counted with a distributed ``groupBy`` and the
    winner picked by a second, partial-aggregating ``min``, so a column with many
    distinct values is never gathered into one task.
    """
    cols = list(cols)
    key = label or "__group"
    src = df.where(q(label).isNotNull()) if label else df.withColumn("__group", F.lit(_ALL))
    integral = set(columns_by_role(df.select(*[q(c) for c in cols]), "integral"))
    parts = []
    for kind, group in (("int", [c for c in cols if c in integral]),
                        ("str", [c for c in cols if c not in integral])):
        if not group:
            continue
        cast = "bigint" if kind == "int" else "string"
        wide = src.select(q(key).alias(key), *[q(c).cast(cast).alias(c) for c in group])
        long = wide.unpivot([key], group, "column_name", "value")
        counts = long.groupBy(key, "column_name", "value").agg(F.count("*").alias("n"))
        # NULL is kept as a candidate that loses to any present value, so a column with
        # no value in a class still gets its (NULL) row.
        best = counts.groupBy(key, "column_name").agg(
            F.min(F.struct(F.col("value").isNull().alias("is_null"), (-F.col("n")).alias("neg_n"),
                           F.col("value").alias("value"))).alias("best"))
        if kind == "int":
            parts.append(best.select(key, "column_name", F.col("best.value").cast("double").alias("fill_number"),
                                     F.lit(None).cast("string").alias("fill_text")))
        else:
            parts.append(best.select(key, "column_name", F.lit(None).cast("double").alias("fill_number"),
                                     F.col("best.value").alias("fill_text")))
    return union_all(parts)


def _stats_lookup(stats: DataFrame, label: str | None) -> dict[str, dict]:
    """``{column: {class: value}}`` from a fitted statistics table (classes x columns rows)."""
    key = label or "__group"
    lookup: dict[str, dict] = {}
    has_text = "fill_text" in stats.columns
    for r in stats.collect():
        value = r["fill_text"] if has_text and r["fill_text"] is not None else r["fill_number"]
        lookup.setdefault(r["column_name"], {})[r[key]] = value
    return lookup


def _fill_expr(df: DataFrame, col: str, label: str | None, per_class: dict) -> Column:
    dtype = df.schema[col].dataType
    fill: Column | None = None
    if label is None:
        value = per_class.get(_ALL)
        fill = F.lit(value) if value is not None else None
    else:
        for k, value in per_class.items():
            if value is None:
                continue
            fill = (F.when(q(label) == F.lit(k), F.lit(value)) if fill is None
                    else fill.when(q(label) == F.lit(k), F.lit(value)))
    current = present(df, col)
    if fill is None:
        return current.cast(dtype).alias(col)
    return F.coalesce(current, fill.cast(dtype)).alias(col)


def apply_fills(df: DataFrame, stats: DataFrame, label: str | None) -> DataFrame:
    """Replace missing values (NULL, and NaN in floats) from fitted statistics.

    Present values and the row count are unchanged; a column whose class has no value
    stays NULL there. Column order is kept.
    """
    lookup = _stats_lookup(stats, label)
    return df.select(*[_fill_expr(df, c, label, lookup[c]) if c in lookup else q(c) for c in df.columns])


def impute_mean(df: DataFrame, label: str | None, cols=None) -> DataFrame:
    cols = list(cols) if cols is not None else columns_by_role(df, "fractional", exclude=[label] if label else [])
    return apply_fills(df, fit_means(df, label, cols), label)


def impute_mode(df: DataFrame, label: str | None, cols=None) -> DataFrame:
    cols = list(cols) if cols is not None else columns_by_role(df, ("integral", "text"), exclude=[label] if label else [])
    return apply_fills(df, fit_modes(df, label, cols), label)


def clean_nulls(df: DataFrame, label: str, threshold: float = 50.0, drop: bool = True,
                fill_numeric: bool = True, fill_categorical: bool = True, exclude=(),
                numeric_cols=None, text_cols=None) -> tuple[DataFrame, DataFrame]:
    """The null treatment per class: drop sparse numeric columns, then fill floats with
    the class mean and integers and strings with the class mode.

    Returns ``(report, cleaned)``. The report has one row per (column, class) with
    ``action`` (drop, mean or mode), ``fill_number`` and ``fill_text``.
    """
    if numeric_cols is None:
        numeric_cols = numeric_columns(df, exclude=(label, *exclude))
    if text_cols is None:
        text_cols = columns_by_role(df, "text", exclude=(label, *exclude))
    numeric_cols, text_cols = list(numeric_cols), list(text_cols)
    decisions = drop_sparse_columns(df, label, numeric_cols, threshold)
    dropped = set(dropped_columns(decisions)) if drop else set()
    fractional = set(columns_by_role(df.select(*[q(c) for c in numeric_cols]), "fractional"))
    mean_cols = [c for c in numeric_cols if c in fractional]
    mode_cols = [c for c in numeric_cols if c not in fractional] + text_cols

    means = fit_means(df, label, mean_cols).withColumn("fill_text", F.lit(None).cast("string"))
    modes = fit_modes(df, label, mode_cols) if mode_cols else means.limit(0)
    stats = means.unionByName(modes)
    action = (F.when(F.col("column_name").isin(*dropped) if dropped else F.lit(False), F.lit("drop"))
              .when(F.col("column_name").isin(*mean_cols) if mean_cols else F.lit(False), F.lit("mean"))
              .otherwise(F.lit("mode")))
    # The action is computed once and then referenced, so the projection over the
    # unpivot holds no repeated CASE expression.
    labelled = stats.select("column_name", F.col(label).cast("int").alias(label), action.alias("action"),
                            "fill_number", "fill_text")
    dropping = F.col("action") == "drop"
    report = labelled.select("column_name", label, "action",
                             F.when(~dropping, F.col("fill_number")).alias("fill_number"),
                             F.when(~dropping, F.col("fill_text")).alias("fill_text"))

    fill_cols = set()
    if fill_numeric:
        fill_cols |= set(mean_cols)
    if fill_categorical:
        fill_cols |= set(mode_cols)
    fill_cols -= dropped
    kept = [c for c in df.columns if c not in dropped]
    usable = stats.where(F.col("column_name").isin(*fill_cols)) if fill_cols else stats.limit(0)
    cleaned = apply_fills(df.select(*[q(c) for c in kept]), usable, label)
    return report, cleaned
