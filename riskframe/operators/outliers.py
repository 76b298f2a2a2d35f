"""Outliers: interquartile-range fences, filters and box-plot numbers.

Fences are tiny (one pair per class and column), so they are collected and applied as
literals; the filter itself stays a pushed-down ``between`` on the executors.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.columns import present_double, q
from riskframe.functions.frames import union_all
from riskframe.operators.quantiles import quantile_table


def _per_class(label: str | None, values: dict, default=None) -> Column | None:
    """``CASE label WHEN k THEN v ... END`` from ``{k: v}``, or the single value."""
    if label is None:
        v = values.get(None, default)
        return None if v is None else F.lit(v)
    expr = None
    for k, v in values.items():
        if v is None:
            continue
        expr = F.when(q(label) == F.lit(k), F.lit(v)) if expr is None else expr.when(q(label) == F.lit(k), F.lit(v))
    return expr


def fences(df: DataFrame, cols, label: str | None = None, k: float = 1.5, method: str = "exact") -> DataFrame:
    """``(label, column_name, n, q1, q3, lower_fence, upper_fence)`` per class and column.

    ``method="approx"`` uses Spark's quantile sketch (rank error at most 1e-4 n) for
    tables too large for exact quartiles.
    """
    by = [label] if label else []
    src = df.where(q(label).isNotNull()) if label else df
    table = quantile_table(src, cols, [0.25, 0.75], by=by, method=method)
    rows = []
    for key, vals in table.items():
        q1, q3 = vals[0.25], vals[0.75]
        iqr = q3 - q1
        rows.append((*key, vals["n"], q1, q3, q1 - k * iqr, q3 + k * iqr))
    fields = ([T.StructField(label, df.schema[label].dataType)] if label else []) + [
        T.StructField("column_name", T.StringType()), T.StructField("n", T.LongType()),
        T.StructField("q1", T.DoubleType()), T.StructField("q3", T.DoubleType()),
        T.StructField("lower_fence", T.DoubleType()), T.StructField("upper_fence", T.DoubleType())]
    return df.sparkSession.createDataFrame(rows, T.StructType(fields))


def _inside(df: DataFrame, col: str, label: str | None, lo: dict, hi: dict, keep_nulls: bool) -> Column:
    lo_e, hi_e = _per_class(label, lo), _per_class(label, hi)
    v = present_double(df, col)
    if lo_e is None:
        test = F.lit(False)
    else:
        test = F.coalesce(v.between(lo_e, hi_e), F.lit(False))
    return (test | v.isNull()) if keep_nulls else test


def filter_outliers(df: DataFrame, cols, label: str | None = None, k: float = 1.5,
                    sequential: bool = True, keep_nulls: bool = False, method: str = "exact",
                    ) -> tuple[DataFrame, DataFrame]:
    """Keep rows inside ``[Q1 - k IQR, Q3 + k IQR]`` (ends included) for every column.

    With ``label`` each class has its own fences. ``sequential=True`` computes each
    column's fences on the rows that survived the earlier columns, so column order
    matters; ``sequential=False`` computes all fences once on the input. A NULL (or NaN)
    removes the row unless ``keep_nulls``. Returns ``(survivors, fence report)``.
    """
    cols = list(cols)
    reports = []
    base = df.where(q(label).isNotNull()) if label else df
    # The fence search re-reads its input a few times per column: keep a narrow,
    # persisted copy of the label and the fenced columns for it, and apply the final
    # conditions to the full rows in one pass.
    keep = ([label] if label else []) + cols
    narrow = base.select(*[q(c).alias(c) for c in keep]).persist(StorageLevel.MEMORY_AND_DISK)
    current = narrow
    conditions = []
    batches = [[c] for c in cols] if sequential else [cols]
    for batch in batches:
        report = fences(current, batch, label, k, method)
        reports.append(report)
        lo: dict = {}
        hi: dict = {}
        for r in report.collect():
            cls = r[label] if label else None
            lo.setdefault(r["column_name"], {})[cls] = r["lower_fence"]
            hi.setdefault(r["column_name"], {})[cls] = r["upper_fence"]
        for c in batch:
            conditions.append((c, lo.get(c, {}), hi.get(c, {})))
        cond = F.lit(True)
        for c in batch:
            cond = cond & _inside(current, c, label, lo.get(c, {}), hi.get(c, {}), keep_nulls)
        current = current.where(cond)
    survivors = base
    for c, lo_c, hi_c in conditions:
        survivors = survivors.where(_inside(base, c, label, lo_c, hi_c, keep_nulls))
    report = union_all(reports)
    narrow.unpersist()
    return survivors, report


def box_summary(df: DataFrame, label: str | None, cols, k: float = 1.5) -> DataFrame:
    """Box-plot numbers of the unfiltered input, per class and column.

    ``(label, column_name, n, q1, median, q3, lower_fence, upper_fence, whisker_low,
    whisker_high, outliers)``. Whiskers are the extreme values inside the fences, ends
    included; ``outliers`` counts values outside them. Quartiles come from the exact
    quantile search; whiskers and outlier counts from one more grouped aggregate.
    """
    cols = list(cols)
    by = [label] if label else []
    src = df.where(q(label).isNotNull()) if label else df
    table = quantile_table(src, cols, [0.25, 0.5, 0.75], by=by)
    lo: dict = {}
    hi: dict = {}
    base = {}
    for key, vals in table.items():
        cls, col = (key[0], key[1]) if label else (None, key[0])
        iqr = vals[0.75] - vals[0.25]
        lo.setdefault(col, {})[cls] = vals[0.25] - k * iqr
        hi.setdefault(col, {})[cls] = vals[0.75] + k * iqr
        base[(cls, col)] = (vals["n"], vals[0.25], vals[0.5], vals[0.75], lo[col][cls], hi[col][cls])
    aggs = []
    for i, c in enumerate(cols):
        if c not in lo:
            continue
        v = present_double(src, c)
        inside = v.between(_per_class(label, lo[c]), _per_class(label, hi[c]))
        aggs += [F.min(F.when(inside, v)).alias(f"__wl{i}"), F.max(F.when(inside, v)).alias(f"__wh{i}"),
                 F.count_if(v.isNotNull() & ~inside).alias(f"__o{i}")]
    grouped = (src.groupBy(q(label).alias(label)) if label else src.groupBy()).agg(*aggs) if aggs else None
    rows = []
    for r in (grouped.collect() if grouped is not None else []):
        cls = r[label] if label else None
        for i, c in enumerate(cols):
            if (cls, c) not in base:
                continue
            n, q1, med, q3, lf, uf = base[(cls, c)]
            rows.append(((cls,) if label else ()) + (c, n, q1, med, q3, lf, uf,
                                                      r[f"__wl{i}"], r[f"__wh{i}"], int(r[f"__o{i}"])))
    fields = ([T.StructField(label, df.schema[label].dataType)] if label else []) + [
        T.StructField("column_name", T.StringType()), T.StructField("n", T.LongType())] + [
        T.StructField(name, T.DoubleType()) for name in
        ("q1", "median", "q3", "lower_fence", "upper_fence", "whisker_low", "whisker_high")] + [
        T.StructField("outliers", T.LongType())]
    return df.sparkSession.createDataFrame(rows, T.StructType(fields))
