"""Profiling: class balance, null rates, distinct counts, value frequencies, previews.

Each report is one aggregate over the table (map-side partial aggregation, one small
final result) that returns a long table instead of a dict or a plot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import columns_by_role, is_missing, numeric_columns, pct, q
from riskframe.functions.frames import union_all


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """``(label, n, share)``: rows per non-null class and their share of labelled rows."""
    counts = df.where(q(label).isNotNull()).groupBy(q(label).alias(label)).agg(F.count("*").alias("n"))
    # The aggregate has one row per class, so a global window over it is tiny.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(label, "n", (F.col("n") / total).alias("share"))


def null_profile(df: DataFrame, cols=None, only_missing: bool = False) -> DataFrame:
    """``(column_name, rows, nulls, null_pct)`` for every listed column (all by default),
    or with ``only_missing`` for those that have nulls.

    NaN counts as null; an empty string does not. ``null_pct`` is unrounded and NULL
    on an empty table.
    """
    cols = list(cols) if cols is not None else df.columns
    aggs = [F.count("*").alias("__rows")] + [
        F.count_if(is_missing(df, c)).alias(f"__n{i}") for i, c in enumerate(cols)]
    row = df.agg(*aggs)
    parts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls"))
                      for i, c in enumerate(cols)])
    out = (row.select(F.col("__rows").alias("rows"), F.inline(parts))
           .select("column_name", "rows", "nulls", pct(F.col("nulls"), F.col("rows")).alias("null_pct")))
    return out.where("nulls > 0") if only_missing else out


def null_gap_by_class(df: DataFrame, label: str, cols=None, classes=(0, 1), digits: int = 5,
                      exclude=()) -> DataFrame:
    """Per column, the null percentage within each class and their absolute difference.

    Columns default to the integer and floating ones, less the label and ``exclude``.
    Percentages are rounded half away from zero to ``digits`` places and are NULL for an
    empty class; ``gap`` compares the rounded values. One global aggregate computes all
    of them, however many columns and classes.
    """
    if cols is None:
        cols = numeric_columns(df, exclude=(label, *exclude))
    cols = list(cols)
    aggs = []
    for k in classes:
        in_class = q(label) == F.lit(k)
        aggs.append(F.count_if(in_class).alias(f"__rows_{k}"))
        for i, c in enumerate(cols):
            aggs.append(F.count_if(in_class & is_missing(df, c)).alias(f"__n{i}_{k}"))
    row = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        fields = [F.lit(c).alias("column_name")]
        for k in classes:
            fields.append(F.round(pct(F.col(f"__n{i}_{k}"), F.col(f"__rows_{k}")), digits)
                          .alias(f"null_pct_{k}"))
        structs.append(F.struct(*fields))
    out = row.select(F.inline(F.array(*structs)))
    if len(classes) == 2:
        a, b = classes
        out = out.withColumn("gap", F.abs(F.col(f"null_pct_{a}") - F.col(f"null_pct_{b}")))
    return out


def distinct_counts(df: DataFrame, cols) -> DataFrame:
    """``(column_name, n_distinct)``: exact distinct non-null values per column.

    Spark plans all the distinct counts of one aggregate together through ``Expand``.
    """
    cols = list(cols)
    row = df.agg(*[F.count_distinct(q(c)).alias(f"__d{i}") for i, c in enumerate(cols)])
    parts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__d{i}").alias("n_distinct"))
                      for i, c in enumerate(cols)])
    return row.select(F.inline(parts))


def drop_low_cardinality(df: DataFrame, cols, min_unique: int = 2) -> tuple[DataFrame, DataFrame]:
    """Keep the listed columns with at least ``min_unique`` distinct non-null values.

    Returns ``(report, kept)``: ``(column_name, n_distinct, kept)`` and ``df`` without
    the columns that fall short.
    """
    report = distinct_counts(df, cols).withColumn("kept", F.col("n_distinct") >= min_unique)
    low = [r["column_name"] for r in report.where(~F.col("kept")).collect()]
    return report, df.drop(*low)


def _long_text(df: DataFrame, cols, keep=()) -> DataFrame:
    """``(keep..., column_name, value)`` with values as plain text, nulls included."""
    wide = df.select(*[q(k) for k in keep], *[q(c).cast("string").alias(c) for c in cols])
    return wide.unpivot(list(keep), list(cols), "column_name", "value")


def value_counts(df: DataFrame, label: str | None, cols=None) -> DataFrame:
    """``(label, column_name, value, n)``: frequency of each non-null value per class.

    Columns default to the string and integer ones. Integers are written as decimal
    text; strings compare by exact bytes. Rows with a null label are not counted.
    """
    keep = [label] if label else []
    if cols is None:
        cols = columns_by_role(df, ("text", "integral"), exclude=keep)
    src = df.where(q(label).isNotNull()) if label else df
    return (_long_text(src, cols, keep).where(F.col("value").isNotNull())
            .groupBy(*keep, "column_name", "value").agg(F.count("*").alias("n")))


def most_frequent(df: DataFrame, cols, by=(), count_nulls: bool = True) -> DataFrame:
    """``(by..., column_name, value, n)``: the most frequent value of each column.

    With ``count_nulls`` a missing value competes like any other. Ties go to the
    smallest value (numerically for integer columns, by bytes for strings) and null
    loses ties. The count-and-pick plan is two aggregates with partial aggregation,
    so no group of distinct values is ever held by one task.
    """
    by = list(by)
    results = []
    integral = set(columns_by_role(df.select(*[q(c) for c in cols]), "integral"))
    for kind, group in (("int", [c for c in cols if c in integral]),
                        ("str", [c for c in cols if c not in integral])):
        if not group:
            continue
        cast = "bigint" if kind == "int" else "string"
        wide = df.select(*[q(b) for b in by], *[q(c).cast(cast).alias(c) for c in group])
        long = wide.unpivot(by, group, "column_name", "value")
        if not count_nulls:
            long = long.where(F.col("value").isNotNull())
        counts = long.groupBy(*by, "column_name", "value").agg(F.count("*").alias("n"))
        best = (counts.groupBy(*by, "column_name")
                .agg(F.min(F.struct((-F.col("n")).alias("neg_n"),
                                    F.col("value").isNull().alias("is_null"),
                                    F.col("value").alias("value"))).alias("best")))
        results.append(best.select(*by, "column_name", F.col("best.value").cast("string").alias("value"),
                                   (-F.col("best.neg_n")).alias("n")))
    return union_all(results)


def preview(df: DataFrame, n: int = 5, order_by=None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a top-k, planned as TakeOrderedAndProject)."""
    if order_by is None:
        return df.limit(n)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*[q(c).asc() for c in order]).limit(n)
