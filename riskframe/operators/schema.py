"""Types for all-text tables: inference from the values, casting, and role projections.

Inference is one aggregate with three counts per column (present values, integer-like
values, decimal-like values), so it examines every value at the cost of one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.columns import columns_by_role, q

# Surrounding white space, including Unicode separators such as no-break space.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same, or the way Spark writes a double that is no number or infinite.
DOUBLE_PATTERN = DECIMAL_PATTERN + r"|^(NaN|[+-]?Infinity)$"


def strip(c: Column) -> Column:
    """The value without surrounding white space (tabs and Unicode spaces too)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def column_types(df: DataFrame, cols=None, decimal: str = DECIMAL_PATTERN) -> DataFrame:
    """``(column_name, inferred_type, rows, nulls)`` in one pass over all values of string columns.

    Surrounding white space is ignored and an empty value is text. ``bigint`` if every
    present value is an optional sign and digits within 64 bits, else ``double`` if
    every present value matches ``decimal`` (sign, fraction, exponent allowed), else
    ``string``. A column without values is ``string``; a column that already has a
    non-string type keeps it.
    """
    cols = list(cols) if cols is not None else df.columns
    aggs = [F.count("*").alias("rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(q(c)).alias(f"__n{i}"))
        if isinstance(df.schema[c].dataType, T.StringType):
            v = strip(q(c))
            aggs += [F.count_if(v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()).alias(f"__i{i}"),
                     F.count_if(v.rlike(decimal)).alias(f"__d{i}")]
    row = df.agg(*aggs).first().asDict()
    found = []
    for i, c in enumerate(cols):
        n = row[f"__n{i}"]
        if f"__i{i}" not in row:
            kind = df.schema[c].dataType.simpleString()
        else:
            kind = "string" if n == 0 else "bigint" if row[f"__i{i}"] == n else "double" if row[f"__d{i}"] == n else "string"
        found.append((c, kind, row["rows"], row["rows"] - n))
    return df.sparkSession.createDataFrame(found, "column_name string, inferred_type string, rows bigint, nulls bigint")


def infer_types(df: DataFrame, cols=None, decimal: str = DECIMAL_PATTERN) -> DataFrame:
    """``(column_name, inferred_type)``, as ``column_types`` finds them."""
    return column_types(df, cols, decimal).select("column_name", "inferred_type")


def infer_types_first_value(df: DataFrame, order_by: str, cols=None) -> DataFrame:
    """``(column_name, inferred_type)`` from each column's first non-null value by ``order_by``.

    ``float`` if the value contains a full stop, else ``int`` if it is non-empty and all
    digits 0-9, else ``string``; a column without values is ``string``. This is the
    quick guess of looking at one value per column; prefer ``infer_types``.
    """
    cols = list(cols) if cols is not None else df.columns
    aggs = [F.min(F.when(q(c).isNotNull(), F.struct(q(order_by).alias("o"), q(c).cast("string").alias("v"))))
            .alias(f"__f{i}") for i, c in enumerate(cols)]
    row = df.agg(*aggs)
    parts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__f{i}.v").alias("v"))
                      for i, c in enumerate(cols)])
    v = F.col("v")
    guess = (F.when(v.isNull(), F.lit("string")).when(v.contains("."), F.lit("float"))
             .when(v.rlike("^[0-9]+$"), F.lit("int")).otherwise(F.lit("string")))
    return row.select(F.inline(parts)).select("column_name", guess.alias("inferred_type"))


def cast_types(df: DataFrame, types: DataFrame | dict | None = None) -> DataFrame:
    """Cast every column to its inferred type in one ``select``, keeping names and order.

    A value that does not fit becomes NULL (``try_cast``) instead of failing the job.
    """
    if types is None:
        types = infer_types(df)
    if isinstance(types, DataFrame):
        types = {r["column_name"]: r["inferred_type"] for r in types.collect()}
    out = []
    for c in df.columns:
        target = types.get(c)
        if target is None or target == df.schema[c].dataType.simpleString():
            out.append(q(c))
        elif isinstance(df.schema[c].dataType, T.StringType):
            out.append(strip(q(c)).try_cast(target).alias(c) if target != "string" else q(c))
        else:
            out.append(q(c).try_cast(target).alias(c))
    return df.select(*out)


def select_by_role(df: DataFrame, roles, exclude=(), keep=()) -> DataFrame:
    """Project the ``keep`` columns and the columns of the given roles, less ``exclude``."""
    cols = columns_by_role(df, roles, exclude=(*exclude, *keep))
    return df.select(*[q(c) for c in keep], *[q(c) for c in cols])
