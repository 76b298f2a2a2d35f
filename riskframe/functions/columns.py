"""Column expressions shared by the operators.

Everything here builds a JVM-side ``Column``; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType, T.DecimalType)
TEXT_TYPES = (T.StringType, T.BooleanType)


def role_of(dtype: T.DataType) -> str | None:
    """``integral``, ``fractional``, ``text`` or None (temporal and nested columns)."""
    if isinstance(dtype, INTEGRAL_TYPES):
        return "integral"
    if isinstance(dtype, FRACTIONAL_TYPES):
        return "fractional"
    if isinstance(dtype, TEXT_TYPES):
        return "text"
    return None


def columns_by_role(df: DataFrame, roles, exclude=()) -> list[str]:
    """Names of the columns whose role is in ``roles``, in schema order, less ``exclude``."""
    if isinstance(roles, str):
        roles = (roles,)
    skip = {c.lower() for c in exclude}
    return [f.name for f in df.schema.fields
            if role_of(f.dataType) in roles and f.name.lower() not in skip]


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return columns_by_role(df, ("integral", "fractional"), exclude)


def q(name: str) -> Column:
    """A column by name, safe for names with dots or spaces."""
    return F.col(f"`{name}`")


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for a floating column: both count as a missing value."""
    dtype = df.schema[name].dataType
    c = q(name)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL."""
    dtype = df.schema[name].dataType
    c = q(name)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(c), c)
    return c


def present_double(df: DataFrame, name: str) -> Column:
    return present(df, name).cast("double")


def uniform(seed, key: Column | str) -> Column:
    """A repeatable draw in [0, 1) from ``seed`` and a key.

    It depends on nothing but the two values, so reruns and any partitioning agree:
    the first 8 hex digits of ``md5("<seed>:<key>")`` divided by 2^32.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole``, NULL when ``whole`` is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def money_sum(c: Column | str) -> Column:
    """An exact, order-independent sum of amounts: decimals with 10 places, then double.

    A double sum depends on the order rows are added, so an incremental merge would not
    reproduce a one-shot one; decimal addition does.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast("decimal(38,10)")).cast("double")
