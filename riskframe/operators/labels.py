"""Carrying the label onto history tables, and splitting by class.

The label side is always reduced to ``(key, label)`` before the join, so the wide
table is never shuffled twice. Keys that own a large share of the history (one very
active client) are salted over several tasks. Neither side is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import q
from riskframe.operators.joins import salted_join


def attach_label(df: DataFrame, labels: DataFrame, on: str = "app_id", label: str = "target",
                 via: DataFrame | None = None, via_key: str | None = None, unmatched: str = "drop",
                 hot: list | None = None) -> DataFrame:
    """Add ``label`` to every row of ``df`` whose key has a labelled row.

    ``via`` is a bridge table for a table two hops away (for example monthly rows that
    reach the application through their credit): it must hold ``via_key`` and ``on``,
    and ``on`` is added to the output. ``unmatched`` is ``drop`` (inner join), ``keep``
    (left join, NULL label) or ``only`` (the rows without a label, as an anti join).
    Repeated input rows stay repeated. Keys holding a large share of ``df`` are spread over
    several tasks; pass them as ``hot`` if they are known (``riskframe.operators.joins``).
    """
    keys = labels.select(q(on).alias(on), q(label).alias(label)).where(F.col(on).isNotNull())
    if via is not None:
        bridge = via.select(q(via_key).alias(via_key), q(on).alias(on)).where(F.col(via_key).isNotNull())
        keys = bridge.join(keys.hint("merge"), on, "inner").select(via_key, on, label)
        join_key = via_key
    else:
        join_key = on
    how = {"drop": "inner", "keep": "left", "only": "left_anti"}[unmatched]
    return salted_join(df, keys, join_key, how, hot=hot)


def flag_matched(df: DataFrame, labels: DataFrame, on: str = "app_id", via: DataFrame | None = None,
                 via_key: str | None = None) -> DataFrame:
    """``df`` with a boolean ``__matched``: whether the row's key reaches a labelled row.

    The distinct keys are joined once, so coverage reports need a single pass.
    """
    keys = labels.select(q(on).alias(on)).where(F.col(on).isNotNull()).distinct()
    if via is not None:
        keys = (via.select(q(via_key).alias(via_key), q(on).alias(on)).join(keys.hint("merge"), on, "inner")
                .select(via_key).distinct())
        join_key = via_key
    else:
        join_key = on
    return (salted_join(df, keys.withColumn("__hit", F.lit(True)), join_key, "left")
            .withColumn("__matched", F.coalesce(F.col("__hit"), F.lit(False))).drop("__hit"))


def split_by_label(df: DataFrame, label: str, values=(0, 1)) -> tuple[DataFrame, ...]:
    """One frame per label value; a NULL label belongs to none."""
    return tuple(df.where(q(label) == F.lit(v)) for v in values)
