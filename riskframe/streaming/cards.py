"""Streaming alerts over credit card months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources import storage
from riskframe.streaming.common import append_table, current_table, table_stream

DPD_LIMIT = 30


def _late_months(source: DataFrame, limit: int) -> DataFrame:
    return source.where((F.col("dpd") > limit) & F.col("prev_id").isNotNull()).select("prev_id", "app_id", "months_balance", "dpd")


def alert_feed(source: DataFrame, out_dir: str, limit: int = DPD_LIMIT) -> DataFrame:
    """One alert per card, appended when its first month over the limit arrives and never again."""
    return append_table(_late_months(source, limit).dropDuplicates(["prev_id"]), out_dir)


def alerts(source: DataFrame, out_dir: str, limit: int = DPD_LIMIT) -> DataFrame:
    """Per alerted card, the earliest month over the limit that has arrived, with its largest dpd and app_id.

    Unlike the feed, this follows when an earlier month arrives later.
    """
    # The earliest month leads both structs, so each maximum is taken within it.
    first = -F.col("months_balance")
    groups = _late_months(source, limit).groupBy("prev_id").agg(
        F.max(F.struct(first.alias("m"), "app_id")).alias("a"), F.max(F.struct(first.alias("m"), "dpd")).alias("d"))
    return current_table(groups, out_dir, lambda df: df.select(
        "prev_id", "a.app_id", (-F.col("d.m")).alias("months_balance"), "d.dpd"))


def stream_card_delinquency_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The alert table after all card months have arrived."""
    out = out_dir or storage.fresh_dir(spark, "card_alerts")
    source = table_stream(spark, data_dir, "card_months")
    alert_feed(source, f"{out}/feed")
    return alerts(source, f"{out}/current")


STREAM_CARD_DELINQUENCY_ALERTS_SQL = """
WITH c AS (SELECT * FROM card_months WHERE dpd > 30 AND prev_id IS NOT NULL),
m AS (SELECT prev_id, min(months_balance) AS months_balance FROM c GROUP BY prev_id)
SELECT c.prev_id, max(c.app_id) AS app_id, m.months_balance, max(c.dpd) AS dpd
FROM c JOIN m ON c.prev_id = m.prev_id AND c.months_balance = m.months_balance
GROUP BY c.prev_id, m.months_balance
"""
