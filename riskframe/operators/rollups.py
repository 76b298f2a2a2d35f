"""Roll-ups: reduce a many-rows-per-client history table to one row per application id.

All aggregates are algebraic (counts, sums, maxima, means), so Spark combines them
map-side before the shuffle and the hot client's rows never meet in one task before
they are reduced to a handful of partial rows per partition. Exact repeated rows are
removed with ``distinct`` over all columns, which hashes on every column and so also
spreads the hot client across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import money_sum


def rollup_history(parent: DataFrame, child: DataFrame, on: str, aggs: list[Column],
                   zero_fill=()) -> DataFrame:
    """Group ``child`` by ``on`` with ``aggs`` and left-join the result to ``parent``.

    Columns named in ``zero_fill`` become 0 where the parent has no child rows.
    """
    rolled = child.where(F.col(on).isNotNull()).groupBy(on).agg(*aggs)
    out = parent.join(rolled, on, "left")
    for c in zero_fill:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)))
    return out


def bureau_credits_rollup(credits: DataFrame) -> DataFrame:
    return (credits.where(F.col("app_id").isNotNull()).groupBy("app_id").agg(
        F.count("*").alias("bureau_credits"),
        F.count_if(F.col("credit_active") == "Active").alias("bureau_active"),
        F.sum("credit_debt").alias("bureau_debt_sum"),
        F.sum("credit_sum").alias("bureau_credit_sum"),
        F.max("max_overdue").alias("bureau_overdue_max"),
        F.max("days_credit").alias("bureau_last_days_credit")))


def bureau_months_rollup(months: DataFrame, credits: DataFrame) -> DataFrame:
    """Months are reduced per credit first, so only one row per credit crosses the join."""
    digit = F.when(F.col("status").rlike("^[0-5]$"), F.col("status").cast("int"))
    per_credit = (months.distinct().groupBy("bureau_id").agg(
        F.count("*").alias("m"),
        F.count_if(F.col("status").isin("1", "2", "3", "4", "5")).alias("late"),
        F.max(digit).alias("worst")))
    link = credits.select("bureau_id", "app_id").where(F.col("app_id").isNotNull() & F.col("bureau_id").isNotNull())
    return (per_credit.join(link, "bureau_id").groupBy("app_id").agg(
        F.sum("m").alias("bureau_months"), F.sum("late").alias("bureau_late_months"),
        F.max("worst").alias("bureau_worst_status")))


def prior_applications_rollup(prior: DataFrame) -> DataFrame:
    return (prior.where(F.col("app_id").isNotNull()).groupBy("app_id").agg(
        F.count("*").alias("prior_count"),
        F.count_if(F.col("contract_status") == "Approved").alias("prior_approved"),
        F.count_if(F.col("contract_status") == "Refused").alias("prior_refused"),
        F.avg("amt_credit").alias("prior_credit_mean"),
        F.max("days_decision").alias("prior_last_decision")))


def pos_cash_rollup(pos: DataFrame) -> DataFrame:
    return (pos.distinct().where(F.col("app_id").isNotNull()).groupBy("app_id").agg(
        F.count("*").alias("pos_months"),
        F.count_distinct("prev_id").alias("pos_loans"),
        F.max("dpd").alias("pos_dpd_max"),
        F.count_if(F.col("dpd") > 0).alias("pos_late_months")))


def card_rollup(cards: DataFrame) -> DataFrame:
    util = F.when(F.col("credit_limit") > 0, F.col("balance") / F.col("credit_limit"))
    return (cards.distinct().where(F.col("app_id").isNotNull()).groupBy("app_id").agg(
        F.count("*").alias("card_months"),
        F.avg("balance").alias("card_balance_mean"),
        F.max(util).alias("card_utilisation_max"),
        F.max("dpd").alias("card_dpd_max")))


def installments_rollup(inst: DataFrame) -> DataFrame:
    late = F.col("days_paid") > F.col("days_due")
    return (inst.distinct().where(F.col("app_id").isNotNull()).groupBy("app_id").agg(
        F.count("*").alias("inst_records"),
        F.count_if(late).alias("inst_late_records"),
        F.count_if(F.col("amt_paid").isNull()).alias("inst_unpaid_records"),
        F.coalesce(F.sum("amt_paid"), F.lit(0.0)).alias("inst_paid_sum"),
        F.max(F.col("days_paid") - F.col("days_due")).alias("inst_days_late_max")))


MERGED_VALUES = ("app_id", "version", "amt_due", "paid_total", "last_paid_at", "records")


def instalment_versions(records: DataFrame) -> DataFrame:
    """Per version of each instalment: largest ``app_id`` and ``amt_due``, sum of payments, latest
    payment time and number of records. ``records`` holds each record once."""
    weight = F.col("records") if "records" in records.columns else F.lit(1)
    known = records.where(F.col("prev_id").isNotNull() & F.col("instalment_number").isNotNull())
    return known.groupBy("prev_id", "instalment_number", F.col("instalment_version").alias("version")).agg(
        F.max("app_id").alias("app_id"), F.max("amt_due").alias("amt_due"),
        F.coalesce(money_sum("amt_paid"), F.lit(0.0)).alias("paid_total"),
        F.max("paid_at").alias("last_paid_at"), F.sum(weight).cast("bigint").alias("records"))


def latest_versions(versions: DataFrame) -> DataFrame:
    """The row of each instalment's largest version; no version counts as the smallest."""
    rest = [c for c in MERGED_VALUES if c != "version"]
    latest = versions.groupBy("prev_id", "instalment_number").agg(F.max(F.struct("version", *rest)).alias("r"))
    return latest.select("prev_id", "instalment_number", *[F.col(f"r.{c}").alias(c) for c in MERGED_VALUES])


def merged_as_records(merged: DataFrame) -> DataFrame:
    """The merged table in record form, so the merge can be applied to its own output."""
    return merged.select("prev_id", "app_id", F.col("version").alias("instalment_version"), "instalment_number",
                         "amt_due", F.col("paid_total").alias("amt_paid"), F.col("last_paid_at").alias("paid_at"),
                         "records")
