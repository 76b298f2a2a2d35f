"""Streaming jobs over the repayment records (installments), in arrival order.

About 1 % of the records are re-sent copies and some arrive months after the payment they
describe. Every job drops the copies against all records seen so far, without a time limit,
so no record is lost for being late: it updates the day, client or instalment it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import money_sum
from riskframe.operators import rollups
from riskframe.sources import storage
from riskframe.streaming.common import append_table, current_table, table_stream

WEEK_MICROS = 7 * 24 * 3600 * 1_000_000
DAY_MICROS = 24 * 3600 * 1_000_000


def _output(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or storage.fresh_dir(spark, name)


def distinct_records(source: DataFrame, out_dir: str) -> DataFrame:
    """The table of distinct records, each appended when it first arrives."""
    return append_table(source.dropDuplicates(), out_dir)


def stream_installment_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The deduplicated record table after the whole feed has arrived."""
    return distinct_records(table_stream(spark, data_dir, "installments"), _output(spark, out_dir, "installments_dedup"))


STREAM_INSTALLMENT_DEDUP_SQL = "SELECT DISTINCT * FROM installments"


def daily_totals(source: DataFrame, out_dir: str) -> DataFrame:
    """Running totals by payment day. Totals are kept per day and client, which also counts the clients."""
    paid = source.where(F.col("paid_at").isNotNull()).dropDuplicates()
    totals = paid.groupBy(F.to_date("paid_at").alias("day"), "app_id").agg(F.count("*").alias("records"), money_sum("amt_paid").alias("paid_sum"))
    return current_table(totals, out_dir, lambda groups: groups.groupBy("day").agg(
        F.sum("records").alias("records"), F.count("app_id").alias("apps"), money_sum("paid_sum").alias("paid_sum")))


def stream_daily_repayments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily repayment totals by payment day after the whole feed has arrived."""
    return daily_totals(table_stream(spark, data_dir, "installments"), _output(spark, out_dir, "daily_repayments"))


STREAM_DAILY_REPAYMENTS_SQL = """
SELECT CAST(paid_at AS DATE) AS day, count(*) AS records, count(DISTINCT app_id) AS apps, sum(amt_paid) AS paid_sum
FROM (SELECT DISTINCT * FROM installments) WHERE paid_at IS NOT NULL GROUP BY 1
"""


def late_arrivals(source: DataFrame, out_dir: str) -> DataFrame:
    """Per arrival day, records that arrive more than a week after their payment."""
    # Wall-clock times, no time zone involved.
    delay = F.timestamp_diff("MICROSECOND", F.col("paid_at"), F.col("recorded_at"))
    late = source.where(delay > F.lit(WEEK_MICROS)).dropDuplicates()
    return current_table(late.groupBy(F.to_date("recorded_at").alias("day")).agg(
        F.count("*").alias("late_arrivals"), F.max(delay / F.lit(float(DAY_MICROS))).alias("max_delay_days")), out_dir)


def stream_late_arrivals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Late arrivals per day of arrival, with the longest delay in days."""
    return late_arrivals(table_stream(spark, data_dir, "installments"), _output(spark, out_dir, "late_arrivals"))


STREAM_LATE_ARRIVALS_SQL = """
SELECT CAST(recorded_at AS DATE) AS day, count(*) AS late_arrivals,
       max((epoch_us(recorded_at) - epoch_us(paid_at)) / 86400000000.0) AS max_delay_days
FROM (SELECT DISTINCT * FROM installments)
WHERE paid_at IS NOT NULL AND epoch_us(recorded_at) - epoch_us(paid_at) > 604800000000
GROUP BY 1
"""


def client_state(source: DataFrame, out_dir: str) -> DataFrame:
    """Counts and sums of each client's records."""
    known = source.where(F.col("app_id").isNotNull()).dropDuplicates()
    return current_table(known.groupBy("app_id").agg(
        F.count("*").alias("records"), F.count_if(F.col("days_paid") > F.col("days_due")).alias("late_records"),
        F.coalesce(money_sum("amt_paid"), F.lit(0.0)).alias("paid_sum"), F.max("recorded_at").alias("last_recorded_at")), out_dir)


def stream_client_repayment_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-client repayment state after the whole feed has arrived."""
    return client_state(table_stream(spark, data_dir, "installments"), _output(spark, out_dir, "client_state"))


STREAM_CLIENT_REPAYMENT_STATE_SQL = """
SELECT app_id, count(*) AS records, count_if(days_paid > days_due) AS late_records,
       coalesce(sum(amt_paid), 0.0) AS paid_sum, max(recorded_at) AS last_recorded_at
FROM (SELECT DISTINCT * FROM installments) WHERE app_id IS NOT NULL GROUP BY app_id
"""


def merged_instalments(source: DataFrame, out_dir: str) -> DataFrame:
    """One current row per instalment: its latest version, with that version's payments added up.

    Totals are kept per version, so records may arrive in any order; runs without new
    records change nothing.
    """
    return current_table(rollups.instalment_versions(source.dropDuplicates()), out_dir, rollups.latest_versions)


def installment_schedule_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The merged instalment table after all records have arrived."""
    return merged_instalments(table_stream(spark, data_dir, "installments"), _output(spark, out_dir, "merged_instalments"))


INSTALLMENT_SCHEDULE_MERGE_SQL = """
WITH r AS (SELECT DISTINCT * FROM installments WHERE prev_id IS NOT NULL AND instalment_number IS NOT NULL),
v AS (SELECT prev_id, instalment_number, max(instalment_version) AS version FROM r GROUP BY ALL)
SELECT r.prev_id, r.instalment_number, max(r.app_id) AS app_id, v.version, max(r.amt_due) AS amt_due,
       coalesce(sum(r.amt_paid), 0.0) AS paid_total, max(r.paid_at) AS last_paid_at, count(*) AS records
FROM r JOIN v ON r.prev_id = v.prev_id AND r.instalment_number = v.instalment_number
             AND r.instalment_version IS NOT DISTINCT FROM v.version
GROUP BY r.prev_id, r.instalment_number, v.version
"""
