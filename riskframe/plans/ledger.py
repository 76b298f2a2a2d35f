"""Loan histories over time: monthly ledger, vintage curves and credits open at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import money_sum
from riskframe.functions.frames import union_all
from riskframe.plans.features import REPORTING_DATE
from riskframe.sources import storage
from riskframe.sources.tables import APPLICATIONS, KEY, load

LATE_DPD = 30


def _number(name: str) -> Column:
    """A double column with NaN as NULL."""
    return F.when(~F.isnan(name), F.col(name))


def loan_months(pos: DataFrame, cards: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per loan and month known to any source: snapshots of both kinds and payments.

    Months count from January 2025 = 0. The three sources are stacked and reduced in one grouped
    aggregate, so no source has to know a month for it to appear, and nothing is joined.
    """
    paid = payments.distinct().where(F.col("paid_at").isNotNull())
    month = (F.year("paid_at") - int(REPORTING_DATE[:4])) * 12 + F.month("paid_at") - 1
    rows = union_all([
        pos.select("prev_id", F.col("months_balance").alias("month"), KEY, "dpd", _number("cnt_instalment_future").alias("left"),
                   F.lit(None).cast("double").alias("balance"), F.lit(0).alias("payment"), F.lit(None).cast("double").alias("paid")),
        cards.select("prev_id", F.col("months_balance").alias("month"), KEY, "dpd", F.lit(None).cast("double").alias("left"),
                     _number("balance").alias("balance"), F.lit(0).alias("payment"), F.lit(None).cast("double").alias("paid")),
        paid.select("prev_id", month.cast("int").alias("month"), KEY, F.lit(None).cast("int").alias("dpd"), F.lit(None).cast("double").alias("left"),
                    F.lit(None).cast("double").alias("balance"), F.lit(1).alias("payment"), _number("amt_paid").alias("paid"))])
    return rows.groupBy("prev_id", "month").agg(
        F.max(KEY).alias(KEY), F.max("dpd").alias("dpd"), F.min("left").alias("instalments_left"), F.max("balance").alias("balance"),
        F.sum("payment").alias("payments"), F.coalesce(money_sum("paid"), F.lit(0.0)).alias("paid_sum"))


def build_loan_month_ledger(spark: SparkSession, data_dir: str, out_table: str | None = None) -> DataFrame:
    """Write the monthly ledger of all earlier loans as a new version and read it back."""
    out = out_table or storage.fresh_dir(spark, "loan_month_ledger")
    storage.write_version(loan_months(*(load(spark, data_dir, t) for t in ("pos_cash_months", "card_months", "installments"))), out)
    return storage.read_latest(spark, out)


BUILD_LOAN_MONTH_LEDGER_SQL = """
WITH s AS (
  SELECT prev_id, months_balance AS month, app_id, dpd, CASE WHEN NOT isnan(cnt_instalment_future) THEN cnt_instalment_future END AS l,
         NULL AS b, 0 AS p, NULL AS a FROM pos_cash_months
  UNION ALL SELECT prev_id, months_balance, app_id, dpd, NULL, CASE WHEN NOT isnan(balance) THEN balance END, 0, NULL FROM card_months
  UNION ALL SELECT prev_id, (year(paid_at) - 2025) * 12 + month(paid_at) - 1, app_id, NULL, NULL, NULL, 1,
                   CASE WHEN NOT isnan(amt_paid) THEN amt_paid END
  FROM (SELECT DISTINCT * FROM installments) WHERE paid_at IS NOT NULL)
SELECT prev_id, month, max(app_id) AS app_id, max(dpd) AS dpd, min(l) AS instalments_left, max(b) AS balance,
       sum(p) AS payments, coalesce(sum(a), 0.0) AS paid_sum
FROM s GROUP BY prev_id, month
"""


def loan_vintage_curves(spark: SparkSession, data_dir: str, limit: int = LATE_DPD) -> DataFrame:
    """Of the loans approved in a year, how many have ever been over ``limit`` days late, by age in months.

    Each loan is first reduced to its age and the age at which it was first late, then loans with the
    same two ages are counted, so only small counts are spread over the ages.
    """
    snapshots = union_all(load(spark, data_dir, t).select("prev_id", "months_balance", "dpd") for t in ("pos_cash_months", "card_months"))
    first = F.min("months_balance")
    ages = snapshots.groupBy("prev_id").agg(
        (F.max("months_balance") - first).alias("last_age"),
        (F.min(F.when(F.col("dpd") > limit, F.col("months_balance"))) - first).alias("late_age"))
    vintage = F.year(F.date_add(F.lit(REPORTING_DATE).cast("date"), F.col("days_decision")))
    loans = load(spark, data_dir, "prior_applications").where("contract_status = 'Approved'").select("prev_id", vintage.alias("vintage"))
    counts = loans.join(ages, "prev_id").groupBy("vintage", "last_age", "late_age").agg(F.count("*").alias("n"))
    spread = counts.withColumn("age", F.explode(F.sequence(F.lit(0), "last_age")))
    curve = spread.groupBy("vintage", "age").agg(
        F.sum("n").alias("loans"), F.coalesce(F.sum(F.when(F.col("late_age") <= F.col("age"), F.col("n"))), F.lit(0)).alias("late"))
    return curve.withColumn("late_share", F.col("late") / F.col("loans"))


LOAN_VINTAGE_CURVES_SQL = """
WITH s AS (SELECT prev_id, months_balance AS m, dpd FROM pos_cash_months UNION ALL SELECT prev_id, months_balance, dpd FROM card_months),
l AS (SELECT s.prev_id, year(DATE '2025-01-01' + CAST(min(p.days_decision) AS INTEGER)) AS vintage, max(m) - min(m) AS last_age,
             min(m) FILTER (WHERE dpd > 30) - min(m) AS late_age
      FROM s JOIN prior_applications p ON s.prev_id = p.prev_id WHERE p.contract_status = 'Approved' GROUP BY s.prev_id)
SELECT vintage, age, count(*) AS loans, count(*) FILTER (late_age <= age) AS late,
       count(*) FILTER (late_age <= age) / count(*) AS late_share
FROM (SELECT *, unnest(range(0, last_age + 1)) AS age FROM l) GROUP BY vintage, age
"""


def open_credits(credits: DataFrame, made: DataFrame) -> DataFrame:
    """Per application, the most credits that were open on one day before it was made.

    ``made`` has the ``day`` of each application. A credit opens and closes as two events; events are
    added up per client and day first, so even a client with very many credits has at most two
    rows a day, and a running sum over the days gives the credits open on each.
    """
    start, end = F.col("days_credit"), F.col("days_enddate_fact")
    # Without an end date, active credits are still open; the state of others is unknown.
    valid = credits.where(F.when(end.isNull(), F.col("credit_active") == "Active").otherwise(end >= start))
    amount = _number("credit_sum").cast("decimal(38,10)")
    known = amount.isNotNull().cast("int")
    events = valid.select(KEY, F.inline(F.array(
        F.struct(start.alias("on"), F.lit(1).alias("n"), amount.alias("amount"), known.alias("known")),
        F.struct((end + 1).alias("on"), F.lit(-1).alias("n"), (-amount).alias("amount"), (-known).alias("known")))))
    daily = events.where("on is not null").groupBy(KEY, "on").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.sum("known").alias("known"))
    so_far = Window.partitionBy(KEY).orderBy("on").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.join(made, KEY).where(F.col("on") < F.col("day")).select(
        KEY, "n", "on", *[F.sum(c).over(so_far).alias(f"open_{c}") for c in ("n", "amount", "known")])
    # The most open credits, then the earliest day.
    peak = running.groupBy(KEY).agg(F.max(F.struct("open_n", (-F.col("on")).alias("back"), "open_amount", "open_known")).alias("p"), F.sum("n").alias("now"))
    return made.join(peak, KEY, "left").select(
        KEY, F.coalesce("p.open_n", F.lit(0)).alias("peak_open"), (-F.col("p.back")).alias("peak_day"),
        F.when(F.col("p.open_known") > 0, F.col("p.open_amount")).cast("double").alias("peak_sum"), F.coalesce("now", F.lit(0)).alias("open_before"))


def peak_open_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bureau credits each client had open at once before applying, at the peak and on the last day."""
    day = F.date_diff(F.col("applied_at").cast("date"), F.lit(REPORTING_DATE).cast("date"))
    return open_credits(load(spark, data_dir, "bureau_credits"), load(spark, data_dir, APPLICATIONS).select(KEY, day.alias("day")))


PEAK_OPEN_CREDITS_SQL = """
WITH a AS (SELECT app_id, date_diff('day', DATE '2025-01-01', CAST(applied_at AS DATE)) AS d FROM applications),
c AS (SELECT b.app_id, a.d, days_credit AS s, coalesce(days_enddate_fact, 1000000) AS e,
             CASE WHEN NOT isnan(credit_sum) THEN credit_sum END AS amount
      FROM bureau_credits b JOIN a ON a.app_id = b.app_id
      WHERE (days_enddate_fact IS NOT NULL OR credit_active = 'Active') AND coalesce(days_enddate_fact, 1000000) >= days_credit AND days_credit < a.d),
o AS (SELECT x.app_id, x.s, count(*) AS n, sum(y.amount) AS amount
      FROM (SELECT DISTINCT app_id, s FROM c) x JOIN c y ON x.app_id = y.app_id AND y.s <= x.s AND y.e >= x.s GROUP BY x.app_id, x.s),
p AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY n DESC, s) = 1)
SELECT a.app_id, coalesce(p.n, 0) AS peak_open, p.s AS peak_day, p.amount AS peak_sum,
       (SELECT count(*) FROM c WHERE c.app_id = a.app_id AND c.e >= c.d - 1) AS open_before
FROM a LEFT JOIN p ON a.app_id = p.app_id
"""
