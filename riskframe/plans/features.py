"""Feature jobs: history roll-ups, derived ratios and the final modelling table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import features, rollups
from riskframe.operators.joins import hot_keys, join_to_many, salted_join
from riskframe.sources import csv, storage
from riskframe.sources.tables import APPLICATIONS, DAYS_SENTINEL, KEY, LABEL, load

REPORTING_DATE = "2025-01-01"  # the day that day columns count from


def rollup_bureau_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bureau credits reduced to one row per application id (orphans included)."""
    return rollups.bureau_credits_rollup(load(spark, data_dir, "bureau_credits"))


ROLLUP_BUREAU_CREDITS_SQL = """
SELECT app_id, count(*) AS bureau_credits, count_if(credit_active = 'Active') AS bureau_active,
       sum(credit_debt) AS bureau_debt_sum, sum(credit_sum) AS bureau_credit_sum,
       max(max_overdue) AS bureau_overdue_max, max(days_credit) AS bureau_last_days_credit
FROM bureau_credits WHERE app_id IS NOT NULL GROUP BY app_id
"""


def rollup_bureau_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bureau monthly statuses reduced, through their credit, to one row per application id."""
    return rollups.bureau_months_rollup(load(spark, data_dir, "bureau_months"), load(spark, data_dir, "bureau_credits"))


ROLLUP_BUREAU_MONTHS_SQL = """
SELECT c.app_id, count(*) AS bureau_months,
       count_if(m.status IN ('1', '2', '3', '4', '5')) AS bureau_late_months,
       max(CASE WHEN m.status IN ('0', '1', '2', '3', '4', '5') THEN CAST(m.status AS INTEGER) END) AS bureau_worst_status
FROM (SELECT DISTINCT * FROM bureau_months) m JOIN bureau_credits c ON m.bureau_id = c.bureau_id
WHERE c.app_id IS NOT NULL GROUP BY c.app_id
"""


def rollup_prior_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.prior_applications_rollup(load(spark, data_dir, "prior_applications"))


ROLLUP_PRIOR_APPLICATIONS_SQL = """
SELECT app_id, count(*) AS prior_count, count_if(contract_status = 'Approved') AS prior_approved,
       count_if(contract_status = 'Refused') AS prior_refused, avg(amt_credit) AS prior_credit_mean,
       max(days_decision) AS prior_last_decision
FROM prior_applications WHERE app_id IS NOT NULL GROUP BY app_id
"""


def rollup_pos_cash_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.pos_cash_rollup(load(spark, data_dir, "pos_cash_months"))


ROLLUP_POS_CASH_MONTHS_SQL = """
SELECT app_id, count(*) AS pos_months, count(DISTINCT prev_id) AS pos_loans, max(dpd) AS pos_dpd_max,
       count_if(dpd > 0) AS pos_late_months
FROM (SELECT DISTINCT * FROM pos_cash_months) WHERE app_id IS NOT NULL GROUP BY app_id
"""


def rollup_card_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.card_rollup(load(spark, data_dir, "card_months"))


ROLLUP_CARD_MONTHS_SQL = """
SELECT app_id, count(*) AS card_months, avg(balance) AS card_balance_mean,
       max(CASE WHEN credit_limit > 0 THEN balance / credit_limit END) AS card_utilisation_max, max(dpd) AS card_dpd_max
FROM (SELECT DISTINCT * FROM card_months) WHERE app_id IS NOT NULL GROUP BY app_id
"""


def rollup_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.installments_rollup(load(spark, data_dir, "installments"))


ROLLUP_INSTALLMENTS_SQL = """
SELECT app_id, count(*) AS inst_records, count_if(days_paid > days_due) AS inst_late_records,
       count_if(amt_paid IS NULL) AS inst_unpaid_records, coalesce(sum(amt_paid), 0.0) AS inst_paid_sum,
       max(days_paid - days_due) AS inst_days_late_max
FROM (SELECT DISTINCT * FROM installments) WHERE app_id IS NOT NULL GROUP BY app_id
"""


def derive_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratio and age features of each application."""
    feats = features.application_features(DAYS_SENTINEL)
    return load(spark, data_dir, APPLICATIONS).select(KEY, *[e.alias(n) for n, e in feats.items()])


DERIVED_FEATURES_SQL_COLUMNS = f"""
       CASE WHEN income <> 0 THEN credit_amount / income END AS credit_income_ratio,
       CASE WHEN income <> 0 THEN annuity / income END AS annuity_income_ratio,
       CASE WHEN annuity <> 0 THEN credit_amount / annuity END AS credit_term,
       CASE WHEN credit_amount <> 0 THEN goods_price / credit_amount END AS goods_credit_ratio,
       -days_birth / 365.25 AS age_years,
       CASE WHEN days_employed <> {DAYS_SENTINEL} THEN -days_employed / 365.25 END AS employed_years"""

DERIVE_APPLICATION_FEATURES_SQL = f"SELECT app_id, {DERIVED_FEATURES_SQL_COLUMNS} FROM applications"


def join_applications_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications left-joined with their prior applications; one key column."""
    apps = load(spark, data_dir, APPLICATIONS).select(KEY, LABEL)
    prior = load(spark, data_dir, "prior_applications").select(KEY, "prev_id", "contract_status", "amt_credit",
                                                               "days_decision")
    return join_to_many(apps, prior, KEY)


JOIN_APPLICATIONS_PRIOR_SQL = """
SELECT a.app_id, a.target, p.prev_id, p.contract_status, p.amt_credit, p.days_decision
FROM applications a LEFT JOIN prior_applications p ON a.app_id = p.app_id
"""

ROLLUP_COUNTS = ("bureau_credits", "bureau_active", "bureau_months", "bureau_late_months", "prior_count",
                 "prior_approved", "prior_refused", "pos_months", "pos_loans", "pos_late_months", "card_months",
                 "inst_records", "inst_late_records", "inst_unpaid_records")
APPLICATION_BASE = ("app_id", "target", "income", "credit_amount", "annuity", "ext_score_1", "ext_score_2",
                    "ext_score_3")


def final_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per application: its own features and roll-ups of all six history tables.

    Every roll-up is already grouped by ``app_id``; the application side is joined to
    each once (a left join, so history of unknown applications is ignored). Counts
    become 0 for applications without history, other roll-up columns stay NULL.
    """
    apps = load(spark, data_dir, APPLICATIONS)
    feats = features.application_features(DAYS_SENTINEL)
    base = apps.select(*APPLICATION_BASE, *[e.alias(n) for n, e in feats.items()])
    parts = [rollup_bureau_credits(spark, data_dir), rollup_bureau_months(spark, data_dir),
             rollup_prior_applications(spark, data_dir), rollup_pos_cash_months(spark, data_dir),
             rollup_card_months(spark, data_dir), rollup_installments(spark, data_dir)]
    out = base
    for part in parts:
        out = out.join(part, KEY, "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ROLLUP_COUNTS})


def build_final_feature_table_job(spark: SparkSession, data_dir: str, out_table: str) -> str:
    """Scheduled job: write the final table as CSV with a header, as a new committed version.

    Readers keep seeing the previous version until this one is complete; a rerun after a
    stop recomputes the same rows into a fresh version. Returns the version's path.
    """
    return csv.write_table(final_feature_table(spark, data_dir), out_table, fmt="csv", header=True)


def build_final_feature_table(spark: SparkSession, data_dir: str, out_table: str | None = None) -> DataFrame:
    """Run the job into ``out_table`` (a fresh folder by default) and read the result back typed."""
    out = out_table or storage.fresh_dir(spark, "final_feature_table")
    path = build_final_feature_table_job(spark, data_dir, out)
    schema = final_feature_table(spark, data_dir).schema
    return csv.read_csv(spark, path, header=True, schema=schema, line_breaks=False)


def _final_sql() -> str:
    counts = ", ".join(f"coalesce({c}, 0) AS {c}" for c in ROLLUP_COUNTS)
    others = ("bureau_debt_sum, bureau_credit_sum, bureau_overdue_max, bureau_last_days_credit, bureau_worst_status, "
              "prior_credit_mean, prior_last_decision, pos_dpd_max, card_balance_mean, card_utilisation_max, "
              "card_dpd_max, inst_paid_sum, inst_days_late_max")
    return f"""
SELECT app_id, target, income, credit_amount, annuity, ext_score_1, ext_score_2, ext_score_3,
       {DERIVED_FEATURES_SQL_COLUMNS}, {counts}, {others}
FROM applications
LEFT JOIN ({ROLLUP_BUREAU_CREDITS_SQL}) USING (app_id)
LEFT JOIN ({ROLLUP_BUREAU_MONTHS_SQL}) USING (app_id)
LEFT JOIN ({ROLLUP_PRIOR_APPLICATIONS_SQL}) USING (app_id)
LEFT JOIN ({ROLLUP_POS_CASH_MONTHS_SQL}) USING (app_id)
LEFT JOIN ({ROLLUP_CARD_MONTHS_SQL}) USING (app_id)
LEFT JOIN ({ROLLUP_INSTALLMENTS_SQL}) USING (app_id)
"""


BUILD_FINAL_FEATURE_TABLE_SQL = _final_sql()


def _final_numeric(table: DataFrame) -> list[str]:
    from riskframe.functions.columns import numeric_columns

    return numeric_columns(table, exclude=(KEY, LABEL))


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """|Pearson r| of every numeric column of the final table with the target, ranked.

    Only the (target, feature) pairs are spread, so the cost grows with the number of
    features, not its square.
    """
    from pyspark.sql import Window

    from riskframe.operators.correlation import pearson_matrix

    table = final_feature_table(spark, data_dir)
    cols = _final_numeric(table)
    m = pearson_matrix(table, [LABEL] + cols, pairs=[(LABEL, c) for c in cols])
    # One row per feature: the ranking window is over a table bounded by the column count.
    rank = F.rank().over(Window.orderBy(F.col("value").desc_nulls_last()))
    return m.select(F.col("col_b").alias("column_name"), "n", F.col("value").alias("abs_corr"),
                    rank.cast("int").alias("rank"))


def prune_final_features(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Numeric columns of the final table that the pairwise rule drops at ``threshold``."""
    from riskframe.operators.correlation import pearson_matrix, prune_pairwise

    table = final_feature_table(spark, data_dir)
    cols = _final_numeric(table)
    return prune_pairwise(pearson_matrix(table, cols), cols, threshold)


# Types of the final table's columns, in order, for the DuckDB SQL below.
FINAL_TYPES = {
    "app_id": "bigint", "target": "int", "income": "double", "credit_amount": "double", "annuity": "double",
    "ext_score_1": "double", "ext_score_2": "double", "ext_score_3": "double", "credit_income_ratio": "double",
    "annuity_income_ratio": "double", "credit_term": "double", "goods_credit_ratio": "double",
    "age_years": "double", "employed_years": "double", "bureau_credits": "bigint", "bureau_active": "bigint",
    "bureau_debt_sum": "double", "bureau_credit_sum": "double", "bureau_overdue_max": "double",
    "bureau_last_days_credit": "int", "bureau_months": "bigint", "bureau_late_months": "bigint",
    "bureau_worst_status": "int", "prior_count": "bigint", "prior_approved": "bigint", "prior_refused": "bigint",
    "prior_credit_mean": "double", "prior_last_decision": "int", "pos_months": "bigint", "pos_loans": "bigint",
    "pos_dpd_max": "int", "pos_late_months": "bigint", "card_months": "bigint", "card_balance_mean": "double",
    "card_utilisation_max": "double", "card_dpd_max": "int", "inst_records": "bigint",
    "inst_late_records": "bigint", "inst_unpaid_records": "bigint", "inst_paid_sum": "double",
    "inst_days_late_max": "double",
}
_FINAL_FEATURES = [c for c in FINAL_TYPES if c not in (KEY, LABEL)]


def _feature_target_sql() -> str:
    parts = []
    for c in _FINAL_FEATURES:
        x = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if FINAL_TYPES[c] == "double" else f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column_name, regr_count(x, y) AS n, CASE WHEN regr_count(x, y) >= 2 AND "
            f"regr_sxx(x, y) > 0 AND regr_syy(x, y) > 0 THEN least(abs(regr_sxy(x, y) / sqrt(regr_sxx(x, y) * "
            f"regr_syy(x, y))), 1.0) END AS abs_corr FROM (SELECT CAST(target AS DOUBLE) AS y, {x} AS x FROM final)")
    return ("WITH final AS (" + BUILD_FINAL_FEATURE_TABLE_SQL + "), m AS (" + "\nUNION ALL\n".join(parts) + ")\n"
            "SELECT column_name, n, abs_corr, CAST(rank() OVER (ORDER BY abs_corr DESC NULLS LAST) AS INTEGER) AS rank "
            "FROM m")


FEATURE_TARGET_CORRELATION_SQL = _feature_target_sql()


def _prune_final_sql() -> str:
    from riskframe.plans.correlation import prune_sql
    from riskframe.plans.history import pearson_pairs_sql

    matrix = ("WITH final AS (" + BUILD_FINAL_FEATURE_TABLE_SQL + ")\n"
              + pearson_pairs_sql("final", _FINAL_FEATURES, FINAL_TYPES, source="final"))
    return prune_sql(matrix, _FINAL_FEATURES, exclude=())


PRUNE_FINAL_FEATURES_SQL = _prune_final_sql()


def features_known_at_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and sums over the history that was on record before each application was made.

    Later history changes nothing, so a model trained on these features has seen no more
    than it will see in use. Repeated repayment records count once.
    """
    apps = load(spark, data_dir, APPLICATIONS).select(KEY, LABEL, "applied_at")
    day = F.date_diff(F.col("applied_at").cast("date"), F.lit(REPORTING_DATE).cast("date"))
    made = apps.select(KEY, "applied_at", day.alias("day"))
    credits = load(spark, data_dir, "bureau_credits").select(KEY, "days_credit")
    prior = load(spark, data_dir, "prior_applications").select(KEY, "days_decision", "contract_status")
    raw = load(spark, data_dir, "installments")
    paid = salted_join(raw.distinct(), made, KEY, hot=hot_keys(raw, KEY)).where(F.col("recorded_at") < F.col("applied_at"))
    late = F.col("days_paid") > F.col("days_due")
    recent = F.col("recorded_at") >= F.col("applied_at") - F.expr("INTERVAL '365' DAY")
    parts = [
        credits.join(made, KEY).where("days_credit < day").groupBy(KEY).agg(F.count("*").alias("bureau_count")),
        prior.join(made, KEY).where("days_decision < day").groupBy(KEY).agg(
            F.count("*").alias("prior_count"), F.count_if(F.col("contract_status") == "Refused").alias("prior_refused")),
        paid.groupBy(KEY).agg(
            F.count("*").alias("inst_records"), F.count_if(late).alias("inst_late"),
            F.count_if(late & recent).alias("inst_late_year"), F.sum("amt_paid").alias("inst_paid_sum"),
            F.max(F.col("days_paid") - F.col("days_due")).alias("inst_days_late_max")),
    ]
    out = apps.drop("applied_at")
    for part in parts:
        out = out.join(part, KEY, "left")
    counts = ["bureau_count", "prior_count", "prior_refused", "inst_records", "inst_late", "inst_late_year"]
    return out.fillna(0, counts)


def build_features_known_at_application(spark: SparkSession, data_dir: str, out_table: str | None = None) -> DataFrame:
    """Write the features known at application time as a new version and read them back."""
    out = out_table or storage.fresh_dir(spark, "features_known_at_application")
    storage.write_version(features_known_at_application(spark, data_dir), out)
    return storage.read_latest(spark, out)


BUILD_FEATURES_KNOWN_AT_APPLICATION_SQL = f"""
WITH a AS (SELECT app_id, target, applied_at, date_diff('day', DATE '{REPORTING_DATE}', CAST(applied_at AS DATE)) AS day FROM applications),
b AS (SELECT app_id, count(*) AS n FROM bureau_credits JOIN a USING (app_id) WHERE days_credit < day GROUP BY app_id),
p AS (SELECT app_id, count(*) AS n, count_if(contract_status = 'Refused') AS refused
      FROM prior_applications JOIN a USING (app_id) WHERE days_decision < day GROUP BY app_id),
i AS (SELECT app_id, count(*) AS n, count_if(days_paid > days_due) AS late,
             count_if(days_paid > days_due AND applied_at - recorded_at <= INTERVAL 365 DAY) AS late_year,
             sum(amt_paid) AS paid, max(days_paid - days_due) AS worst
      FROM (SELECT DISTINCT * FROM installments) JOIN a USING (app_id) WHERE recorded_at < applied_at GROUP BY app_id)
SELECT a.app_id, a.target, coalesce(b.n, 0) AS bureau_count, coalesce(p.n, 0) AS prior_count,
       coalesce(p.refused, 0) AS prior_refused, coalesce(i.n, 0) AS inst_records, coalesce(i.late, 0) AS inst_late,
       coalesce(i.late_year, 0) AS inst_late_year, i.paid AS inst_paid_sum, i.worst AS inst_days_late_max
FROM a LEFT JOIN b USING (app_id) LEFT JOIN p USING (app_id) LEFT JOIN i USING (app_id)
"""
