"""Jobs over the six history tables: labelling, coverage and per-table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.frames import union_all
from riskframe.functions.columns import numeric_columns
from riskframe.operators import correlation, labels, missing, profile, quantiles
from riskframe.operators.joins import hot_keys
from riskframe.sources import storage
from riskframe.sources.tables import APPLICATIONS, HISTORY_TABLES, ID_COLUMNS, KEY, LABEL, load, schema_columns

TWO_HOP = "bureau_months"


def labelled(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A history table with the application's target, unmatched rows dropped."""
    apps = load(spark, data_dir, APPLICATIONS)
    df = load(spark, data_dir, name)
    if name == TWO_HOP:
        credits = load(spark, data_dir, "bureau_credits")
        return labels.attach_label(df, apps, KEY, LABEL, via=credits, via_key="bureau_id").select(
            *df.columns, KEY, LABEL)
    return labels.attach_label(df, apps, KEY, LABEL).select(*df.columns, LABEL)


def _attach_and_write(spark: SparkSession, data_dir: str, name: str, out_dir: str | None) -> DataFrame:
    out = out_dir or storage.fresh_dir(spark, f"{name}_labelled")
    storage.write_version(labelled(spark, data_dir, name), out)
    return storage.read_latest(spark, out)


def attach_target_bureau_credits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bureau credits with their application's target, written as a labelled table."""
    return _attach_and_write(spark, data_dir, "bureau_credits", out_dir)


def attach_target_bureau_months(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bureau months with the target carried two hops through their credit."""
    return _attach_and_write(spark, data_dir, "bureau_months", out_dir)


def attach_target_prior_applications(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _attach_and_write(spark, data_dir, "prior_applications", out_dir)


def attach_target_pos_cash_months(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _attach_and_write(spark, data_dir, "pos_cash_months", out_dir)


def attach_target_card_months(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _attach_and_write(spark, data_dir, "card_months", out_dir)


def attach_target_installments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _attach_and_write(spark, data_dir, "installments", out_dir)


def labelled_sql(name: str) -> str:
    cols = ", ".join(f"h.{c}" for c, _ in schema_columns(name))
    if name == TWO_HOP:
        return (f"SELECT {cols}, c.app_id, a.target FROM bureau_months h JOIN bureau_credits c ON h.bureau_id = c.bureau_id "
                f"JOIN applications a ON c.app_id = a.app_id")
    return f"SELECT {cols}, a.target FROM {name} h JOIN applications a ON h.app_id = a.app_id"


ATTACH_TARGET_BUREAU_CREDITS_SQL = labelled_sql("bureau_credits")
ATTACH_TARGET_BUREAU_MONTHS_SQL = labelled_sql("bureau_months")
ATTACH_TARGET_PRIOR_APPLICATIONS_SQL = labelled_sql("prior_applications")
ATTACH_TARGET_POS_CASH_MONTHS_SQL = labelled_sql("pos_cash_months")
ATTACH_TARGET_CARD_MONTHS_SQL = labelled_sql("card_months")
ATTACH_TARGET_INSTALLMENTS_SQL = labelled_sql("installments")


def unmatched_history_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per history table: rows, rows without an application to label them, and their ids."""
    apps = load(spark, data_dir, APPLICATIONS)
    parts = []
    for name in HISTORY_TABLES:
        df = load(spark, data_dir, name)
        if name == TWO_HOP:
            flagged = labels.flag_matched(df, apps, KEY, via=load(spark, data_dir, "bureau_credits"), via_key="bureau_id")
            id_col = "bureau_id"
        else:
            flagged = labels.flag_matched(df, apps, KEY)
            id_col = KEY
        lost = ~F.col("__matched")
        parts.append(flagged.agg(F.count("*").alias("rows"), F.count_if(lost).alias("unmatched_rows"),
                                 F.count_distinct(F.when(lost, F.col(id_col))).alias("unmatched_ids"))
                     .select(F.lit(name).alias("table_name"), "*"))
    return union_all(parts)


def _unmatched_sql() -> str:
    parts = []
    for name in HISTORY_TABLES:
        if name == TWO_HOP:
            cond = ("NOT EXISTS (SELECT 1 FROM bureau_credits c JOIN applications a ON c.app_id = a.app_id "
                    "WHERE c.bureau_id = h.bureau_id)")
            idc = "bureau_id"
        else:
            cond = "(h.app_id IS NULL OR NOT EXISTS (SELECT 1 FROM applications a WHERE a.app_id = h.app_id))"
            idc = "app_id"
        parts.append(f"SELECT '{name}' AS table_name, count(*) AS rows, count_if({cond}) AS unmatched_rows, "
                     f"count(DISTINCT CASE WHEN {cond} THEN h.{idc} END) AS unmatched_ids FROM {name} h")
    return "\nUNION ALL\n".join(parts)


UNMATCHED_HISTORY_IDS_SQL = _unmatched_sql()


def class_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class in each labelled history table."""
    parts = [profile.class_balance(labelled(spark, data_dir, name), LABEL)
             .select(F.lit(name).alias("table_name"), LABEL, "n", "share") for name in HISTORY_TABLES]
    return union_all(parts)


CLASS_BALANCE_HISTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, target, count(*) AS n, count(*) / sum(count(*)) OVER () AS share "
    f"FROM ({labelled_sql(name)}) GROUP BY target" for name in HISTORY_TABLES)


def _history_numeric(name: str) -> list[str]:
    return [c for c, t in schema_columns(name) if t in ("int", "bigint", "double") and c not in ID_COLUMNS]


def null_gap_by_class_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled history table and numeric column: null percentage per class and gap."""
    parts = []
    for name in HISTORY_TABLES:
        cols = _history_numeric(name)
        if not cols:
            continue
        gaps = profile.null_gap_by_class(labelled(spark, data_dir, name), LABEL, cols)
        parts.append(gaps.select(F.lit(name).alias("table_name"), "*"))
    return union_all(parts)


def _null_gap_history_sql() -> str:
    parts = []
    for name in HISTORY_TABLES:
        types = dict(schema_columns(name))
        for c in _history_numeric(name):
            m = f"({c} IS NULL OR isnan({c}))" if types[c] == "double" else f"{c} IS NULL"
            p0 = f"round(100.0 * count_if(target = 0 AND {m}) / nullif(count_if(target = 0), 0), 5)"
            p1 = f"round(100.0 * count_if(target = 1 AND {m}) / nullif(count_if(target = 1), 0), 5)"
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, {p0} AS null_pct_0, "
                         f"{p1} AS null_pct_1 FROM ({labelled_sql(name)})")
    return "SELECT *, abs(null_pct_0 - null_pct_1) AS gap FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


NULL_GAP_BY_CLASS_HISTORY_SQL = _null_gap_history_sql()


def _history_strings(name: str) -> list[str]:
    return [c for c, t in schema_columns(name) if t == "string"]


def value_counts_history_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each category of the labelled history tables, per class."""
    parts = []
    for name in HISTORY_TABLES:
        cols = _history_strings(name)
        if cols:
            counts = profile.value_counts(labelled(spark, data_dir, name), LABEL, cols)
            parts.append(counts.select(F.lit(name).alias("table_name"), LABEL, "column_name", "value", "n"))
    return union_all(parts)


VALUE_COUNTS_HISTORY_BY_CLASS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, target, '{c}' AS column_name, {c} AS value, count(*) AS n "
    f"FROM ({labelled_sql(name)}) WHERE {c} IS NOT NULL GROUP BY target, {c}"
    for name in HISTORY_TABLES for c in _history_strings(name))


def pearson_matrix_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute Pearson correlation between numeric columns within each history table."""
    parts = []
    for name in HISTORY_TABLES:
        cols = _history_numeric(name)
        if len(cols) < 2:
            continue
        m = correlation.pearson_matrix(load(spark, data_dir, name), cols)
        parts.append(m.select(F.lit(name).alias("table_name"), "col_a", "col_b", "n", "value"))
    return union_all(parts)


def pearson_pairs_sql(table: str, cols, types: dict, source: str | None = None) -> str:
    src = source or table
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            x = f"CASE WHEN isnan({a}) THEN NULL ELSE {a} END" if types[a] == "double" else f"CAST({a} AS DOUBLE)"
            y = f"CASE WHEN isnan({b}) THEN NULL ELSE {b} END" if types[b] == "double" else f"CAST({b} AS DOUBLE)"
            parts.append(
                f"SELECT '{table}' AS table_name, '{a}' AS col_a, '{b}' AS col_b, regr_count(y, x) AS n, "
                f"CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 "
                f"THEN least(abs(regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x))), 1.0) END AS value "
                f"FROM (SELECT {x} AS x, {y} AS y FROM {src})")
    return "\nUNION ALL\n".join(parts)


PEARSON_MATRIX_HISTORY_SQL = "\nUNION ALL\n".join(
    pearson_pairs_sql(name, _history_numeric(name), dict(schema_columns(name)))
    for name in HISTORY_TABLES if len(_history_numeric(name)) >= 2)


def late_payment_rate_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of late repayment records per class (re-sent copies once)."""
    # Reduced to one row per client first, so only dropping the copies shuffles whole records.
    clients = load(spark, data_dir, "installments").distinct().groupBy(KEY).agg(
        F.count("*").alias("records"), F.count_if(F.col("days_paid") > F.col("days_due")).alias("late"))
    apps = load(spark, data_dir, APPLICATIONS).select(KEY, LABEL)
    agg = clients.join(apps, KEY).groupBy(LABEL).agg(F.sum("records").alias("records"), F.sum("late").alias("late"))
    return agg.withColumn("late_rate", F.col("late") / F.col("records"))


LATE_PAYMENT_RATE_BY_CLASS_SQL = """
SELECT a.target, count(*) AS records, count_if(i.days_paid > i.days_due) AS late,
       count_if(i.days_paid > i.days_due) / count(*) AS late_rate
FROM (SELECT DISTINCT * FROM installments) i JOIN applications a ON i.app_id = a.app_id
GROUP BY a.target
"""


def history_depth_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many applications of each class have bureau, prior and repayment history."""
    apps = load(spark, data_dir, APPLICATIONS).select(KEY, LABEL)
    bureau = load(spark, data_dir, "bureau_credits").select(KEY).where(F.col(KEY).isNotNull()).distinct() \
        .withColumn("__b", F.lit(1))
    prior = load(spark, data_dir, "prior_applications").select(KEY).where(F.col(KEY).isNotNull()).distinct() \
        .withColumn("__p", F.lit(1))
    inst = (load(spark, data_dir, "installments").distinct().where(F.col(KEY).isNotNull())
            .groupBy(KEY).agg(F.count("*").alias("__r")))
    joined = apps.join(bureau, KEY, "left").join(prior, KEY, "left").join(inst, KEY, "left")
    return joined.groupBy(LABEL).agg(
        F.count("*").alias("apps"), F.count("__b").alias("with_bureau"), F.count("__p").alias("with_prior"),
        F.count("__r").alias("with_installments"), F.avg(F.coalesce(F.col("__r"), F.lit(0))).alias("mean_records"))


HISTORY_DEPTH_BY_CLASS_SQL = """
WITH r AS (SELECT app_id, count(*) AS n FROM (SELECT DISTINCT * FROM installments) WHERE app_id IS NOT NULL GROUP BY app_id)
SELECT a.target, count(*) AS apps,
       count_if(a.app_id IN (SELECT app_id FROM bureau_credits WHERE app_id IS NOT NULL)) AS with_bureau,
       count_if(a.app_id IN (SELECT app_id FROM prior_applications WHERE app_id IS NOT NULL)) AS with_prior,
       count(r.n) AS with_installments, avg(coalesce(r.n, 0)) AS mean_records
FROM applications a LEFT JOIN r ON a.app_id = r.app_id GROUP BY a.target
"""


def approx_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of payment delay per class, from a mergeable sketch."""
    raw = load(spark, data_dir, "installments")
    delays = raw.distinct().where(F.col("days_paid").isNotNull()).select(KEY, (F.col("days_paid") - F.col("days_due")).alias("delay"))
    delays = labels.attach_label(delays, load(spark, data_dir, APPLICATIONS), KEY, LABEL, hot=hot_keys(raw, KEY))
    q = quantiles.approx_quantiles(delays, ["delay"], [d / 10 for d in range(1, 10)], by=[LABEL], accuracy=accuracy)
    return q.select(F.col(LABEL).cast("int").alias(LABEL), F.round(F.col("p") * 10).cast("int").alias("decile"),
                    F.col("value").cast("double").alias("value"))


def approx_distinct_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ids of each key column of the history tables (HyperLogLog++)."""
    parts = []
    for name in HISTORY_TABLES:
        df = load(spark, data_dir, name)
        ids = [c for c in df.columns if c in ID_COLUMNS]
        row = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in ids])
        structs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("n_distinct_approx"))
                            for c in ids])
        parts.append(row.select(F.lit(name).alias("table_name"), F.inline(structs)))
    return union_all(parts)



def prior_refusal_trend_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of refused prior applications per month of decision and target class.

    Months count back from the reporting date (``floor(-days_decision / 30)``, 0 the
    latest); prior applications without an application to label them are left out.
    """
    prior = labelled(spark, data_dir, "prior_applications")
    month = F.floor(-F.col("days_decision") / 30).cast("int")
    agg = prior.groupBy(LABEL, month.alias("decision_month")).agg(
        F.count("*").alias("applications"), F.count_if(F.col("contract_status") == "Refused").alias("refused"))
    return agg.withColumn("refused_share", F.col("refused") / F.col("applications"))


PRIOR_REFUSAL_TREND_BY_CLASS_SQL = f"""
SELECT target, CAST(floor(-days_decision / 30) AS INTEGER) AS decision_month, count(*) AS applications,
       count_if(contract_status = 'Refused') AS refused,
       count_if(contract_status = 'Refused') / count(*) AS refused_share
FROM ({labelled_sql("prior_applications")}) GROUP BY 1, 2
"""

OVERDUE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99, "p999": 0.999, "largest": 1.0}


def bureau_overdue_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quantiles of the overdue amounts of active bureau credits, zeros included, per target class."""
    active = labelled(spark, data_dir, "bureau_credits").where(F.col("credit_active") == "Active")
    found = quantiles.exact_quantiles(active, ["overdue_sum"], list(OVERDUE_QUANTILES.values()), by=[LABEL])
    columns = [F.max(F.when(F.col("p") == p, F.col("value"))).alias(name) for name, p in OVERDUE_QUANTILES.items()]
    return found.groupBy(LABEL).agg(F.first("n").alias("credits"), *columns)


BUREAU_OVERDUE_BY_CLASS_SQL = f"""
SELECT target, count(*) AS credits, {", ".join(f"quantile_cont(overdue_sum, {p}) AS {name}" for name, p in OVERDUE_QUANTILES.items())}
FROM ({labelled_sql("bureau_credits")})
WHERE credit_active = 'Active' AND overdue_sum IS NOT NULL AND NOT isnan(overdue_sum) GROUP BY target
"""


def delinquency_transitions_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often bureau credits move from one payment status to another in the next month, per target class.

    Repeated rows count once; a missing month breaks the sequence. If a month has several
    statuses, each of them is paired with each of the next month's.
    """
    months = labelled(spark, data_dir, "bureau_months").select(LABEL, "bureau_id", "months_balance", "status").distinct()
    after = months.select("bureau_id", (F.col("months_balance") - 1).alias("months_balance"), F.col("status").alias("to_status"))
    pairs = months.withColumnRenamed("status", "from_status").join(after, ["bureau_id", "months_balance"])
    counts = pairs.groupBy(LABEL, "from_status", "to_status").agg(F.count("*").alias("transitions"))
    every = F.sum("transitions").over(Window.partitionBy(LABEL, "from_status"))
    return counts.withColumn("share", F.col("transitions") / every)


DELINQUENCY_TRANSITIONS_BY_CLASS_SQL = f"""
WITH m AS (SELECT DISTINCT target, bureau_id, months_balance, status FROM ({labelled_sql("bureau_months")})),
t AS (SELECT a.target, a.status AS from_status, b.status AS to_status, count(*) AS transitions
      FROM m a JOIN m b ON a.bureau_id = b.bureau_id AND b.months_balance = a.months_balance + 1 GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY target, from_status) AS share FROM t
"""


def prepare_history_tables(spark: SparkSession, data_dir: str, threshold: float = 0.5, out_dir: str | None = None) -> DataFrame:
    """Each labelled history table without sparse columns, gaps and redundant columns.

    Returns what was done to every column per class: ``sparse`` and ``redundant`` columns
    are dropped, the others filled with the class's ``mean`` or ``mode``. Writes the
    prepared tables, and per class the columns that had nulls.
    """
    out = out_dir or storage.fresh_dir(spark, "prepared_history")
    reports, gaps = [], []
    for name in HISTORY_TABLES:
        table = storage.checkpoint(labelled(spark, data_dir, name).where(F.col(LABEL).isNotNull()))
        for k in (0, 1):
            found = profile.null_profile(table.where(F.col(LABEL) == k), only_missing=True)
            gaps.append(found.select(F.lit(name).alias("table_name"), F.lit(k).alias(LABEL), "*"))
        done, filled = missing.clean_nulls(table, LABEL, exclude=ID_COLUMNS)
        filled = storage.checkpoint(filled)
        numeric = numeric_columns(filled, exclude=(LABEL, *ID_COLUMNS))
        redundant = []
        if len(numeric) > 1:
            matrix = correlation.pearson_matrix(filled, numeric)
            redundant = [r["column_name"] for r in correlation.prune_pairwise(matrix, numeric, threshold).collect()]
        storage.write_version(filled.drop(*redundant), f"{out}/{name}")
        action = F.when(F.col("action") == "drop", "sparse").when(F.col("column_name").isin(redundant), "redundant").otherwise(F.col("action"))
        done = storage.checkpoint(done.withColumn("action", action))
        kept = F.col("action").isin("mean", "mode")
        reports.append(done.select(F.lit(name).alias("table_name"), "column_name", LABEL, "action",
                                   F.when(kept, F.col("fill_number")).alias("fill_number"),
                                   F.when(kept, F.col("fill_text")).alias("fill_text")))
    storage.write_version(union_all(gaps), f"{out}/nulls")
    return union_all(reports)
