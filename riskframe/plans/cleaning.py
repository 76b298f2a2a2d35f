"""Cleaning jobs over applications: null treatment, imputation, outlier removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import columns_by_role
from riskframe.operators import correlation, missing, outliers
from riskframe.plans.columns import (APPLICATION_DOUBLES, APPLICATION_INTEGERS,
                                     APPLICATION_NUMERIC, APPLICATION_STRINGS, OUTLIER_COLUMNS, present_sql)
from riskframe.plans.profiling import NULL_GAP_BY_CLASS_SQL
from riskframe.sources import storage
from riskframe.sources.tables import APPLICATIONS, KEY, LABEL, load

TEST_EVERY = 5  # applications with app_id % 5 = 0 are held out for testing


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, APPLICATIONS)


def is_test(key: str = KEY):
    return (F.col(key) % TEST_EVERY) == 0


def clean_nulls_by_class(spark: SparkSession, data_dir: str, threshold: float = 50.0,
                         out_dir: str | None = None) -> DataFrame:
    """Drop sparse numeric columns and fill the rest per class; returns the fill report.

    The cleaned applications (dropped columns removed, nulls filled, row count
    unchanged) are written to ``out_dir``.
    """
    apps = _apps(spark, data_dir)
    report, cleaned = missing.clean_nulls(apps, LABEL, threshold, numeric_cols=APPLICATION_NUMERIC,
                                          text_cols=APPLICATION_STRINGS)
    report = report.persist()
    out = out_dir or storage.fresh_dir(spark, "applications_clean")
    storage.write_version(cleaned, out)
    return report


def _mode_sql(col: str, by_class: bool, source: str = "applications") -> str:
    """DuckDB: the most frequent present value of ``col`` (ties to the smallest), per class or overall."""
    if by_class:
        return (f"SELECT t.target, '{col}' AS column_name, m.v FROM "
                f"(SELECT DISTINCT target FROM {source} WHERE target IS NOT NULL) t LEFT JOIN "
                f"(SELECT target, v FROM (SELECT target, {col} AS v, row_number() OVER "
                f"(PARTITION BY target ORDER BY count(*) DESC, {col}) AS rn FROM {source} "
                f"WHERE target IS NOT NULL AND {col} IS NOT NULL GROUP BY target, {col}) WHERE rn = 1) m "
                f"ON t.target = m.target")
    return (f"SELECT '{col}' AS column_name, (SELECT {col} FROM {source} WHERE {col} IS NOT NULL "
            f"GROUP BY {col} ORDER BY count(*) DESC, {col} LIMIT 1) AS v")


def _mean_sql(col: str, by_class: bool, source: str = "applications") -> str:
    if by_class:
        return (f"SELECT target, '{col}' AS column_name, avg({present_sql(col)}) AS v FROM {source} "
                f"WHERE target IS NOT NULL GROUP BY target")
    return f"SELECT '{col}' AS column_name, avg({present_sql(col)}) AS v FROM {source}"


def _clean_nulls_sql() -> str:
    numeric_means = [c for c in APPLICATION_NUMERIC if c in APPLICATION_DOUBLES]
    parts = [f"SELECT target, column_name, CAST(v AS DOUBLE) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text, "
             f"'mean' AS kind FROM ({_mean_sql(c, True)})" for c in numeric_means]
    parts += [f"SELECT target, column_name, CAST(v AS DOUBLE), CAST(NULL AS VARCHAR), 'mode' FROM ({_mode_sql(c, True)})"
              for c in APPLICATION_NUMERIC if c in APPLICATION_INTEGERS]
    parts += [f"SELECT target, column_name, CAST(NULL AS DOUBLE), CAST(v AS VARCHAR), 'mode' FROM ({_mode_sql(c, True)})"
              for c in APPLICATION_STRINGS]
    return f"""
WITH gaps AS ({NULL_GAP_BY_CLASS_SQL}),
dropped AS (SELECT column_name FROM gaps WHERE greatest(null_pct_0, null_pct_1) > 50),
stats AS ({' UNION ALL '.join(parts)})
SELECT column_name, CAST(target AS INTEGER) AS target,
       CASE WHEN column_name IN (SELECT column_name FROM dropped) THEN 'drop' ELSE kind END AS action,
       CASE WHEN column_name IN (SELECT column_name FROM dropped) THEN NULL ELSE fill_number END AS fill_number,
       CASE WHEN column_name IN (SELECT column_name FROM dropped) THEN NULL ELSE fill_text END AS fill_text
FROM stats
"""


CLEAN_NULLS_BY_CLASS_SQL = _clean_nulls_sql()


def impute_mean_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing doubles filled with the mean of their class."""
    apps = _apps(spark, data_dir)
    cols = [c for c in APPLICATION_DOUBLES]
    return missing.impute_mean(apps.select(KEY, LABEL, *cols), LABEL, cols)


IMPUTE_MEAN_BY_CLASS_SQL = "SELECT app_id, target, " + ", ".join(
    f"CASE WHEN target IS NULL THEN {present_sql(c)} ELSE coalesce({present_sql(c)}, "
    f"avg({present_sql(c)}) OVER (PARTITION BY target)) END AS {c}" for c in APPLICATION_DOUBLES) + " FROM applications"

_MODE_COLUMNS = APPLICATION_INTEGERS + APPLICATION_STRINGS


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing integers and strings filled with the most frequent value overall."""
    apps = _apps(spark, data_dir)
    return missing.impute_mode(apps.select(KEY, *_MODE_COLUMNS), None, _MODE_COLUMNS)


IMPUTE_MODE_SQL = "SELECT app_id, " + ", ".join(
    f"coalesce({c}, (SELECT {c} FROM applications WHERE {c} IS NOT NULL GROUP BY {c} "
    f"ORDER BY count(*) DESC, {c} LIMIT 1)) AS {c}" for c in _MODE_COLUMNS) + " FROM applications"


def impute_mode_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing integers and strings filled with the most frequent value of their class."""
    apps = _apps(spark, data_dir)
    return missing.impute_mode(apps.select(KEY, LABEL, *_MODE_COLUMNS), LABEL, _MODE_COLUMNS)


def _impute_mode_by_class_sql() -> str:
    joins, cols = [], []
    for i, c in enumerate(_MODE_COLUMNS):
        joins.append(f"LEFT JOIN ({_mode_sql(c, True)}) m{i} ON a.target = m{i}.target")
        cols.append(f"coalesce(a.{c}, m{i}.v) AS {c}")
    return "SELECT a.app_id, a.target, " + ", ".join(cols) + " FROM applications a " + " ".join(joins)


IMPUTE_MODE_BY_CLASS_SQL = _impute_mode_by_class_sql()

_TRAIN_DOUBLES = APPLICATION_DOUBLES
_TRAIN_MODES = ("children", "days_employed", "region_rating", "occupation", "organization", "gender")


def impute_fitted_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free imputation: statistics from training rows only, label ignored, applied to all."""
    apps = _apps(spark, data_dir).select(KEY, *_TRAIN_DOUBLES, *_TRAIN_MODES)
    train = apps.where(~is_test())
    stats = missing.fit_means(train, None, _TRAIN_DOUBLES).withColumn("fill_text", F.lit(None).cast("string"))
    stats = stats.unionByName(missing.fit_modes(train, None, _TRAIN_MODES))
    filled = missing.apply_fills(apps, stats, None)
    split = F.when(is_test(), F.lit("test")).otherwise(F.lit("train"))
    return filled.select(KEY, split.alias("split"), *_TRAIN_DOUBLES, *_TRAIN_MODES)


IMPUTE_FITTED_ON_TRAIN_SQL = (
    "SELECT app_id, CASE WHEN app_id % 5 = 0 THEN 'test' ELSE 'train' END AS split, "
    + ", ".join(f"coalesce({present_sql(c)}, (SELECT avg({present_sql(c)}) FROM applications WHERE app_id % 5 <> 0)) AS {c}"
                for c in _TRAIN_DOUBLES) + ", "
    + ", ".join(f"coalesce({c}, (SELECT {c} FROM applications WHERE {c} IS NOT NULL AND app_id % 5 <> 0 "
                f"GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)) AS {c}" for c in _TRAIN_MODES)
    + " FROM applications")


def filter_outliers_by_class(spark: SparkSession, data_dir: str, k: float = 1.5,
                             out_dir: str | None = None) -> DataFrame:
    """Per class, drop applications outside the IQR fences, one column after another.

    Writes the surviving applications (all columns) and the fences per class and
    column under ``out_dir``; returns the survivors' keys.
    """
    apps = _apps(spark, data_dir)
    survivors, fences = outliers.filter_outliers(apps, OUTLIER_COLUMNS, LABEL, k, sequential=True)
    out = out_dir or storage.fresh_dir(spark, "applications_without_outliers")
    storage.write_version(fences.coalesce(1), f"{out}/fences")
    storage.write_version(survivors, f"{out}/applications")
    return storage.read_latest(spark, f"{out}/applications").select(KEY, LABEL)


def _sequential_fences_sql(cols, source: str = "applications", by_class: bool = True, k: float = 1.5) -> str:
    ctes = [f"s0 AS (SELECT * FROM {source}{' WHERE target IS NOT NULL' if by_class else ''})"]
    group = "target" if by_class else "1"
    for i, c in enumerate(cols, start=1):
        v = f"CAST({present_sql(c)} AS DOUBLE)"
        ctes.append(f"f{i} AS (SELECT {group} AS g, quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.75) AS q3 "
                    f"FROM s{i - 1} WHERE {v} IS NOT NULL GROUP BY {group})")
        ctes.append(f"s{i} AS (SELECT s{i - 1}.* FROM s{i - 1} JOIN f{i} ON {'s%d.target' % (i - 1) if by_class else '1'} = f{i}.g "
                    f"WHERE {v} BETWEEN q1 - {k} * (q3 - q1) AND q3 + {k} * (q3 - q1))")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT app_id, target FROM s{len(cols)}"


FILTER_OUTLIERS_BY_CLASS_SQL = _sequential_fences_sql(OUTLIER_COLUMNS)

ONE_PASS_COLUMNS = ("credit_sum", "credit_debt", "days_credit")


def filter_outliers_one_pass(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Bureau credits inside IQR fences computed once on the whole table; nulls kept."""
    credits = load(spark, data_dir, "bureau_credits")
    survivors, _ = outliers.filter_outliers(credits, ONE_PASS_COLUMNS, None, k, sequential=False, keep_nulls=True)
    return survivors.select("bureau_id", "app_id")


def _one_pass_sql() -> str:
    fences = ", ".join(
        f"quantile_cont({c}, 0.25) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c})) AS q1_{c}, "
        f"quantile_cont({c}, 0.75) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c})) AS q3_{c}"
        for c in ONE_PASS_COLUMNS)
    conds = " AND ".join(
        f"({c} IS NULL OR isnan({c}) OR {c} BETWEEN q1_{c} - 1.5 * (q3_{c} - q1_{c}) AND q3_{c} + 1.5 * (q3_{c} - q1_{c}))"
        for c in ONE_PASS_COLUMNS)
    return f"WITH f AS (SELECT {fences} FROM bureau_credits) SELECT bureau_id, app_id FROM bureau_credits, f WHERE {conds}"


FILTER_OUTLIERS_ONE_PASS_SQL = _one_pass_sql().replace("isnan(days_credit)", "false")


def approx_outlier_fences(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Per-class fences from approximate quartiles (one sketch pass, bounded memory)."""
    apps = _apps(spark, data_dir)
    f = outliers.fences(apps, APPLICATION_NUMERIC, LABEL, k, method="approx")
    return f.select(F.col(LABEL).cast("int").alias(LABEL), "column_name", "q1", "q3", "lower_fence", "upper_fence")


def prepare_model_table(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per-class outlier removal, then per-class null treatment, then removal of the
    numeric and categorical columns that the correlation rules mark as redundant.

    This is the analysis form of the preparation; its per-class statistics see the label,
    so modelling jobs use the leak-free ``impute_fitted_on_train`` path instead.
    """
    apps = _apps(spark, data_dir)
    survivors, _ = outliers.filter_outliers(apps, OUTLIER_COLUMNS, LABEL, 1.5, sequential=True)
    # Cut the lineage of the stacked fence filters before the next stages re-read it.
    survivors = storage.checkpoint(survivors)
    _, cleaned = missing.clean_nulls(survivors, LABEL, numeric_cols=APPLICATION_NUMERIC,
                                     text_cols=APPLICATION_STRINGS)
    cleaned = storage.checkpoint(cleaned)
    numeric = [LABEL] + columns_by_role(cleaned, ("integral", "fractional"), exclude=(KEY, LABEL))
    pearson = correlation.pearson_matrix(cleaned, numeric)
    categorical = [LABEL] + [c for c in APPLICATION_STRINGS if c in cleaned.columns]
    phik = correlation.phik_matrix(cleaned, categorical)
    report = correlation.redundancy_report(pearson, phik, numeric, categorical, threshold, exclude=(LABEL, KEY))
    drop = [r["column_name"] for r in report.collect()]
    return cleaned.drop(*drop)

