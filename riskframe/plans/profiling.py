"""Profiling jobs over the applications table: balance, nulls, values, distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import numeric_columns
from riskframe.functions.frames import union_all
from riskframe.operators import distributions, labels, outliers, profile, sampling
from riskframe.operators.missing import drop_sparse_columns as _drop_sparse, dropped_columns
from riskframe.plans.columns import (APPLICATION_COUNTED, APPLICATION_DOUBLES, APPLICATION_NUMERIC,
                                     APPLICATION_STRINGS, missing_sql)
from riskframe.sources import storage, tables
from riskframe.sources.tables import APPLICATIONS, KEY, LABEL


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, APPLICATIONS)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of each target class."""
    return profile.class_balance(_apps(spark, data_dir), LABEL)


CLASS_BALANCE_SQL = """
SELECT target, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM applications WHERE target IS NOT NULL GROUP BY target
"""


def null_profile_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percentage of every column of every source table."""
    parts = [profile.null_profile(tables.load(spark, data_dir, t)).select(F.lit(t).alias("table_name"), "*")
             for t in tables.SOURCE_TABLES]
    return union_all(parts)


def null_profile_sql(schemas: dict[str, list[tuple[str, str]]]) -> str:
    """DuckDB SQL of the null profile for the given ``{table: [(column, type)]}``."""
    parts = []
    for t, cols in schemas.items():
        for c, typ in cols:
            miss = f"({c} IS NULL OR isnan({c}))" if typ in ("double", "float") else f"{c} IS NULL"
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                         f"CAST(count_if({miss}) AS BIGINT) AS nulls, "
                         f"CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count_if({miss}) / count(*) END AS null_pct "
                         f"FROM {t}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_ALL_TABLES_SQL = null_profile_sql({t: tables.schema_columns(t) for t in tables.SOURCE_TABLES})


def null_gap_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null percentage of each numeric column in each class and their difference."""
    apps = _apps(spark, data_dir)
    return profile.null_gap_by_class(apps, LABEL, numeric_columns(apps, exclude=(KEY, LABEL)))


def _null_gap_sql(cols) -> str:
    parts = []
    for c in cols:
        m = missing_sql(c)
        p0 = f"round(100.0 * count_if(target = 0 AND {m}) / nullif(count_if(target = 0), 0), 5)"
        p1 = f"round(100.0 * count_if(target = 1 AND {m}) / nullif(count_if(target = 1), 0), 5)"
        parts.append(f"SELECT '{c}' AS column_name, {p0} AS null_pct_0, {p1} AS null_pct_1 FROM applications")
    return "SELECT *, abs(null_pct_0 - null_pct_1) AS gap FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


NULL_GAP_BY_CLASS_SQL = _null_gap_sql(APPLICATION_NUMERIC)


def drop_sparse_columns(spark: SparkSession, data_dir: str, threshold: float = 50.0,
                        out_dir: str | None = None) -> DataFrame:
    """Which numeric columns are more than ``threshold`` percent null in either class.

    Also writes applications without the dropped columns to ``out_dir`` (a fresh folder
    under the work folder by default).
    """
    apps = _apps(spark, data_dir)
    decisions = _drop_sparse(apps, LABEL, numeric_columns(apps, exclude=(KEY, LABEL)), threshold)
    decisions = decisions.persist()
    dropped = dropped_columns(decisions)
    out = out_dir or storage.fresh_dir(spark, "applications_without_sparse")
    storage.write_version(apps.drop(*dropped), out)
    return decisions


DROP_SPARSE_COLUMNS_SQL = (
    "SELECT column_name, null_pct_0, null_pct_1, coalesce(greatest(null_pct_0, null_pct_1) > 50, false) AS dropped "
    "FROM (" + NULL_GAP_BY_CLASS_SQL + ")")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values of each string column and of the label."""
    return profile.distinct_counts(_apps(spark, data_dir), list(APPLICATION_STRINGS) + [LABEL])


DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct FROM applications"
    for c in list(APPLICATION_STRINGS) + [LABEL])


def drop_low_cardinality(spark: SparkSession, data_dir: str, min_unique: int = 2) -> DataFrame:
    """String columns kept for categorical correlation: at least ``min_unique`` values."""
    counts = profile.distinct_counts(_apps(spark, data_dir), APPLICATION_STRINGS)
    return counts.withColumn("kept", F.col("n_distinct") >= min_unique)


DROP_LOW_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct, count(DISTINCT {c}) >= 2 AS kept "
    f"FROM applications" for c in APPLICATION_STRINGS)


def value_counts_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each value of every string and integer column, per class."""
    return profile.value_counts(_apps(spark, data_dir), LABEL, APPLICATION_COUNTED)


VALUE_COUNTS_BY_CLASS_SQL = "\nUNION ALL\n".join(
    f"SELECT target, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n FROM applications "
    f"WHERE target IS NOT NULL AND {c} IS NOT NULL GROUP BY target, {c}" for c in APPLICATION_COUNTED)


def most_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent value of each string and integer column, NULL competing."""
    return profile.most_frequent(_apps(spark, data_dir), APPLICATION_COUNTED, count_nulls=True)


MOST_FREQUENT_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(v AS VARCHAR) AS value, n FROM ("
    f"SELECT {c} AS v, count(*) AS n FROM applications GROUP BY {c} "
    f"ORDER BY n DESC, (v IS NULL), v LIMIT 1)" for c in APPLICATION_COUNTED)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The applications with the smallest ids, all columns."""
    return profile.preview(_apps(spark, data_dir), n, order_by=KEY)


PREVIEW_ROWS_SQL = "SELECT * FROM applications ORDER BY app_id LIMIT 5"


def select_columns_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric feature columns with the key, less the label."""
    from riskframe.operators.schema import select_by_role

    return select_by_role(_apps(spark, data_dir), ("integral", "fractional"), exclude=(LABEL,), keep=(KEY,))


SELECT_COLUMNS_BY_ROLE_SQL = "SELECT app_id, " + ", ".join(APPLICATION_NUMERIC) + " FROM applications"


def split_by_label(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the class-0 and class-1 tables with all columns; returns the class-1 keys."""
    apps = _apps(spark, data_dir)
    zero, one = labels.split_by_label(apps, LABEL)
    out = out_dir or storage.fresh_dir(spark, "split_by_label")
    storage.write_version(zero, f"{out}/class_0")
    storage.write_version(one, f"{out}/class_1")
    return storage.read_latest(spark, f"{out}/class_1").select(KEY, LABEL)


SPLIT_BY_LABEL_SQL = "SELECT app_id, target FROM applications WHERE target = 1"


def box_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers per class and numeric column, on all rows."""
    return outliers.box_summary(_apps(spark, data_dir), LABEL, APPLICATION_NUMERIC)


def _box_sql(cols) -> str:
    parts = []
    for c in cols:
        v = f"CAST({c} AS DOUBLE)"
        if c in APPLICATION_DOUBLES:
            v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
        parts.append(
            f"SELECT target, '{c}' AS column_name, v FROM (SELECT target, {v} AS v FROM applications) "
            f"WHERE v IS NOT NULL AND target IS NOT NULL")
    long = "\nUNION ALL\n".join(parts)
    return f"""
WITH long AS ({long}),
q AS (SELECT target, column_name, count(*) AS n,
             quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM long GROUP BY target, column_name),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.target, f.column_name, f.n, q1, median, q3, lower_fence, upper_fence,
       min(CASE WHEN v BETWEEN lower_fence AND upper_fence THEN v END) AS whisker_low,
       max(CASE WHEN v BETWEEN lower_fence AND upper_fence THEN v END) AS whisker_high,
       count_if(NOT (v BETWEEN lower_fence AND upper_fence)) AS outliers
FROM f JOIN long USING (target, column_name)
GROUP BY ALL
"""


BOX_SUMMARY_BY_CLASS_SQL = _box_sql(APPLICATION_NUMERIC)


def histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of the double columns per class, automatic bin count."""
    return distributions.histogram(_apps(spark, data_dir), LABEL, APPLICATION_DOUBLES)


def _histogram_sql(cols) -> str:
    long = "\nUNION ALL\n".join(
        f"SELECT target, '{c}' AS column_name, {c} AS v FROM applications "
        f"WHERE target IS NOT NULL AND {c} IS NOT NULL AND NOT isnan({c})" for c in cols)
    return f"""
WITH long AS ({long}),
p AS (SELECT target, column_name, count(*) AS n, min(v) AS vmin, max(v) AS vmax,
             quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM long GROUP BY ALL),
w AS (SELECT *, (vmax - vmin) / (log2(n) + 1) AS sturges, 2 * (q3 - q1) / pow(n, 1.0 / 3) AS fd FROM p),
b AS (SELECT *, CASE WHEN vmax = vmin THEN 1
                     ELSE CAST(least(greatest(ceil((vmax - vmin) /
                          CASE WHEN q3 - q1 = 0 THEN sturges ELSE least(sturges, fd) END), 1), 1000) AS INTEGER)
                END AS bins FROM w),
g AS (SELECT target, column_name, vmin, vmax, bins, unnest(range(1, bins + 1)) AS bin FROM b),
e AS (SELECT long.target, long.column_name, v, vmin, vmax, bins,
             CASE WHEN vmax = vmin THEN 1
                  ELSE CAST(least(floor((v - vmin) * bins / (vmax - vmin)) + 1, bins) AS INTEGER) END AS guess
      FROM long JOIN b USING (target, column_name)),
c AS (SELECT target, column_name,
             CASE WHEN vmax = vmin THEN 1
                  WHEN guess < bins AND v >= vmin + guess * (vmax - vmin) / bins THEN guess + 1
                  WHEN guess > 1 AND v < vmin + (guess - 1) * (vmax - vmin) / bins THEN guess - 1
                  ELSE guess END AS bin,
             count(*) AS n
      FROM e GROUP BY ALL)
SELECT g.target, g.column_name, CAST(g.bin AS INTEGER) AS bin,
       vmin + (g.bin - 1) * (vmax - vmin) / bins AS lo, vmin + g.bin * (vmax - vmin) / bins AS hi,
       coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON g.target = c.target AND g.column_name = c.column_name AND g.bin = c.bin
"""


HISTOGRAM_BY_CLASS_SQL = _histogram_sql(APPLICATION_DOUBLES)


def density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of each double column per class on a 200-point grid."""
    return distributions.density(_apps(spark, data_dir), LABEL, APPLICATION_DOUBLES)


def _density_sql(cols) -> str:
    long = "\nUNION ALL\n".join(
        f"SELECT target, '{c}' AS column_name, {c} AS v FROM applications "
        f"WHERE target IS NOT NULL AND {c} IS NOT NULL AND NOT isnan({c})" for c in cols)
    return f"""
WITH long AS ({long}),
p AS (SELECT target, column_name, count(*) AS n, stddev_samp(v) AS s, min(v) AS vmin, max(v) AS vmax
      FROM long GROUP BY ALL HAVING count(*) >= 2 AND stddev_samp(v) > 0),
g AS (SELECT *, s * pow(n, -0.2) AS h, unnest(range(0, 200)) AS point FROM p),
x AS (SELECT *, vmin + point * (vmax - vmin) / 199 AS x FROM g)
SELECT x.target, x.column_name, CAST(x.point AS INTEGER) AS point, x.x,
       sum(exp(-((x.x - long.v) / h) * ((x.x - long.v) / h) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM x JOIN long USING (target, column_name)
GROUP BY x.target, x.column_name, x.point, x.x, n, h
"""


DENSITY_BY_CLASS_SQL = _density_sql(APPLICATION_DOUBLES)


def profile_class_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of doubles and value counts of strings and integers, one long table."""
    return distributions.profile_distributions(_apps(spark, data_dir), LABEL, APPLICATION_DOUBLES,
                                               APPLICATION_COUNTED)


PROFILE_CLASS_DISTRIBUTIONS_SQL = (
    "SELECT target, column_name, 'bin' AS kind, CAST(bin AS VARCHAR) AS bucket, n FROM ("
    + HISTOGRAM_BY_CLASS_SQL + ")\nUNION ALL\n"
    "SELECT target, column_name, 'value' AS kind, value AS bucket, n FROM (" + VALUE_COUNTS_BY_CLASS_SQL + ")")


def sample_per_class(spark: SparkSession, data_dir: str, n: int = 200, seed: int = 0) -> DataFrame:
    """About ``n`` applications per class, the same rows on every run."""
    return sampling.sample_per_class(_apps(spark, data_dir), LABEL, KEY, n, seed).select(KEY, LABEL)

