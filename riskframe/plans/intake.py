"""Jobs over the raw intake feed, plus type inference and SQL over the source tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.frames import union_all
from riskframe.operators import schema
from riskframe.sources import csv, intake, storage, tables
from riskframe.sources.tables import INTAKE, INTAKE_COLUMNS, table_path


def read_feed(spark: SparkSession, feed_path: str, fmt: str = "parquet") -> DataFrame:
    """The feed with its declared all-text schema (CSV with a header, or Parquet)."""
    reader = spark.read.schema(intake.INTAKE_SCHEMA)
    if fmt == "csv":
        from riskframe.sources.csv import CSV_OPTIONS

        return reader.options(**CSV_OPTIONS).option("header", "true").csv(feed_path)
    return reader.format(fmt).load(feed_path)


def ingest_job(spark: SparkSession, feed_path: str, out_table: str, fmt: str = "parquet") -> str:
    """Scheduled job: type and validate the feed, write the typed table, the quarantine and
    the run counts as one committed version of ``out_table``, and return its path.

    The three outputs become visible together when the commit marker is written last,
    so a run stopped half-way leaves nothing a reader would pick up, and a rerun writes
    a complete fresh version.
    """
    raw = read_feed(spark, feed_path, fmt)
    # Parsing is the costly part; tag every row once and reuse it for both outputs
    # and the counts. The feed of new applications is small next to the history tables.
    tagged = intake.tag(raw).persist(StorageLevel.MEMORY_AND_DISK)
    valid, quarantine = intake.split_tagged(tagged)
    typed = intake.latest_per_application(intake.type_intake(valid))
    path = f"{out_table}/v={storage.new_version()}"
    typed.write.mode("errorifexists").parquet(f"{path}/typed")
    quarantine.write.mode("errorifexists").parquet(f"{path}/quarantine")
    totals = tagged.agg(F.count("*").alias("read"), F.count_if(F.col("reason").isNull()).alias("valid")).first()
    n_out = spark.read.parquet(f"{path}/typed").count()
    n_read, n_valid = int(totals["read"]), int(totals["valid"])
    counts = spark.createDataFrame([(n_read, n_valid, n_read - n_valid, n_valid - n_out, n_out)],
                                   "read bigint, valid bigint, quarantined bigint, repeated bigint, written bigint")
    tagged.unpersist()
    counts.coalesce(1).write.mode("errorifexists").parquet(f"{path}/counts")
    storage.commit(spark, path)
    return path


def ingest_application_intake(spark: SparkSession, data_dir: str, out_table: str | None = None) -> DataFrame:
    """Typed new applications, one row per app_id, from the intake feed of ``data_dir``."""
    out = out_table or storage.fresh_dir(spark, "intake_typed")
    path = ingest_job(spark, table_path(data_dir, INTAKE), out)
    return spark.read.parquet(f"{path}/typed")


_STRIP = r"regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def _clean_sql(c: str) -> str:
    v = _STRIP.format(c=c)
    return f"CASE WHEN lower({v}) IN ('', 'na', 'null', 'n/a', '?') THEN NULL ELSE {v} END"


def _number_sql(c: str) -> str:
    v = _clean_sql(c)
    return (f"TRY_CAST(CASE WHEN regexp_full_match({v}, '[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+(\\.[0-9]+)?') "
            f"THEN replace({v}, ',', '') WHEN regexp_full_match({v}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN {v} END AS DOUBLE)")


def _int_sql(c: str, non_negative: bool) -> str:
    d = _number_sql(c)
    cond = f"{d} = floor({d}) AND abs({d}) <= 2147483647" + (f" AND {d} >= 0" if non_negative else "")
    return f"CASE WHEN {cond} THEN CAST({d} AS INTEGER) END"


def _time_sql(c: str) -> str:
    v = _clean_sql(c)
    text = (f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN replace({v}, 'T', ' ') "
            f"WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN {v} "
            f"WHEN regexp_full_match({v}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') "
            f"THEN substr({v}, 7, 4) || '-' || substr({v}, 4, 2) || '-' || substr({v}, 1, 2) || ' ' || substr({v}, 12, 5) || ':00' "
            f"END")
    return (f"CASE WHEN strftime(TRY_CAST({text} AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = {text} "
            f"THEN TRY_CAST({text} AS TIMESTAMP) END")


def _app_id_sql(c: str) -> str:
    v = _clean_sql(c)
    n = f"CASE WHEN regexp_full_match({v}, '[0-9]+') THEN TRY_CAST({v} AS BIGINT) END"
    return f"CASE WHEN {n} > 0 THEN {n} END"


def _ingest_sql() -> str:
    typed = {
        "app_id": _app_id_sql("app_id"), "intake_id": _clean_sql("intake_id"), "received_at": _time_sql("received_at"),
        "contract_type": f"lower({_clean_sql('contract_type')})", "gender": f"upper({_clean_sql('gender')})",
        "own_car": f"upper({_clean_sql('own_car')})", "children": _int_sql("children", True),
        "income": _number_sql("income"), "credit_amount": _number_sql("credit_amount"),
        "annuity": _number_sql("annuity"), "days_birth": _int_sql("days_birth", False),
        "days_employed": _int_sql("days_employed", False), "occupation": f"lower({_clean_sql('occupation')})",
        "ext_score_2": _number_sql("ext_score_2"), "ext_score_3": _number_sql("ext_score_3"),
        "employer_name": _clean_sql("employer_name"), "notes": _clean_sql("notes"),
    }
    cols = ", ".join(f"{e} AS {n}" for n, e in typed.items())
    names = ", ".join(typed)
    # Rows equal on both ordering fields: the larger remaining values win, NULL lowest.
    ties = ", ".join(f"{n} DESC NULLS LAST" for n in typed if n not in ("app_id", "received_at", "intake_id"))
    return f"""
WITH t AS (SELECT {cols} FROM application_intake),
v AS (SELECT * FROM t WHERE app_id IS NOT NULL AND received_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY received_at DESC, intake_id DESC,
       {ties}) AS rn FROM v)
SELECT {names} FROM r WHERE rn = 1
""".replace("{ties}", ties)


INGEST_APPLICATION_INTAKE_SQL = _ingest_sql()


def infer_intake_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """A type for each column of the raw intake feed, from all of its values."""
    return schema.infer_types(tables.load(spark, data_dir, INTAKE))


def _infer_sql() -> str:
    parts = []
    for c in INTAKE_COLUMNS:
        v = _STRIP.format(c=c)
        parts.append(
            f"SELECT '{c}' AS column_name, CASE WHEN count({c}) = 0 THEN 'string' "
            f"WHEN count_if(regexp_full_match({v}, '[+-]?[0-9]+') AND TRY_CAST({v} AS BIGINT) IS NOT NULL) = count({c}) "
            f"THEN 'bigint' WHEN count_if(regexp_full_match({v}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')) "
            f"= count({c}) THEN 'double' ELSE 'string' END AS inferred_type FROM application_intake")
    return "\nUNION ALL\n".join(parts)


INFER_INTAKE_TYPES_SQL = _infer_sql()


def infer_types_first_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quick guess: each column's type from its first non-null value by intake_id."""
    return schema.infer_types_first_value(tables.load(spark, data_dir, INTAKE), "intake_id")


INFER_TYPES_FIRST_VALUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CASE WHEN v IS NULL THEN 'string' WHEN contains(v, '.') THEN 'float' "
    f"WHEN regexp_full_match(v, '[0-9]+') THEN 'int' ELSE 'string' END AS inferred_type "
    f"FROM (SELECT arg_min({c}, intake_id) FILTER (WHERE {c} IS NOT NULL) AS v FROM application_intake)"
    for c in INTAKE_COLUMNS)

# A caller's SQL over the source tables: per class, applications and their history depth.
DEFAULT_TABLE_SQL = """
SELECT a.target,
       count(*) AS applications,
       avg(a.credit_amount) AS mean_credit,
       sum(coalesce(b.n, 0)) AS bureau_credits,
       sum(coalesce(m.n, 0)) AS bureau_months,
       sum(coalesce(p.n, 0)) AS prior_applications,
       sum(coalesce(s.n, 0)) AS pos_cash_months,
       sum(coalesce(c.n, 0)) AS card_months,
       sum(coalesce(r.n, 0)) AS installments,
       sum(coalesce(i.n, 0)) AS application_intake
FROM {applications} a
LEFT JOIN (SELECT app_id, count(*) AS n FROM {bureau_credits} GROUP BY app_id) b ON a.app_id = b.app_id
LEFT JOIN (SELECT app_id, count(*) AS n FROM {prior_applications} GROUP BY app_id) p ON a.app_id = p.app_id
LEFT JOIN (SELECT k.app_id, count(*) AS n FROM {bureau_months} h JOIN {bureau_credits} k ON h.bureau_id = k.bureau_id
           GROUP BY k.app_id) m ON a.app_id = m.app_id
LEFT JOIN (SELECT app_id, count(*) AS n FROM {pos_cash_months} GROUP BY app_id) s ON a.app_id = s.app_id
LEFT JOIN (SELECT app_id, count(*) AS n FROM {card_months} GROUP BY app_id) c ON a.app_id = c.app_id
LEFT JOIN (SELECT app_id, count(*) AS n FROM {installments} GROUP BY app_id) r ON a.app_id = r.app_id
LEFT JOIN (SELECT trim(app_id) AS app_id, count(*) AS n FROM {application_intake} GROUP BY trim(app_id)) i
       ON CAST(a.app_id AS STRING) = i.app_id
GROUP BY a.target
"""


def query_tables(spark: SparkSession, sql: str, named: dict[str, DataFrame]) -> DataFrame:
    """Run ``sql`` with ``{name}`` placeholders bound to DataFrames; no view is left behind."""
    return spark.sql(sql, **named)


def sql_over_tables(spark: SparkSession, data_dir: str, sql: str = DEFAULT_TABLE_SQL) -> DataFrame:
    """Expose every source table under its name and run a caller's SQL over them."""
    return query_tables(spark, sql, tables.load_many(spark, data_dir))


SQL_OVER_TABLES_SQL = DEFAULT_TABLE_SQL.replace("{", "").replace("}", "")


def load_csv_tables(spark: SparkSession, folders: dict[str, str], out_dir: str | None = None, line_breaks: bool = True) -> DataFrame:
    """Read comma-separated tables, type every column from all its values, write them typed.

    ``folders`` maps table names to the folders of their files; say ``line_breaks=False`` if no
    value holds any. Returns the type, rows and nulls of every column.
    """
    out = out_dir or storage.fresh_dir(spark, "source_tables")
    reports = []
    for name, folder in folders.items():
        text = csv.read_csv(spark, folder, line_breaks=line_breaks)
        report = schema.column_types(text, decimal=schema.DOUBLE_PATTERN)
        storage.write_version(schema.cast_types(text, report), f"{out}/{name}")
        reports.append(report.select(F.lit(name).alias("table_name"), "column_name", "inferred_type", "rows", "nulls"))
    return union_all(reports)
