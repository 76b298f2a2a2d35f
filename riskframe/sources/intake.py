"""The raw intake feed of new applications: clean, validate, type and deduplicate.

The feed arrives as text. ``standardise`` trims values and maps the usual missing
markers to NULL; ``validate`` splits valid rows from rows to quarantine with a reason;
``type_intake`` parses numbers, times and categories by a fixed schema; and
``latest_per_application`` keeps one row per ``app_id``. Every step is a projection
or a partially aggregated ``groupBy``, so the same code runs on a batch or inside a
streaming micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.schema import strip
from riskframe.sources.tables import INTAKE_COLUMNS

# Text that stands for a missing value in the feed (compared case-insensitively).
MISSING_MARKERS = ("", "na", "null", "n/a", "?")

# Accepted forms of received_at.
TIME_FORMATS = ("yyyy-MM-ddTHH:mm:ss", "yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm")

INTAKE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in INTAKE_COLUMNS])

TYPED_SCHEMA = T.StructType([
    T.StructField("app_id", T.LongType()), T.StructField("intake_id", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("contract_type", T.StringType()),
    T.StructField("gender", T.StringType()), T.StructField("own_car", T.StringType()),
    T.StructField("children", T.IntegerType()), T.StructField("income", T.DoubleType()),
    T.StructField("credit_amount", T.DoubleType()), T.StructField("annuity", T.DoubleType()),
    T.StructField("days_birth", T.IntegerType()), T.StructField("days_employed", T.IntegerType()),
    T.StructField("occupation", T.StringType()), T.StructField("ext_score_2", T.DoubleType()),
    T.StructField("ext_score_3", T.DoubleType()), T.StructField("employer_name", T.StringType()),
    T.StructField("notes", T.StringType()),
])

DOUBLE_COLUMNS = ("income", "credit_amount", "annuity", "ext_score_2", "ext_score_3")
INT_COLUMNS = ("children", "days_birth", "days_employed")
LOWER_COLUMNS = ("contract_type", "occupation")
UPPER_COLUMNS = ("gender", "own_car")


def clean_text(c: Column) -> Column:
    """Trimmed text, NULL for an empty value or a missing marker."""
    v = strip(c)
    return F.when(~F.lower(v).isin(*MISSING_MARKERS), v)


def parse_number(c: Column, cleaned: bool = False) -> Column:
    """A double from plain (``135000``), decimal, exponent (``1.350e+05``) or
    comma-thousands (``135,000.00``) text; NULL when it is none of those."""
    v = c if cleaned else clean_text(c)
    thousands = v.rlike(r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?$")
    plain = v.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    text = F.when(thousands, F.regexp_replace(v, ",", "")).when(plain, v)
    return text.try_cast("double")


def parse_integer(d: Column, non_negative: bool = False) -> Column:
    """An integer from a parsed number (``parse_number``); NULL unless whole and in range."""
    ok = (d == F.floor(d)) & (F.abs(d) <= F.lit(2147483647.0))
    if non_negative:
        ok = ok & (d >= 0)
    return F.when(ok, d.cast("int"))


def parse_time(c: Column, cleaned: bool = False) -> Column:
    """A TIMESTAMP_NTZ from one of ``TIME_FORMATS``; NULL for anything else.

    Each form is matched exactly and rebuilt as ISO text before a ``try_cast``, so the
    result does not depend on the session time zone and impossible dates become NULL.
    """
    v = c if cleaned else clean_text(c)
    iso_t = F.regexp_extract(v, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})$", 0)
    iso = F.when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"), F.regexp_replace(iso_t, "T", " "))
    spaced = F.when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"), v)
    dmy = F.when(v.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"),
                 F.regexp_replace(v, r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})$", "$3-$2-$1 $4:00"))
    text = F.coalesce(iso, spaced, dmy)
    # A calendar check: the parsed value must print back as the same text.
    ts = text.try_cast("timestamp_ntz")
    return F.when(F.date_format(ts, "yyyy-MM-dd HH:mm:ss") == text, ts)


def parse_app_id(c: Column, cleaned: bool = False) -> Column:
    v = c if cleaned else clean_text(c)
    n = F.when(v.rlike(r"^[0-9]+$"), v.try_cast("bigint"))
    return F.when(n > 0, n)


def standardise(raw: DataFrame) -> DataFrame:
    """Every feed column trimmed, with missing markers turned into NULL, plus the raw row."""
    return raw.select(*[F.col(c).alias(f"__raw_{c}") for c in INTAKE_COLUMNS],
                      *[clean_text(F.col(c)).alias(c) for c in INTAKE_COLUMNS])


def tag(raw: DataFrame) -> DataFrame:
    """Standardised text plus the parsed key and time and a ``reason`` (NULL when valid).

    The raw values are kept beside the standardised ones (``__raw_<column>``) so that
    quarantined rows can be written unchanged.
    """
    clean = standardise(raw)
    keyed = clean.select("*", parse_app_id(F.col("app_id"), cleaned=True).alias("__app_id"),
                         parse_time(F.col("received_at"), cleaned=True).alias("__received_at"))
    bad_id, bad_time = F.col("__app_id").isNull(), F.col("__received_at").isNull()
    reason = (F.when(bad_id & bad_time, F.lit("bad app_id and received_at"))
              .when(bad_id, F.lit("bad app_id")).when(bad_time, F.lit("bad received_at")))
    return keyed.withColumn("reason", reason)


def split_tagged(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)`` from the output of ``tag``."""
    quarantine = tagged.where(F.col("reason").isNotNull()).select(
        *[F.col(f"__raw_{c}").alias(c) for c in INTAKE_COLUMNS], "reason")
    valid = tagged.where(F.col("reason").isNull()).drop("reason", *[f"__raw_{c}" for c in INTAKE_COLUMNS])
    return valid, quarantine


def validate(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``. Valid rows are standardised text with the parsed key and
    time; quarantined rows keep their raw columns plus ``reason``."""
    return split_tagged(tag(raw))


def type_intake(valid: DataFrame) -> DataFrame:
    """Typed columns by the fixed schema, from the output of ``validate``.

    Numbers are parsed once per column and whole-number checks read the parsed value,
    so no cleaning expression is evaluated twice.
    """
    numbers = valid.select(
        "*", *[parse_number(F.col(c), cleaned=True).alias(f"__num_{c}") for c in DOUBLE_COLUMNS + INT_COLUMNS])
    cols = {
        "app_id": F.col("__app_id"),
        "intake_id": F.col("intake_id"),
        "received_at": F.col("__received_at"),
        "employer_name": F.col("employer_name"),
        "notes": F.col("notes"),
    }
    for c in DOUBLE_COLUMNS:
        cols[c] = F.col(f"__num_{c}")
    for c in INT_COLUMNS:
        cols[c] = parse_integer(F.col(f"__num_{c}"), non_negative=(c == "children"))
    for c in LOWER_COLUMNS:
        cols[c] = F.lower(F.col(c))
    for c in UPPER_COLUMNS:
        cols[c] = F.upper(F.col(c))
    return numbers.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in TYPED_SCHEMA.fields])


def latest_per_application(typed: DataFrame) -> DataFrame:
    """One row per ``app_id``: the latest ``received_at``, then the greatest ``intake_id``.

    A ``max`` over a struct led by the ordering fields is an algebraic aggregate, so
    re-submissions of one id are combined map-side instead of sorted in one task.
    """
    rest = [f.name for f in TYPED_SCHEMA.fields if f.name not in ("app_id", "received_at", "intake_id")]
    best = typed.groupBy("app_id").agg(F.max(F.struct("received_at", "intake_id", *rest)).alias("b"))
    return best.select("app_id", *[F.col(f"b.{f.name}").alias(f.name) for f in TYPED_SCHEMA.fields
                                   if f.name != "app_id"]).select(*[f.name for f in TYPED_SCHEMA.fields])


def ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(typed, quarantine)`` for a raw all-text intake frame."""
    valid, quarantine = validate(raw)
    return latest_per_application(type_intake(valid)), quarantine
