"""Comma-separated files: read as all-text tables, write prepared tables.

Quotes inside values are doubled (RFC 4180), so values with commas, quotes or line
breaks survive a round trip, as does white space around them. An empty field is NULL and a
quoted empty field is an empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources.storage import write_version

CSV_OPTIONS = {"quote": '"', "escape": '"', "encoding": "UTF-8"}
# Without a marker that no text equals, Spark reads quoted empty texts as NULL.
READ_OPTIONS = dict(CSV_OPTIONS, nullValue="\u0001")
# Spark writes times to the millisecond by default; keep every microsecond.
WRITE_OPTIONS = dict(CSV_OPTIONS, ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                     timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def read_csv(spark: SparkSession, path: str, header: bool = True, schema=None, line_breaks: bool = True) -> DataFrame:
    """Every column as a string, named from the header line when ``header`` is true.

    No type inference runs (it would scan the files twice); type the result with
    ``riskframe.operators.schema.cast_types``. Pass a declared all-string ``schema`` to
    skip even the header probe. ``line_breaks`` says whether values may hold any: then one task
    reads a whole file, since a break in a file may lie inside quotes. Without them, large files
    are split over many tasks.
    """
    reader = spark.read.options(**READ_OPTIONS, multiLine=str(line_breaks).lower()).option("header", str(bool(header)).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write ``df`` to a new folder as CSV with a header line."""
    df.write.options(**WRITE_OPTIONS).option("header", str(bool(header)).lower()).mode("errorifexists").csv(path)


def write_table(df: DataFrame, table: str, fmt: str = "parquet", header: bool = True) -> str:
    """Write a new committed version of ``table`` (see ``riskframe.sources.storage``)."""
    options = dict(WRITE_OPTIONS, header=str(bool(header)).lower()) if fmt == "csv" else {}
    return write_version(df, table, fmt=fmt, **options)
