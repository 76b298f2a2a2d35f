"""Shared pieces of the streaming jobs: file sources and the two kinds of result table.

``append_table`` adds rows once and for good, through Spark's own file sink.
``current_table`` keeps the result of a stateful aggregation; after each micro-batch the whole
result becomes a new version of the table, and readers take the newest.

Which records were seen, and all running totals, are in Spark's state store, on the executors'
disks and in the checkpoint. A stopped job resumes from there without lost or doubled rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskframe.sources import storage
from riskframe.sources.tables import TABLE_SCHEMAS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A stream of the files in ``folder`` (optionally only those matching ``file_glob``).

    New files are picked up in order of arrival; ``max_files_per_trigger`` bounds the
    size of a micro-batch.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``<name>.parquet`` table of a data folder, read as a stream."""
    # As a pattern, the path may be one file or a folder of part files.
    return file_stream(spark, f"{data_dir}/{name}.parque[t]", TABLE_SCHEMAS[name],
                       max_files_per_trigger=max_files_per_trigger)


def _run(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has arrived, then stop.

    State that grows with the data belongs in RocksDB, not on the heap; the session's own
    setting is put back once the query has taken it over.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()


def append_table(rows: DataFrame, out_dir: str) -> DataFrame:
    """Append the stream's new rows to the table in ``out_dir`` and return all of it."""
    spark = rows.sparkSession
    _run(spark, rows.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/table"), f"{out_dir}/_checkpoint")
    return spark.read.schema(rows.schema).parquet(f"{out_dir}/table")


def current_table(totals: DataFrame, out_dir: str, finish: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Bring the table in ``out_dir`` up to date with a streaming aggregation and return it.

    ``finish`` turns the aggregation's groups into the table's rows.
    """
    spark, table = totals.sparkSession, f"{out_dir}/table"
    writer = totals.writeStream.outputMode("complete").foreachBatch(lambda groups, _: storage.write_version(finish(groups), table))
    _run(spark, writer, f"{out_dir}/_checkpoint")
    schema = finish(totals).schema
    if storage.latest_version(spark, table) is None:  # nothing has arrived yet
        return spark.createDataFrame([], schema)
    return storage.read_latest(spark, table, schema=schema)
