"""Streaming validation of the intake feed, with the same final table as the batch ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources import intake, storage
from riskframe.streaming.common import append_table, current_table, table_stream


def quarantined(source: DataFrame, out_dir: str) -> DataFrame:
    """Invalid rows with a reason, appended as they arrive."""
    return append_table(intake.validate(source)[1], out_dir)


def typed_applications(source: DataFrame, out_dir: str) -> DataFrame:
    """The latest valid row per ``app_id``, typed; it depends neither on arrival order nor on batch sizes."""
    return current_table(intake.latest_per_application(intake.type_intake(intake.validate(source)[0])), out_dir)


def stream_intake_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed intake table after the whole feed has arrived."""
    out = out_dir or storage.fresh_dir(spark, "intake_stream")
    source = table_stream(spark, data_dir, "application_intake")
    quarantined(source, f"{out}/quarantine")
    return typed_applications(source, f"{out}/typed")
