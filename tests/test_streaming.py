"""Streaming jobs over several micro-batches, stopped and resumed from their checkpoints."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from riskframe.operators import rollups
from riskframe.plans.intake import INGEST_APPLICATION_INTAKE_SQL
from riskframe.sources import intake
from riskframe.sources.tables import TABLE_SCHEMAS
from riskframe.streaming import cards, installments, intake_stream
from riskframe.streaming.common import file_stream


def _feed(spark, table_path, order_col, parts, folder):
    """Write a table into ``parts`` files in arrival order, one write per file, so the
    files land in that order (test data is small, so one ordered pass is fine here)."""
    from pyspark.sql import Window

    df = spark.read.parquet(table_path)
    n = df.count()
    ranked = df.withColumn("__o", F.row_number().over(Window.orderBy(order_col, *df.columns)) - 1)
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        part_dir = os.path.join(folder, f"part{i}")
        ranked.where((F.col("__o") >= lo) & (F.col("__o") < hi)).drop("__o").coalesce(1).write.parquet(part_dir)
        produced = [f for f in os.listdir(part_dir) if f.endswith(".parquet")]
        os.rename(os.path.join(part_dir, produced[0]), os.path.join(folder, f"feed-{i}.parquet"))


@pytest.fixture(scope="module")
def feeds(spark, sf001):
    root = tempfile.mkdtemp(prefix="feeds-")
    inst = os.path.join(root, "installments")
    os.makedirs(inst)
    _feed(spark, os.path.join(sf001, "installments.parquet"), "recorded_at", 4, inst)
    return root


def _stream(spark, folder, name):
    return file_stream(spark, folder, TABLE_SCHEMAS[name], file_glob="feed-*.parquet", max_files_per_trigger=1)


JOBS = [
    (installments.distinct_records, installments.STREAM_INSTALLMENT_DEDUP_SQL),
    (installments.daily_totals, installments.STREAM_DAILY_REPAYMENTS_SQL),
    (installments.late_arrivals, installments.STREAM_LATE_ARRIVALS_SQL),
    (installments.client_state, installments.STREAM_CLIENT_REPAYMENT_STATE_SQL),
    (installments.merged_instalments, installments.INSTALLMENT_SCHEDULE_MERGE_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_resume_without_loss_or_doubles(spark, sf001, feeds, tmp_path, job, sql):
    """The second half of the feed arrives after a stop; the third run finds nothing new."""
    src = os.path.join(feeds, "installments")
    files = sorted(os.path.join(src, f) for f in os.listdir(src) if f.startswith("feed-"))
    live, out = tmp_path / "live", str(tmp_path / "out")
    live.mkdir()
    for part in (files[:2], files[2:], []):
        for f in part:
            os.link(f, live / os.path.basename(f))
        got = job(_stream(spark, str(live), "installments"), out)
    assert_matches(got, sf001, sql)


def test_a_feed_without_files_gives_an_empty_table(spark, tmp_path):
    (tmp_path / "none").mkdir()
    source = _stream(spark, str(tmp_path / "none"), "installments")
    assert installments.client_state(source, str(tmp_path / "out")).count() == 0


def test_card_alerts_are_raised_once_and_move_to_earlier_months(spark, sf001, tmp_path):
    folder = tmp_path / "cards"
    folder.mkdir()
    months = spark.read.parquet(f"{sf001}/card_months.parquet").withColumn("dpd", F.col("dpd") + 31)  # every month is late
    months.write.parquet(str(tmp_path / "late"))
    _feed(spark, str(tmp_path / "late"), F.desc("months_balance"), 3, str(folder))
    source = _stream(spark, str(folder), "card_months")
    feed = cards.alert_feed(source, str(tmp_path / "feed"))
    current = cards.alerts(source, str(tmp_path / "current"))
    earliest = months.groupBy("prev_id").agg(F.min("months_balance").alias("months_balance"))
    assert sorted(current.select("prev_id", "months_balance").collect()) == sorted(earliest.collect())
    assert feed.count() == feed.select("prev_id").distinct().count() == earliest.count()
    first = {r["prev_id"]: r["months_balance"] for r in feed.collect()}
    assert any(r["months_balance"] < first[r["prev_id"]] for r in current.collect())


def test_intake_stream_equals_batch_ingest(spark, sf001, tmp_path):
    folder = tmp_path / "intake"
    folder.mkdir()
    _feed(spark, os.path.join(sf001, "application_intake.parquet"), "intake_id", 3, str(folder))
    source = _stream(spark, str(folder), "application_intake")
    assert_matches(intake_stream.typed_applications(source, str(tmp_path / "typed")), sf001, INGEST_APPLICATION_INTAKE_SQL)
    # Rows without an application id, made up for the test, go to quarantine and nowhere else.
    spark.read.parquet(f"{sf001}/application_intake.parquet").limit(7).withColumn("app_id", F.lit(" ")).coalesce(1).write.parquet(str(tmp_path / "bad"))
    name = next(f for f in os.listdir(tmp_path / "bad") if f.endswith(".parquet"))
    os.link(tmp_path / "bad" / name, folder / "feed-9.parquet")
    assert_matches(intake_stream.typed_applications(source, str(tmp_path / "typed")), sf001, INGEST_APPLICATION_INTAKE_SQL)
    invalid = intake.validate(spark.read.parquet(f"{sf001}/application_intake.parquet"))[1].count()
    assert intake_stream.quarantined(source, str(tmp_path / "quarantine")).count() == invalid + 7


def test_records_far_behind_the_newest_are_kept(spark, sf001, tmp_path):
    folder = tmp_path / "installments"
    folder.mkdir()
    _feed(spark, os.path.join(sf001, "installments.parquet"), F.desc("recorded_at"), 4, str(folder))
    got = installments.distinct_records(_stream(spark, str(folder), "installments"), str(tmp_path / "out"))
    assert_matches(got, sf001, installments.STREAM_INSTALLMENT_DEDUP_SQL)


def _records(spark, rows):
    schema = spark.createDataFrame([], TABLE_SCHEMAS["installments"]).schema
    at = dt.datetime(2024, 5, 1)
    base = {"prev_id": 7, "app_id": 1, "instalment_version": 1.0, "instalment_number": 1, "days_due": -9.0, "days_paid": -9.0,
            "amt_due": 30.0, "amt_paid": 1.0, "paid_at": at, "recorded_at": at}
    return spark.createDataFrame([tuple({**base, **r}[f.name] for f in schema.fields) for r in rows], schema)


def test_a_later_version_replaces_all_payments_of_an_earlier_one(spark, tmp_path):
    folder = tmp_path / "live"
    folder.mkdir()
    steps = [([{"amt_paid": 10.0}, {"amt_paid": 10.0}, {"instalment_version": None, "amt_paid": 99.0}], 10.0, 1.0),
             ([{"amt_paid": 5.0}], 15.0, 1.0), ([{"instalment_version": 2.0, "amt_paid": 2.5}], 2.5, 2.0), ([{"amt_paid": 4.0}], 2.5, 2.0)]
    for i, (rows, total, version) in enumerate(steps):
        _records(spark, rows).coalesce(1).write.parquet(str(tmp_path / f"{i}"))
        name = next(f for f in os.listdir(tmp_path / f"{i}") if f.endswith(".parquet"))
        os.link(tmp_path / f"{i}" / name, folder / f"feed-{i}.parquet")
        got = installments.merged_instalments(_stream(spark, str(folder), "installments"), str(tmp_path / "out")).collect()
        assert [(r["paid_total"], r["version"]) for r in got] == [(total, version)]


def test_merging_the_merged_table_again_changes_nothing(spark, sf0001):
    records = spark.read.parquet(f"{sf0001}/installments.parquet").unionByName(_records(spark, [{"instalment_version": None, "prev_id": -1}]))
    merged = rollups.latest_versions(rollups.instalment_versions(records.dropDuplicates())).persist()
    again = rollups.latest_versions(rollups.instalment_versions(rollups.merged_as_records(merged)))
    assert merged.where("prev_id = -1").count() == 1
    assert merged.exceptAll(again).count() == 0 and again.exceptAll(merged).count() == 0


STREAMS = [
    (installments.stream_installment_dedup, installments.STREAM_INSTALLMENT_DEDUP_SQL),
    (installments.stream_daily_repayments, installments.STREAM_DAILY_REPAYMENTS_SQL),
    (installments.stream_late_arrivals, installments.STREAM_LATE_ARRIVALS_SQL),
    (installments.stream_client_repayment_state, installments.STREAM_CLIENT_REPAYMENT_STATE_SQL),
    (installments.installment_schedule_merge, installments.INSTALLMENT_SCHEDULE_MERGE_SQL),
    (cards.stream_card_delinquency_alerts, cards.STREAM_CARD_DELINQUENCY_ALERTS_SQL),
    (intake_stream.stream_intake_validation, INGEST_APPLICATION_INTAKE_SQL),
]


@pytest.fixture(scope="module")
def foldered(spark, sf0001, tmp_path_factory):
    """The streamed tables as folders of part files."""
    root = tmp_path_factory.mktemp("foldered")
    for name in ("installments", "card_months", "application_intake"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("job, sql", STREAMS, ids=lambda x: getattr(x, "__name__", ""))
def test_streams_read_tables_stored_as_folders(spark, sf0001, foldered, job, sql):
    assert_matches(job(spark, foldered), sf0001, sql)
