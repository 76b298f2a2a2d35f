"""Queries whose output is not fixed exactly, checked against their stated bounds."""

import math

import pandas as pd

import pytest
from pyspark.sql import functions as F

from riskframe.plans import cleaning, history, modeling, profiling
from riskframe.plans.columns import APPLICATION_NUMERIC
from riskframe.sources.tables import HISTORY_TABLES


def _rank_ok(values, v, p, tol=0.01):
    """Whether ``v`` has a rank within ``tol * n`` of ``p * n`` among ``values``."""
    values = sorted(values)
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below - tol * n <= p * n <= at_or_below + tol * n


def test_approx_distinct_counts_within_five_percent(spark, sf001):
    got = {(r["table_name"], r["column_name"]): r["n_distinct_approx"]
           for r in history.approx_distinct_counts(spark, sf001).collect()}
    for table in HISTORY_TABLES:
        df = spark.read.parquet(f"{sf001}/{table}.parquet")
        for col in [c for c in df.columns if c in ("app_id", "bureau_id", "prev_id")]:
            exact = df.agg(F.count_distinct(col)).first()[0]
            assert abs(got[(table, col)] - exact) <= 0.05 * exact


def test_approx_fences_have_close_ranks(spark, sf001):
    apps = spark.read.parquet(f"{sf001}/applications.parquet").toPandas()
    for r in cleaning.approx_outlier_fences(spark, sf001).collect():
        vals = apps[apps.target == r["target"]][r["column_name"]].dropna().tolist()
        assert _rank_ok(vals, r["q1"], 0.25) and _rank_ok(vals, r["q3"], 0.75)
        iqr = r["q3"] - r["q1"]
        assert r["lower_fence"] == pytest.approx(r["q1"] - 1.5 * iqr)
    assert {r["column_name"] for r in cleaning.approx_outlier_fences(spark, sf001).collect()} == set(APPLICATION_NUMERIC)


def test_approx_delay_deciles(spark, sf001):
    inst = spark.read.parquet(f"{sf001}/installments.parquet").distinct()
    apps = spark.read.parquet(f"{sf001}/applications.parquet").select("app_id", "target")
    delays = (inst.join(apps, "app_id").where(F.col("days_paid").isNotNull())
              .select("target", (F.col("days_paid") - F.col("days_due")).alias("d")).toPandas())
    rows = history.approx_delay_quantiles(spark, sf001).collect()
    assert sorted((r["target"], r["decile"]) for r in rows) == sorted((t, d) for t in (0, 1) for d in range(1, 10))
    for r in rows:
        assert _rank_ok(delays[delays.target == r["target"]]["d"].tolist(), r["value"], r["decile"] / 10)


def test_assign_splits_bounds(spark, sf001):
    splits = modeling.assign_splits(spark, sf001)
    n = splits.count()
    test = splits.where("split = 'test'").count()
    assert abs(test - 0.2 * n) <= 4 * math.sqrt(0.16 * n)
    folds = {r["fold"]: r["count"] for r in splits.where("split = 'train'").groupBy("fold").count().collect()}
    assert set(folds) == {0, 1, 2}
    assert all(abs(c - (n - test) / 3) <= 4 * math.sqrt(2 * n / 9) for c in folds.values())
    assert splits.where("split = 'test' AND fold IS NOT NULL").count() == 0
    assert splits.select("app_id").distinct().count() == n


def test_oversample_bounds(spark, sf001):
    out = modeling.oversample_minority(spark, sf001)
    sizes = {r["target"]: r["count"] for r in out.groupBy("target").count().collect()}
    apps = spark.read.parquet(f"{sf001}/applications.parquet").where(F.col("app_id") % 5 != 0)
    base = {r["target"]: r["count"] for r in apps.groupBy("target").count().collect()}
    big, small = max(base, key=base.get), min(base, key=base.get)
    assert sizes[big] == base[big]
    assert abs(sizes[small] - base[big]) <= 4 * math.sqrt(base[small])
    assert out.where("copy < 1").count() == 0
    assert out.select("app_id", "copy").distinct().count() == out.count()


def test_sample_per_class_bounds(spark, sf001):
    got = profiling.sample_per_class(spark, sf001)
    again = profiling.sample_per_class(spark, sf001)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, again.collect()))
    apps = spark.read.parquet(f"{sf001}/applications.parquet")
    sizes = {r["target"]: r["count"] for r in apps.groupBy("target").count().collect()}
    kept = {r["target"]: r["count"] for r in got.groupBy("target").count().collect()}
    for cls, size in sizes.items():
        if size <= 200:
            assert kept[cls] == size
        else:
            assert abs(kept[cls] - 200) <= 4 * math.sqrt(200 * (1 - 200 / size))


def test_evaluation_report_is_consistent(spark, sf001):
    sweep = modeling.evaluate_model_scores(spark, sf001).orderBy("threshold").collect()
    apps = spark.read.parquet(f"{sf001}/applications.parquet").where(F.col("app_id") % 5 == 0)
    rows, positives = apps.count(), apps.where("target = 1").count()
    assert [r["threshold"] for r in sweep] == pytest.approx([round(0.05 * i, 2) for i in range(1, 20)])
    for r in sweep:
        assert r["tp"] + r["fp"] + r["tn"] + r["fn"] == rows
        assert r["tp"] + r["fn"] == positives
    recalls = [r["recall"] for r in sweep if r["recall"] is not None]
    assert all(a >= b for a, b in zip(recalls, recalls[1:]))


def test_score_drift_covers_every_scored_application(spark, sf001):
    drift = modeling.score_drift_by_day(spark, sf001).collect()
    scored = modeling.score_new_applications(spark, sf001)
    assert sum(r["applications"] for r in drift) == scored.count()
    assert all(0.0 <= r["declined_share"] <= 1.0 and 0.0 <= r["mean_probability"] <= 1.0 for r in drift)
    assert scored.where("probability < 0 OR probability > 1 OR decision <> CAST(probability >= 0.15 AS INT)").count() == 0


def test_intake_psi_matches_a_direct_computation(spark, sf001):
    import numpy as np

    from riskframe.plans.intake import ingest_application_intake

    got = {r["column_name"]: r["psi"] for r in modeling.intake_psi_by_column(spark, sf001).collect()}
    apps = spark.read.parquet(f"{sf001}/applications.parquet").toPandas()
    intake = ingest_application_intake(spark, sf001).toPandas()

    def psi(expected, actual):
        keys = set(expected) | set(actual)
        e = expected.value_counts(normalize=True)
        a = actual.value_counts(normalize=True)
        total = 0.0
        for k in keys:
            ek, ak = max(e.get(k, 0.0), 1e-4), max(a.get(k, 0.0), 1e-4)
            total += (ak - ek) * np.log(ak / ek)
        return total

    cuts = sorted(set(apps["income"].dropna().quantile([i / 10 for i in range(1, 10)]).tolist()))

    def bucket(s):
        return s.map(lambda v: "missing" if pd.isna(v) else str(sum(c < v for c in cuts)))

    assert got["income"] == pytest.approx(psi(bucket(apps["income"]), bucket(intake["income"])), rel=1e-9)

    def category(s):
        return s.map(lambda v: "__missing__" if v is None or pd.isna(v) else str(v).strip().lower())

    assert got["gender"] == pytest.approx(psi(category(apps["gender"]), category(intake["gender"])), rel=1e-9)
    assert all(v >= 0 for v in got.values())
