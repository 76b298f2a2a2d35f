"""Properties: work does not grow per column, partitioning changes nothing, filters subset."""

import uuid

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskframe.operators import missing, outliers, profile, quantiles


def _jobs_for(spark, action):
    tracker = spark.sparkContext.statusTracker()
    group = f"count-{uuid.uuid4().hex}"
    spark.sparkContext.setJobGroup(group, "counting jobs")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(tracker.getJobIdsForGroup(group))


@pytest.fixture(scope="module")
def wide(spark):
    cols = [F.when(F.col("id") % (i + 3) == 0, None).otherwise(F.col("id") * (i + 1) % 17).cast("double").alias(f"c{i}")
            for i in range(24)]
    df = spark.range(3000).select((F.col("id") % 2).cast("int").alias("label"), *cols).persist()
    df.count()
    return df


def test_null_profile_jobs_do_not_grow_with_columns(spark, wide):
    few = _jobs_for(spark, lambda: profile.null_gap_by_class(wide, "label", [f"c{i}" for i in range(3)]).collect())
    many = _jobs_for(spark, lambda: profile.null_gap_by_class(wide, "label", [f"c{i}" for i in range(24)]).collect())
    assert many == few


def test_outlier_filter_returns_a_subset(spark, wide):
    kept, _ = outliers.filter_outliers(wide, ["c0", "c1"], "label", keep_nulls=True)
    assert kept.exceptAll(wide).count() == 0
    assert kept.count() <= wide.count()


def test_imputation_leaves_present_values_alone(spark, wide):
    filled = missing.impute_mean(wide, "label", ["c0", "c1"])
    joined = wide.select("c0").withColumn("i", F.monotonically_increasing_id())
    got = filled.select(F.col("c0").alias("f0")).withColumn("i", F.monotonically_increasing_id())
    both = joined.join(got, "i")
    assert both.where(F.col("c0").isNotNull() & (F.col("c0") != F.col("f0"))).count() == 0
    assert filled.where(F.col("c0").isNull()).count() == 0


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=60),
       st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.9, 1.0]))
def test_exact_quantile_matches_pandas(spark, values, p):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    present = [v for v in values if v is not None]
    got = quantiles.exact_quantiles(df, ["v"], [p], buckets=4, direct_limit=4).collect()
    if not present:
        assert got == []
        return
    expect = pd.Series(present).quantile(p)
    assert got[0]["value"] == pytest.approx(expect, rel=1e-9, abs=1e-9)
    assert got[0]["n"] == len(present)
