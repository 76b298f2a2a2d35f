"""Small hand-built inputs with known answers, one per operator behaviour."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from riskframe.operators import (distributions, evaluation, missing, outliers, profile, quantiles,
                                 sampling, schema)


def _rows(df, order=None):
    if order:
        df = df.orderBy(*order)
    return [r.asDict() for r in df.collect()]


# --- type inference -------------------------------------------------------------------

TYPE_CASES = [
    (["1", "2"], "bigint", "int"),
    (["1.5", "2"], "double", "float"),
    (["1", "2.5"], "double", "int"),
    (["-5", "-7"], "bigint", "string"),
    (["1e5", "2e5"], "double", "string"),
    (["St. Ives", "York"], "string", "float"),
    (["3000000000", "1"], "bigint", "int"),
    ([None, None], "string", "string"),
]


@pytest.mark.parametrize("values,all_values,first_value", TYPE_CASES)
def test_type_inference(spark, values, all_values, first_value):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "o int, c string")
    got = {r["column_name"]: r["inferred_type"] for r in schema.infer_types(df, ["c"]).collect()}
    assert got["c"] == all_values
    first = {r["column_name"]: r["inferred_type"] for r in schema.infer_types_first_value(df, "o", ["c"]).collect()}
    assert first["c"] == first_value


def test_white_space_and_empty_values(spark):
    df = spark.createDataFrame([(" 12 ",), ("\t7",), ("",)], "c string")
    assert schema.infer_types(df).first()["inferred_type"] == "string"
    df2 = spark.createDataFrame([(" 12 ",), ("\t7",), (None,)], "c string")
    assert schema.infer_types(df2).first()["inferred_type"] == "bigint"
    assert [r["c"] for r in schema.cast_types(df2).orderBy("c").collect()] == [None, 7, 12]


# --- outliers ---------------------------------------------------------------------------

@pytest.fixture()
def five_rows(spark):
    return spark.createDataFrame([(1, 1.0, 1.0), (2, 2.0, 2.0), (3, 3.0, 3.0), (4, 4.0, 10.0), (5, 100.0, 20.0)],
                                 "id int, x double, y double")


def test_sequential_fences_depend_on_order(five_rows):
    kept, report = outliers.filter_outliers(five_rows, ["x", "y"], sequential=True)
    assert sorted(r["id"] for r in kept.collect()) == [1, 2, 3]
    fences = {r["column_name"]: (r["lower_fence"], r["upper_fence"]) for r in report.collect()}
    assert fences["x"] == pytest.approx((-1.0, 7.0))
    assert fences["y"] == pytest.approx((-2.75, 9.25))
    kept_yx, _ = outliers.filter_outliers(five_rows, ["y", "x"], sequential=True)
    assert sorted(r["id"] for r in kept_yx.collect()) == [1, 2, 3, 4]


def test_one_pass_fences(five_rows):
    kept, report = outliers.filter_outliers(five_rows, ["x", "y"], sequential=False)
    assert sorted(r["id"] for r in kept.collect()) == [1, 2, 3, 4]
    fences = {r["column_name"]: (r["lower_fence"], r["upper_fence"]) for r in report.collect()}
    assert fences["y"] == pytest.approx((-10.0, 22.0))


def test_zero_iqr_keeps_only_the_common_value(spark):
    df = spark.createDataFrame([(0.0,), (0.0,), (0.0,), (0.0,), (1.0,), (None,)], "v double")
    kept, _ = outliers.filter_outliers(df, ["v"])
    assert sorted(r["v"] for r in kept.collect()) == [0.0] * 4
    kept_nulls, _ = outliers.filter_outliers(df, ["v"], keep_nulls=True)
    assert kept_nulls.count() == 5


def test_exact_quantiles_match_pandas_over_many_passes(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.lognormal(0, 2, 3000), 3)
    groups = rng.integers(0, 3, 3000)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, vals)], "g int, v double")
    got = quantiles.exact_quantiles(df, ["v"], [0.1, 0.25, 0.5, 0.75, 0.99], by=["g"], buckets=4, direct_limit=8)
    pdf = pd.DataFrame({"g": groups, "v": vals})
    for r in got.collect():
        expect = pdf[pdf.g == r["g"]]["v"].quantile(r["p"])
        assert r["value"] == pytest.approx(expect, rel=1e-12)


def test_box_summary_whiskers(five_rows):
    box = {r["column_name"]: r for r in outliers.box_summary(five_rows, None, ["x"]).collect()}
    x = box["x"]
    assert (x["q1"], x["median"], x["q3"]) == (2.0, 3.0, 4.0)
    assert (x["whisker_low"], x["whisker_high"], x["outliers"]) == (1.0, 4.0, 1)


# --- missing values -------------------------------------------------------------------

@pytest.fixture()
def nulls_table(spark):
    rows = [(1, 0, 1.0, 1, "a", 1.0, 1.0), (2, 0, 3.0, 1, "a", 3.0, 2.0), (3, 0, None, 4, "b", None, 3.0),
            (4, 0, 2.0, None, None, None, 4.0), (5, 1, 10.0, 7, None, 5.0, None), (6, 1, None, 7, None, 5.0, None),
            (7, 1, 20.0, None, None, 5.0, None), (8, 1, 30.0, 9, "c", 5.0, 8.0)]
    return spark.createDataFrame(rows, "id int, label int, f double, k int, s string, half double, sparse double")


def test_null_gaps_and_sparse_drop(nulls_table):
    gaps = {r["column_name"]: r for r in profile.null_gap_by_class(nulls_table, "label", exclude=("id",)).collect()}
    assert (gaps["f"]["null_pct_0"], gaps["f"]["null_pct_1"]) == (25.0, 25.0)
    assert (gaps["half"]["null_pct_0"], gaps["half"]["null_pct_1"]) == (50.0, 0.0)
    assert (gaps["sparse"]["null_pct_0"], gaps["sparse"]["null_pct_1"], gaps["sparse"]["gap"]) == (0.0, 75.0, 75.0)
    decided = {r["column_name"]: r["dropped"] for r in
               missing.drop_sparse_columns(nulls_table, "label", exclude=("id",)).collect()}
    assert decided == {"f": False, "k": False, "half": False, "sparse": True}


def test_clean_nulls_by_class(nulls_table):
    report, cleaned = missing.clean_nulls(nulls_table, "label", exclude=("id",))
    assert "sparse" not in cleaned.columns
    rows = {r["id"]: r for r in cleaned.collect()}
    assert rows[3]["f"] == 2.0 and rows[6]["f"] == 20.0
    assert rows[3]["half"] == 2.0 and rows[4]["half"] == 2.0
    assert rows[4]["k"] == 1 and rows[7]["k"] == 7
    assert rows[4]["s"] == "a" and rows[5]["s"] == "c"
    assert cleaned.count() == 8
    actions = {(r["column_name"], r["label"]): r["action"] for r in report.collect()}
    assert actions[("sparse", 0)] == "drop" and actions[("f", 1)] == "mean" and actions[("k", 0)] == "mode"


def test_mode_with_null_competing(nulls_table):
    best = {r["column_name"]: (r["value"], r["n"]) for r in profile.most_frequent(nulls_table, ["s", "k"]).collect()}
    assert best["s"] == (None, 4)
    assert best["k"] == ("1", 2)


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(0, float("nan")), (0, 4.0), (0, None), (1, 1.0)], "label int, v double")
    prof = {r["column_name"]: r for r in profile.null_profile(df, ["v"]).collect()}
    assert prof["v"]["nulls"] == 2
    filled = missing.impute_mean(df, "label", ["v"])
    assert sorted(r["v"] for r in filled.collect()) == [1.0, 4.0, 4.0, 4.0]


# --- correlation and pruning -----------------------------------------------------------


PRUNE_GRAPHS = [
    ([("A", "B")], ["B"], ["B"]),
    ([("A", "B"), ("B", "C")], ["B"], ["B"]),
    ([("A", "B"), ("A", "C")], ["A", "B"], ["B", "C"]),
    ([("A", "B"), ("A", "C"), ("B", "C")], ["A", "B"], ["B", "C"]),
    ([("A", "B"), ("B", "C"), ("B", "D"), ("C", "D")], ["B"], ["B", "D"]),
]


PHIK_TABLES = [
    ([[25, 25], [25, 25]], 0.0, 0.0),
    ([[30, 20], [20, 30]], 4.0, 0.2700),
    ([[40, 10], [10, 40]], 36.0, 0.8040),
    ([[50, 0], [0, 50]], 100.0, 1.0),
    ([[30, 10, 0], [10, 20, 30]], 40.972222, 0.4003),
]


def _expand(table):
    rows = []
    for i, row in enumerate(table):
        for j, count in enumerate(row):
            rows += [(f"a{i}", f"b{j}")] * count
    return rows


# --- distributions ------------------------------------------------------------------------

def test_histogram_counts_sum_to_values(spark):
    rng = np.random.default_rng(1)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(rng.integers(0, 2, 800), rng.gamma(2, 3, 800))],
                               "label int, v double")
    hist = distributions.histogram(df, "label", ["v"])
    totals = {r["label"]: r["n"] for r in hist.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    sizes = {r["label"]: r["count"] for r in df.groupBy("label").count().collect()}
    assert totals == sizes
    bins = hist.where("label = 0").orderBy("bin").collect()
    assert bins[0]["lo"] == pytest.approx(df.where("label = 0").agg(F.min("v")).first()[0])


def test_density_integrates_to_about_one(spark):
    rng = np.random.default_rng(2)
    df = spark.createDataFrame([(0, float(v)) for v in rng.normal(size=400)], "label int, v double")
    pts = distributions.density(df, "label", ["v"]).orderBy("point").collect()
    xs = np.array([p["x"] for p in pts])
    ys = np.array([p["density"] for p in pts])
    assert len(pts) == 200
    assert 0.8 < float(np.sum((ys[1:] + ys[:-1]) / 2 * np.diff(xs))) < 1.01


# --- scores -------------------------------------------------------------------------------

@pytest.fixture()
def scores(spark):
    return spark.createDataFrame([(1, 0.9), (0, 0.6), (1, 0.6), (0, 0.3), (1, 0.15), (0, 0.1), (0, 0.05)],
                                 "label int, score double")


def test_auc_with_ties(scores):
    assert evaluation.roc_auc(scores, "label", "score").first()["auc"] == pytest.approx(19 / 24)


def test_roc_monotone(scores):
    pts = evaluation.roc_curve(scores, "label", "score").orderBy(F.col("threshold").desc()).collect()
    assert all(a["tpr"] <= b["tpr"] and a["fpr"] <= b["fpr"] for a, b in zip(pts, pts[1:]))
    assert (pts[-1]["tpr"], pts[-1]["fpr"]) == (1.0, 1.0)


def test_sweep_and_choice(scores):
    sweep = evaluation.threshold_sweep(scores, "label", "score", [0.15, 0.5])
    at = {r["threshold"]: r for r in sweep.collect()}
    r = at[0.15]
    assert (r["tp"], r["fp"], r["tn"], r["fn"]) == (3, 2, 2, 0)
    assert (r["precision"], r["recall"], r["f1"]) == pytest.approx((0.6, 1.0, 0.75))
    grid = sorted({row["score"] for row in scores.collect()})
    best = evaluation.choose_threshold(evaluation.threshold_sweep(scores, "label", "score", grid)).first()
    assert best["threshold"] == 0.15 and best["f1"] == pytest.approx(0.75)


def test_confusion_matrix(scores):
    decided = evaluation.classify(scores, "score", 0.15)
    cm = evaluation.confusion_matrix(decided, "label", "decision").first()
    assert (cm["tn"], cm["fp"], cm["fn"], cm["tp"]) == (2, 2, 0, 3)


# --- sampling -------------------------------------------------------------------------------

def test_splits_are_repeatable_and_disjoint(spark):
    df = spark.range(5000).withColumnRenamed("id", "key")
    a = sampling.assign_splits(df, "key", seed=3)
    b = sampling.assign_splits(df.repartition(7), "key", seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    n_test = a.where("split = 'test'").count()
    assert abs(n_test - 1000) < 4 * math.sqrt(0.16 * 5000)
    assert a.where("split = 'test' AND fold IS NOT NULL").count() == 0


def test_oversample_balances(spark):
    df = spark.range(3000).select(F.col("id").alias("key"), (F.col("id") % 10 == 0).cast("int").alias("label"))
    out = sampling.oversample(df, "label", "key", seed=1)
    sizes = {r["label"]: r["count"] for r in out.groupBy("label").count().collect()}
    assert sizes[0] == 2700
    assert abs(sizes[1] - 2700) < 4 * math.sqrt(300)
    assert out.where("label = 0 AND copy <> 1").count() == 0


def test_sample_per_class_returns_small_class_whole(spark):
    df = spark.range(2000).select(F.col("id").alias("key"), (F.col("id") < 150).cast("int").alias("label"))
    got = sampling.sample_per_class(df, "label", "key", n=200, seed=0)
    sizes = {r["label"]: r["count"] for r in got.groupBy("label").count().collect()}
    assert sizes[1] == 150
    assert abs(sizes[0] - 200) < 4 * math.sqrt(200)
