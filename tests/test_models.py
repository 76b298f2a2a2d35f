"""Model pipelines on a planted signal: held-out AUC clears a floor, nothing leaks."""

import pytest
from pyspark.sql import functions as F

from riskframe.functions.columns import uniform
from riskframe.operators import evaluation, modeling, sampling
from riskframe.plans.modeling import modelling_table


@pytest.fixture(scope="module")
def planted(spark):
    # Synthetic rows made up for the test: the label depends on x through a logistic
    # link, z is noise, and about a tenth of x is missing.
    df = spark.range(4000).select(F.col("id").alias("key"))
    x = (uniform("x", F.col("key")) - 0.5) * 6
    z = uniform("z", F.col("key"))
    p = 1 / (1 + F.exp(-(x * 1.5 - 2)))
    df = df.select("key", F.when(uniform("miss", F.col("key")) > 0.1, x).alias("x"), z.alias("z"),
                   (uniform("y", F.col("key")) < p).cast("int").alias("label"))
    return df.withColumns({"split": F.when(F.col("key") % 5 == 0, "test").otherwise("train"),
                           "fold": F.floor(uniform("fold", F.col("key")) * 3).cast("int")}).persist()


def _test_auc(model, df, cols):
    pred = modeling.predict(model, df.where("split = 'test'"), cols, keep=["label"])
    return evaluation.roc_auc(pred, "label", "probability").first()["auc"]


def test_logistic_clears_floor(planted):
    train = planted.where("split = 'train'")
    model = modeling.fit(modeling.logistic_pipeline(["x", "z"], "label", maxIter=30), train, ["x", "z"], "label")
    assert _test_auc(model, planted, ["x", "z"]) > 0.65


def test_boosted_trees_clear_floor(planted):
    train = planted.where("split = 'train'")
    model = modeling.fit(modeling.boosted_trees_pipeline(["x", "z"], "label", maxIter=10, maxDepth=3, seed=1),
                         train, ["x", "z"], "label")
    assert _test_auc(model, planted, ["x", "z"]) > 0.65


def test_imputation_is_fitted_on_training_rows(planted):
    train = planted.where("split = 'train'")
    model = modeling.fit(modeling.logistic_pipeline(["x"], "label", maxIter=5), train, ["x"], "label")
    surrogate = model.stages[0].surrogateDF.first()["x"]
    assert surrogate == pytest.approx(train.agg(F.avg("x")).first()[0])


def test_cross_validation_scores_every_setting(planted):
    train = planted.where("split = 'train'")
    grid = [{"regParam": 0.0}, {"regParam": 1.0}]
    results = modeling.cross_validate(lambda **s: modeling.logistic_pipeline(["x", "z"], "label", maxIter=20, **s),
                                      grid, train, ["x", "z"], "label")
    assert [r["settings"] for r in results] == grid
    assert all(len(r["fold_auc"]) == 3 and r["mean_auc"] > 0.5 for r in results)


def test_oversampled_copies_share_a_fold(planted):
    train = planted.where("split = 'train'")
    balanced = sampling.oversample(train, "label", "key", seed=2)
    per_key = balanced.groupBy("key").agg(F.count_distinct("fold").alias("folds"))
    assert per_key.where("folds > 1").count() == 0
    assert balanced.where("split = 'test'").count() == 0


def test_pca_explained_variance(spark):
    import numpy as np

    rng = np.random.default_rng(4)
    base = rng.normal(size=(500, 1))
    data = np.hstack([base * 3 + rng.normal(scale=0.1, size=(500, 1)), base, rng.normal(size=(500, 2))])
    df = spark.createDataFrame([tuple(map(float, r)) for r in data], "a double, b double, c double, d double")
    model = modeling.pca_fit(df, ["a", "b", "c", "d"], k=2)
    eig = np.sort(np.linalg.eigvalsh(np.cov(data, rowvar=False)))[::-1]
    assert list(model.stages[-1].explainedVariance) == pytest.approx(list(eig[:2] / eig.sum()), rel=1e-6)


def test_settings_share_the_vectors_of_a_fold(planted, monkeypatch):
    fitted, fit = [], modeling.Imputer._fit
    monkeypatch.setattr(modeling.Imputer, "_fit", lambda self, df: fitted.append(self) or fit(self, df))
    modeling.cross_validate(lambda **s: modeling.logistic_pipeline(["x", "z"], "label", maxIter=5, **s),
                            [{"regParam": 0.0}, {"regParam": 1.0}], planted.where("split = 'train'"), ["x", "z"], "label")
    assert len(fitted) == 3


def test_training_rows_are_in_few_partitions(spark, sf0001):
    # As for large tables, whose shuffles end in many partitions.
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        table, _ = modelling_table(spark, sf0001)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert table.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert table.count() == spark.read.parquet(f"{sf0001}/applications.parquet").count()


def test_fit_learns_what_the_plain_pipeline_learns(planted):
    train, cols = planted.where("split = 'train'"), ["x", "z"]
    pipeline = modeling.pca_logistic_pipeline(cols, "label", k=1, maxIter=20)
    ours, plain = modeling.fit(pipeline, train, cols, "label"), pipeline.fit(train)
    assert [type(s) for s in ours.stages] == [type(s) for s in plain.stages]
    assert list(ours.stages[-1].coefficients) == pytest.approx(list(plain.stages[-1].coefficients), abs=1e-9)


def test_counted_copies_learn_what_written_copies_learn(planted):
    train, cols = planted.where("split = 'train'"), ["x", "z"]
    written = sampling.oversample(train, "label", "key", seed=2)
    counted = sampling.count_copies(train, "label", "key", seed=2)
    assert counted.count() == train.count() < written.count()
    make = lambda **s: modeling.logistic_pipeline(cols, "label", maxIter=50, **s)
    one, other = (modeling.fit(make(regParam=0.1), df, cols, "label", *copies)
                  for df, copies in ((written, []), (counted, ["copies"])))
    assert list(one.stages[-1].coefficients) == pytest.approx(list(other.stages[-1].coefficients), rel=1e-4)
    grid = [{"regParam": 0.0}, {"regParam": 1.0}]
    one, other = (modeling.cross_validate(make, grid, df, cols, "label", copies=copies)
                  for df, copies in ((written, None), (counted, "copies")))
    assert [r["fold_auc"] for r in one] == [pytest.approx(r["fold_auc"], abs=1e-4) for r in other]


def test_held_out_predictions_are_scored_together(planted, monkeypatch):
    calls, auc = [], modeling.roc_auc
    monkeypatch.setattr(modeling, "roc_auc", lambda *a, **b: calls.append(a) or auc(*a, **b))
    modeling.cross_validate(lambda **s: modeling.logistic_pipeline(["x", "z"], "label", maxIter=5, **s),
                            [{"regParam": 0.0}, {"regParam": 1.0}], planted.where("split = 'train'"), ["x", "z"], "label")
    assert len(calls) == 1
