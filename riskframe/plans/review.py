"""Reviews of the default models: do they hold up over time, for every group of clients and with
honest fills, do their probabilities mean what they say, and why do they decline a client?"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.frames import union_all
from riskframe.operators import evaluation, features, missing, modeling
from riskframe.operators.ranks import global_rank
from riskframe.plans.columns import APPLICATION_DOUBLES, APPLICATION_INTEGERS, APPLICATION_NUMERIC, APPLICATION_STRINGS
from riskframe.plans.features import features_known_at_application
from riskframe.plans.intake import ingest_job
from riskframe.plans.modeling import (DECISION_THRESHOLD, INTAKE_FEATURES_NUMERIC, INTAKE_FEATURES_TEXT, SEED, intake_features,
                                      intake_model, train_model, tune_boosted_trees)
from riskframe.sources import storage
from riskframe.sources.tables import APPLICATIONS, DAYS_SENTINEL, INTAKE, KEY, LABEL, load, table_path


def _fit_encoded(train: DataFrame, numeric: list[str], categorical: list[str], model) -> PipelineModel:
    """Encode and fill from the training rows, then fit ``model``."""
    return Pipeline(stages=[modeling.encoding_pipeline(numeric, categorical), model]).fit(train)


def _as_doubles(df: DataFrame) -> DataFrame:
    """Numeric application columns as doubles, which the encoders need."""
    return df.withColumns({c: F.col(c).cast("double") for c in df.columns if c in APPLICATION_NUMERIC})


def backtest_by_quarter(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each quarter, the AUC of a model trained only on applications made before it.

    The features hold only history known when each application was made. Every quarter's predictions
    are written under ``out_dir``.
    """
    out = out_dir or storage.fresh_dir(spark, "backtest")
    history = features_known_at_application(spark, data_dir).drop(LABEL)
    known = [c for c in history.columns if c != KEY]
    apps = load(spark, data_dir, APPLICATIONS).select(
        KEY, LABEL, F.trunc("applied_at", "quarter").alias("quarter"), *APPLICATION_NUMERIC, *APPLICATION_STRINGS)
    table = storage.checkpoint(_as_doubles(apps).join(history.withColumns({c: F.col(c).cast("double") for c in known}), KEY))
    sizes = table.groupBy("quarter").agg(F.count("*").alias("n"), F.count_if(F.col(LABEL) == 1).alias("p")).orderBy("quarter").collect()
    rows, seen, positives = [], 0, 0
    for i, quarter in enumerate(sizes):
        auc = None
        if i:
            now = table.where(F.col("quarter") == quarter["quarter"])
            if 0 < positives < seen:
                train = table.where(F.col("quarter") < quarter["quarter"])
                numeric = modeling.usable_features(train, [*APPLICATION_NUMERIC, *known])
                model = _fit_encoded(train, numeric, list(APPLICATION_STRINGS), LogisticRegression(labelCol=LABEL, regParam=0.05))
                pred = model.transform(now).select(KEY, LABEL, evaluation.probability_of_positive().alias("probability"))
            else:  # nothing to tell apart yet
                pred = now.select(KEY, LABEL, F.lit(None).cast("double").alias("probability"))
            path = storage.write_version(pred, f"{out}/{quarter['quarter']}")
            found = evaluation.roc_auc(spark.read.parquet(path), LABEL, "probability").first()
            auc = found["auc"] if found else None
            rows.append((quarter["quarter"], seen, positives, quarter["n"], quarter["p"], auc))
        seen, positives = seen + quarter["n"], positives + quarter["p"]
    return spark.createDataFrame(
        rows, "quarter date, train_rows bigint, train_positives bigint, test_rows bigint, test_positives bigint, auc double")


def group_decisions(decided: DataFrame, attributes: dict[str, Column]) -> DataFrame:
    """Declined applications per group of each attribute, and how many of those had repaid.

    ``decided`` has the label and ``declined`` (boolean). A missing value is a group of its own.
    """
    groups = F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), c.cast("string").alias("group_value")) for a, c in attributes.items()]))
    repaid = F.col(LABEL) == 0
    out = decided.select(repaid.alias("r"), "declined", groups).groupBy("attribute", "group_value").agg(
        F.count("*").alias("applications"), F.count_if("r").alias("repaid"), F.count_if("declined").alias("declined"),
        F.count_if(F.col("r") & F.col("declined")).alias("declined_repaid"))
    return out.withColumns({"decline_rate": F.col("declined") / F.col("applications"),
                            "wrong_decline_rate": F.try_divide(F.col("declined_repaid"), F.col("repaid"))})


def audit_decisions_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the tuned trees' decisions shut out clients who repay, by credit history, age and origin."""
    pred, _ = tune_boosted_trees(spark, data_dir)
    apps = load(spark, data_dir, APPLICATIONS)
    age = features.application_features(DAYS_SENTINEL)["age_years"]
    apps = apps.select(KEY, "gender", "income_type", "education", (F.floor(age / 10) * 10).alias("age"))
    history = features_known_at_application(spark, data_dir).select(KEY, "bureau_count")
    test = pred.where("split = 'test'").select(KEY, LABEL, (F.col("probability") >= DECISION_THRESHOLD).alias("declined"))
    names = ("bureau_count", "age", "gender", "income_type", "education")
    return group_decisions(test.join(apps, KEY).join(history, KEY), {n: F.col(n) for n in names})


def fit_correction(train: DataFrame) -> PipelineModel:
    """Learn true risks from raw probabilities: a logistic curve over their log-odds that never falls."""
    curve = LogisticRegression(featuresCol="odds", labelCol=LABEL, probabilityCol="corrected", rawPredictionCol="__raw", predictionCol="__class",
                               lowerBoundsOnCoefficients=DenseMatrix(1, 1, [0.0]))
    return Pipeline(stages=[VectorAssembler(inputCols=["log_odds"], outputCol="odds"), curve]).fit(train)


def with_log_odds(pred: DataFrame) -> DataFrame:
    p = F.least(F.greatest(F.col("probability"), F.lit(1e-9)), F.lit(1 - 1e-9))
    return pred.withColumn("log_odds", F.log(p / (1 - p)))


def calibrate_balanced_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Risk tenths of the test applications before and after correcting the oversampled model.

    Oversampling makes default look as common as repayment, so its probabilities are far too high for
    a threshold in terms of real risk. The correction is learned from training rows and saved
    beside the model.
    """
    model, _, pred, _ = train_model(spark, data_dir, "logistic_balanced")
    pred = with_log_odds(pred)
    correction = fit_correction(pred.where("split = 'train'"))
    out = out_dir or storage.fresh_dir(spark, "logistic_calibrated")
    model.write().save(f"{out}/model")
    correction.write().save(f"{out}/correction")
    test = correction.transform(pred.where("split = 'test'")).select(
        KEY, LABEL, "probability", evaluation.probability_of_positive("corrected").alias("corrected"))
    ranked = global_rank(test, ["probability", KEY])
    n = F.lit(pred.where("split = 'test'").count())
    bucket = (F.floor(10 * (F.col("rank") - 1) / n) + 1).cast("int")
    out = ranked.groupBy(bucket.alias("bucket")).agg(
        F.count("*").alias("applications"), F.count_if(F.col(LABEL) == 1).alias("positives"), F.avg("probability").alias("raw_mean"),
        F.avg("corrected").alias("corrected_mean"), F.count_if(F.col("corrected") >= DECISION_THRESHOLD).alias("declined"))
    return out.select("bucket", "applications", "positives", (F.col("positives") / F.col("applications")).alias("observed"),
                      "raw_mean", "corrected_mean", "declined")


def measure_imputation_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much fills that know each row's class flatter a model, against fills from training rows alone.

    Two models see the same rows, features and settings; only what stands in the gaps differs.
    """
    apps = load(spark, data_dir, APPLICATIONS)
    is_test = F.col(KEY) % 5 == 0
    by_class = missing.clean_nulls(apps.select(KEY, LABEL, *APPLICATION_NUMERIC, *APPLICATION_STRINGS), LABEL)[1]
    numeric = [c for c in APPLICATION_NUMERIC if c in by_class.columns]
    doubles = [c for c in numeric if c in APPLICATION_DOUBLES]
    counted = [c for c in numeric if c in APPLICATION_INTEGERS] + list(APPLICATION_STRINGS)
    train = apps.where(~is_test)
    fills = missing.fit_means(train, None, doubles).withColumn("fill_text", F.lit(None).cast("string"))
    train_only = missing.apply_fills(apps, fills.unionByName(missing.fit_modes(train, None, counted)), None)
    scored = []
    for run, table in (("by_class", by_class), ("train_only", train_only)):
        table = storage.checkpoint(_as_doubles(table.select(KEY, LABEL, *numeric, *APPLICATION_STRINGS)))
        table = table.withColumn("split", F.when(is_test, "test").otherwise("train"))
        rows = table.where("split = 'train'")
        usable = modeling.usable_features(rows, numeric)
        if rows.select(LABEL).distinct().count() < 2:
            scored.append(table.select(F.lit(run).alias("run"), "split", LABEL, F.lit(None).cast("double").alias("probability")))
            continue
        model = _fit_encoded(rows, usable, list(APPLICATION_STRINGS), GBTClassifier(labelCol=LABEL, seed=SEED))
        scored.append(model.transform(table).select(F.lit(run).alias("run"), "split", LABEL, evaluation.probability_of_positive().alias("probability")))
    aucs = evaluation.roc_auc(union_all(scored), LABEL, "probability", by=["run", "split"])
    wide = aucs.groupBy("split").agg(*[F.max(F.when(F.col("run") == r, F.col("auc"))).alias(f"auc_{r}") for r in ("by_class", "train_only")])
    sizes = apps.groupBy(F.when(is_test, "test").otherwise("train").alias("split")).agg(
        F.count("*").alias("rows"), F.count_if(F.col(LABEL) == 1).alias("positives"))
    return sizes.join(wide, "split", "left").withColumn("leak", F.col("auc_by_class") - F.col("auc_train_only"))


def decline_reasons(applications: DataFrame, model: PipelineModel, typical: dict, threshold: float = DECISION_THRESHOLD,
                    reasons: int = 3) -> DataFrame:
    """The columns that speak most against each declined application.

    Every column in turn is set to its ``typical`` value and the application scored again: the further
    its log-odds of default fall, the weightier the reason. This holds for any model. Columns that don't
    lower the odds are no reasons, so an application may have fewer than ``reasons``.
    """
    def odds(scored: DataFrame, *keep: str) -> DataFrame:
        return with_log_odds(scored.select(*keep, evaluation.probability_of_positive().alias("probability")))

    cols = list(typical)
    declined = odds(model.transform(applications), KEY, *cols).where(F.col("probability") >= threshold)
    changed = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), *[
        (F.lit(typical[o]) if o == c else F.col(o)).alias(o) for o in cols]) for c in cols]))
    again = declined.select(KEY, F.col("probability").alias("risk"), F.col("log_odds").alias("before"), changed)
    effect = odds(model.transform(again), KEY, "risk", "before", "column_name", "value").withColumn("effect", F.col("before") - F.col("log_odds"))
    rank = F.row_number().over(Window.partitionBy(KEY).orderBy(F.desc("effect"), "column_name"))
    named = F.create_map(*[F.lit(str(x)) for pair in typical.items() for x in pair])
    return effect.where("effect > 1e-9").withColumn("rank", rank).where(F.col("rank") <= reasons).select(
        KEY, F.col("risk").alias("probability"), "rank", "column_name", "value", F.element_at(named, F.col("column_name")).alias("typical_value"), "effect")


def explain_declined_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three main reasons for each new application that the intake model declines."""
    apps = intake_features(load(spark, data_dir, APPLICATIONS))
    typical = apps.agg(*[F.avg(c).alias(c) for c in INTAKE_FEATURES_NUMERIC], *[F.mode(c, True).alias(c) for c in INTAKE_FEATURES_TEXT]).first().asDict()
    run = ingest_job(spark, table_path(data_dir, INTAKE), storage.fresh_dir(spark, "intake_typed"))
    model = intake_model(load(spark, data_dir, APPLICATIONS))
    return decline_reasons(intake_features(spark.read.parquet(f"{run}/typed")), model, typical)
