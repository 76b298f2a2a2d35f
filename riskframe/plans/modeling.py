"""Modelling jobs: splits, oversampling, encoding, PCA, trainers, comparison and scoring.

Every trainer uses the final feature table (numeric columns less ``app_id`` and
``target``) with applications whose ``app_id % 5 = 0`` held out for testing. Imputation
and scaling are fitted on training rows only, so nothing about the test rows or the
label of a row leaks into its features.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.columns import numeric_columns, uniform
from riskframe.functions.frames import union_all
from riskframe.operators import evaluation, missing, modeling, sampling
from riskframe.plans.columns import AMOUNT_COLUMNS, APPLICATION_STRINGS
from riskframe.plans.features import final_feature_table
from riskframe.sources import storage
from riskframe.sources.tables import APPLICATIONS, INTAKE, KEY, LABEL, OUTCOMES, load, table_path

SEED = 7
DECISION_THRESHOLD = 0.15
TUNING_TRIALS = 4
TUNING_SPACE = {"maxDepth": (2, 5), "maxIter": (10, 25), "stepSize": (0.05, 0.3), "subsamplingRate": (0.6, 1.0)}
LOGISTIC_GRID = [{"regParam": r, "elasticNetParam": a} for r in (0.0, 0.01, 0.1) for a in (0.0, 0.5)]


def _split_col() -> F.Column:
    return F.when(F.col(KEY) % 5 == 0, F.lit("test")).otherwise(F.lit("train"))


def modelling_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The feature table with ``split`` and a key-based CV ``fold``, and the usable features.

    It is checkpointed into the shared work folder, so the trainers that re-read it many
    times do not recompute the six roll-ups, and a lost executor does not send them back
    to the raw tables.
    """
    table = final_feature_table(spark, data_dir)
    table = table.withColumns({"split": _split_col(),
                               "fold": F.floor(uniform(f"fold-{SEED}", F.col(KEY)) * 3).cast("int")})
    table = modeling.gather_for_training(storage.checkpoint(table))
    cols = numeric_columns(table, exclude=(KEY, LABEL, "fold"))
    cols = modeling.usable_features(table.where(F.col("split") == "train"), cols)
    return table, cols


def _save(model: PipelineModel, spark: SparkSession, name: str) -> str:
    path = storage.fresh_dir(spark, f"models/{name}")
    model.write().save(path)
    return path


def _fit_logistic(train: DataFrame, cols: list[str]):
    return modeling.fit(modeling.logistic_pipeline(cols, LABEL, regParam=0.01, maxIter=50), train, cols, LABEL), []


def _fit_pca_logistic(train: DataFrame, cols: list[str]):
    return modeling.fit(modeling.pca_logistic_pipeline(cols, LABEL, k=2, maxIter=50), train, cols, LABEL), []


def _fit_default_trees(train: DataFrame, cols: list[str]):
    return modeling.fit(modeling.boosted_trees_pipeline(cols, LABEL, seed=SEED), train, cols, LABEL), []


def _fit_tuned_trees(train: DataFrame, cols: list[str], trials: int = TUNING_TRIALS, seed: int = SEED):
    """Random search with 3-fold cross-validation, then a refit of the best setting."""
    results = modeling.cross_validate(lambda **s: modeling.boosted_trees_pipeline(cols, LABEL, seed=seed, **s),
                                      modeling.random_settings(TUNING_SPACE, trials, seed), train, cols, LABEL)
    best = modeling.best_setting(results)
    return modeling.fit(modeling.boosted_trees_pipeline(cols, LABEL, seed=seed, **best), train, cols, LABEL), results


def _fit_balanced_logistic(train: DataFrame, cols: list[str]):
    """The rarer class oversampled, regularisation by grid search; copies of a row share its fold.

    The copies are counted and not written out, so each pass reads a row once.
    """
    balanced = sampling.count_copies(train, LABEL, KEY, ratio=1.0, seed=SEED)
    results = modeling.cross_validate(lambda **s: modeling.logistic_pipeline(cols, LABEL, maxIter=50, **s),
                                      LOGISTIC_GRID, balanced, cols, LABEL, copies="copies")
    best = modeling.best_setting(results)
    return modeling.fit(modeling.logistic_pipeline(cols, LABEL, maxIter=50, **best), balanced, cols, LABEL, "copies"), results


#: Every model of the comparison, fitted from training rows and features: ``(model, searched settings)``.
MODELS = {"logistic": _fit_logistic, "pca_logistic": _fit_pca_logistic, "boosted_default": _fit_default_trees,
          "boosted_tuned": _fit_tuned_trees, "logistic_balanced": _fit_balanced_logistic}


def train_model(spark: SparkSession, data_dir: str, name: str, **options):
    """Fit one of ``MODELS``: ``(model, searched settings, predictions of all rows, AUC per split)``."""
    table, cols = modelling_table(spark, data_dir)
    model, results = MODELS[name](table.where(F.col("split") == "train"), cols, **options)
    pred = modeling.predict(model, table, cols, keep=[KEY, LABEL, "split"])
    return model, results, pred, modeling.split_report(pred, LABEL)


def assign_splits(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Train or test (20 %) per application and a 3-way fold for training rows, by key."""
    apps = load(spark, data_dir, APPLICATIONS).select(KEY)
    return sampling.assign_splits(apps, KEY, test=0.2, folds=3, seed=seed).select(KEY, "split", "fold")


def oversample_minority(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Training rows with the rarer class replicated to about the size of the other."""
    apps = load(spark, data_dir, APPLICATIONS).where(F.col(KEY) % 5 != 0)
    return sampling.oversample(apps, LABEL, KEY, ratio=1.0, seed=seed).select(KEY, LABEL, "copy")


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the string columns by their training levels in binary order, for one-hot encoding."""
    apps = load(spark, data_dir, APPLICATIONS)
    train = apps.where(F.col(KEY) % 5 != 0)
    indexed, levels = modeling.index_categories(train, apps, APPLICATION_STRINGS)
    parts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__idx_{c}").cast("int").alias("level_index"),
                               F.lit(levels[c]).alias("levels")) for c in APPLICATION_STRINGS])
    return indexed.select(KEY, F.inline(parts))


def _encode_sql() -> str:
    parts = []
    for c in APPLICATION_STRINGS:
        parts.append(f"""
SELECT a.app_id, '{c}' AS column_name,
       CAST(coalesce(l.idx, (SELECT count(DISTINCT {c}) FROM applications WHERE app_id % 5 <> 0)) AS INTEGER) AS level_index,
       CAST((SELECT count(DISTINCT {c}) FROM applications WHERE app_id % 5 <> 0) AS INTEGER) AS levels
FROM applications a LEFT JOIN (
  SELECT v, row_number() OVER (ORDER BY CAST(v AS BLOB)) - 1 AS idx
  FROM (SELECT DISTINCT {c} AS v FROM applications WHERE app_id % 5 <> 0 AND {c} IS NOT NULL)) l ON a.{c} = l.v""")
    return "\nUNION ALL\n".join(parts)


ENCODE_FEATURES_SQL = _encode_sql()


def pca_two_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance of the first two principal components of the centred amount columns.

    The fitted centring and projection are saved so new applications can be projected.
    """
    apps = load(spark, data_dir, APPLICATIONS)
    rows = apps.where(F.col("income").isNotNull() & F.col("credit_amount").isNotNull()
                      & F.col("annuity").isNotNull() & F.col("goods_price").isNotNull())
    model = modeling.pca_fit(rows, AMOUNT_COLUMNS, k=2, scale=False)
    _save(model, spark, "pca_amounts")
    ratios = list(model.stages[-1].explainedVariance)
    total = rows.agg(sum(F.var_samp(c) for c in AMOUNT_COLUMNS).alias("t")).first()["t"]
    data = [(i + 1, float(r) * total, float(r)) for i, r in enumerate(ratios)]
    return spark.createDataFrame(data, "component int, variance double, ratio double")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on the full feature table; AUC on train and held-out rows.

    Saves the fitted pipeline and writes the test predictions.
    """
    model, _, pred, report = train_model(spark, data_dir, "logistic")
    _save(model, spark, "logistic")
    storage.write_version(pred.where(F.col("split") == "test"), storage.fresh_dir(spark, "predictions/logistic"))
    return report


def train_pca_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on the first two principal components of the standardised features."""
    model, _, _, report = train_model(spark, data_dir, "pca_logistic")
    _save(model, spark, "pca_logistic")
    pca_model = [s for s in model.stages if hasattr(s, "explainedVariance")][0]
    return report.withColumn("explained", F.lit(float(sum(pca_model.explainedVariance))))


def train_default_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees with Spark's default settings."""
    model, _, _, report = train_model(spark, data_dir, "boosted_default")
    _save(model, spark, "boosted_default")
    return report


def _write_trials(spark: SparkSession, results: list[dict], path: str) -> None:
    rows = [(i, json.dumps(r["settings"], sort_keys=True), r["fold_auc"], r["mean_auc"]) for i, r in enumerate(results)]
    spark.createDataFrame(rows, "trial int, settings string, fold_auc array<double>, mean_auc double").coalesce(1).write.parquet(path)


def tune_boosted_trees(spark: SparkSession, data_dir: str, trials: int = TUNING_TRIALS, seed: int = SEED,
                       out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Search settings on training rows only and keep the best: ``(predictions, AUC per split)``.

    Writes the trial table (settings and fold AUCs), the best model and the decision
    threshold as a new version under ``out_dir``.
    """
    model, results, pred, report = train_model(spark, data_dir, "boosted_tuned", trials=trials, seed=seed)
    out = out_dir or storage.fresh_dir(spark, "boosted_tuned")
    version = f"{out}/v={storage.new_version()}"
    _write_trials(spark, results, f"{version}/trials")
    model.write().save(f"{version}/model")
    spark.createDataFrame([(DECISION_THRESHOLD,)], "threshold double").coalesce(1).write.parquet(f"{version}/threshold")
    storage.commit(spark, version)
    return pred, report.withColumn("trials", F.lit(len(results)))


def train_tuned_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned boosted trees: AUC on train and held-out rows and the number of trials."""
    return tune_boosted_trees(spark, data_dir)[1]


def train_balanced_logistic_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on oversampled training rows, regularisation chosen by 3-fold CV.

    Writes the grid results and the best model.
    """
    model, results, _, report = train_model(spark, data_dir, "logistic_balanced")
    out = storage.fresh_dir(spark, "logistic_balanced")
    _write_trials(spark, results, f"{out}/grid")
    model.write().save(f"{out}/model")
    return report.withColumn("grid_size", F.lit(len(results)))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC and F1 at 0.15 of each model on the same held-out rows, ranked by AUC.

    The models are fitted at the same time: a fit is a long row of short steps, which alone
    would leave most cores idle.
    """
    table, cols = modelling_table(spark, data_dir)
    train, test = (table.where(F.col("split") == split) for split in ("train", "test"))
    with ThreadPoolExecutor(max_workers=len(MODELS)) as pool:
        models = list(pool.map(lambda fit: fit(train, cols)[0], MODELS.values()))
    scored = [modeling.predict(model, test, cols, keep=[F.lit(name).alias("model"), LABEL])
              for name, model in zip(MODELS, models)]
    return evaluation.compare_models(union_all(scored), LABEL, "probability", "model", DECISION_THRESHOLD)


def evaluate_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold sweep of the tuned model's held-out probabilities, with 0.15 in the grid.

    Also writes the ROC points and the confusion matrix at 0.15.
    """
    pred, _ = tune_boosted_trees(spark, data_dir)
    test = pred.where(F.col("split") == "test").persist()
    grid = sorted(set(evaluation.default_thresholds()) | {DECISION_THRESHOLD})
    sweep = evaluation.threshold_sweep(test, LABEL, "probability", grid)
    out = storage.fresh_dir(spark, "model_evaluation")
    storage.write_version(evaluation.roc_curve(test, LABEL, "probability"), f"{out}/roc")
    decided = evaluation.classify(test, "probability", DECISION_THRESHOLD)
    storage.write_version(evaluation.confusion_matrix(decided, LABEL, "decision"), f"{out}/confusion")
    return sweep


# Columns of a new application that the intake feed also carries.
INTAKE_FEATURES_NUMERIC = ("children", "income", "credit_amount", "annuity", "days_birth", "days_employed",
                           "ext_score_2", "ext_score_3")
INTAKE_FEATURES_TEXT = ("contract_type", "gender", "own_car", "occupation")


def _normalise_categories(df: DataFrame) -> DataFrame:
    """Categories compared case-insensitively and without surrounding space; NULL kept apart."""
    from riskframe.operators.schema import strip

    return df.withColumns({c: F.coalesce(F.lower(strip(F.col(c))), F.lit("__missing__"))
                           for c in INTAKE_FEATURES_TEXT})


def intake_features(df: DataFrame) -> DataFrame:
    return _normalise_categories(df).withColumns({c: F.col(c).cast("double") for c in INTAKE_FEATURES_NUMERIC})


def intake_model(applications: DataFrame) -> PipelineModel:
    """Logistic regression on the columns the intake feed shares with applications."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler

    apps = intake_features(applications).withColumn(LABEL, F.col(LABEL).cast("double"))
    text = list(INTAKE_FEATURES_TEXT)
    num = list(INTAKE_FEATURES_NUMERIC)
    stages = [StringIndexer(inputCols=text, outputCols=[f"__i_{c}" for c in text], handleInvalid="keep",
                            stringOrderType="alphabetAsc"),
              OneHotEncoder(inputCols=[f"__i_{c}" for c in text], outputCols=[f"__o_{c}" for c in text],
                            handleInvalid="keep"),
              Imputer(inputCols=num, outputCols=[f"__f_{c}" for c in num], strategy="mean"),
              VectorAssembler(inputCols=[f"__f_{c}" for c in num] + [f"__o_{c}" for c in text], outputCol="__raw",
                              handleInvalid="keep"),
              StandardScaler(inputCol="__raw", outputCol="features", withMean=False, withStd=True),
              LogisticRegression(featuresCol="features", labelCol=LABEL, regParam=0.01, maxIter=50)]
    return Pipeline(stages=stages).fit(apps)


def score_new_applications_job(spark: SparkSession, data_dir: str, typed_intake: DataFrame, out_table: str,
                               threshold: float = DECISION_THRESHOLD, model_path: str | None = None) -> str:
    """Scheduled job: score ingested applications and write the decisions as a new version.

    With ``model_path`` the saved intake model is loaded; otherwise one is trained on the
    applications of ``data_dir`` (and saved under the work folder).
    """
    if model_path:
        model = PipelineModel.load(model_path)
    else:
        model = intake_model(load(spark, data_dir, APPLICATIONS))
        _save(model, spark, "intake_model")
    scored = model.transform(intake_features(typed_intake)).select(
        KEY, evaluation.probability_of_positive("probability").alias("probability"))
    decided = scored.withColumn("decision", (F.col("probability") >= F.lit(threshold)).cast("int"))
    return storage.write_version(decided, out_table)


def score_new_applications(spark: SparkSession, data_dir: str, out_table: str | None = None) -> DataFrame:
    """Probability and decision at 0.15 for every ingested new application."""
    ingest_out = storage.fresh_dir(spark, "intake_typed")
    from riskframe.plans.intake import ingest_job

    typed = spark.read.parquet(f"{ingest_job(spark, table_path(data_dir, INTAKE), ingest_out)}/typed")
    out = out_table or storage.fresh_dir(spark, "intake_scores")
    return spark.read.parquet(score_new_applications_job(spark, data_dir, typed, out))



def score_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of receipt: scored new applications, the share declined at 0.15 and the
    mean probability, to watch the scored intake over time."""
    from riskframe.plans.intake import ingest_job

    run = ingest_job(spark, table_path(data_dir, INTAKE), storage.fresh_dir(spark, "intake_typed"))
    typed = spark.read.parquet(f"{run}/typed")
    scored = spark.read.parquet(score_new_applications_job(spark, data_dir, typed,
                                                           storage.fresh_dir(spark, "intake_scores")))
    daily = typed.select(KEY, F.to_date("received_at").alias("day")).join(scored, KEY)
    return daily.groupBy("day").agg(
        F.count("*").alias("applications"), F.avg(F.col("decision").cast("double")).alias("declined_share"),
        F.avg("probability").alias("mean_probability"))


PSI_FLOOR = 1e-4  # smallest share used in the index, so an empty bin does not divide by zero


def intake_psi_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability of each column the intake feed shares with applications.

    Numbers are cut at the exact deciles of the applications; categories compare in
    lower case. Per column: ``psi = sum((a - e) * ln(a / e))`` over buckets, with ``e``
    the applications' share and ``a`` the ingested intake's share (both floored at
    1e-4); missing values form their own bucket.
    """
    from riskframe.operators.quantiles import quantile_table
    from riskframe.plans.intake import ingest_job

    apps = _normalise_categories(load(spark, data_dir, APPLICATIONS))
    run = ingest_job(spark, table_path(data_dir, INTAKE), storage.fresh_dir(spark, "intake_typed"))
    intake = _normalise_categories(spark.read.parquet(f"{run}/typed"))
    deciles = [i / 10 for i in range(1, 10)]
    edges = quantile_table(apps, INTAKE_FEATURES_NUMERIC, deciles)
    parts = []
    for side, df in (("expected", apps), ("actual", intake)):
        buckets = []
        for c in INTAKE_FEATURES_NUMERIC:
            cuts = sorted({edges[(c,)][round(p, 10)] for p in deciles}) if (c,) in edges else []
            v = F.col(c).cast("double")
            bucket = F.when(v.isNull() | F.isnan(v), F.lit("missing")).otherwise(
                F.size(F.filter(F.array(*[F.lit(x) for x in cuts]), lambda x: x < v)).cast("string"))
            buckets.append(F.struct(F.lit(c).alias("column_name"), bucket.alias("bucket")))
        for c in INTAKE_FEATURES_TEXT:
            buckets.append(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bucket")))
        long = df.select(F.inline(F.array(*buckets)))
        counts = long.groupBy("column_name", "bucket").agg(F.count("*").alias("n"))
        share = F.col("n") / F.sum("n").over(Window.partitionBy("column_name"))
        # One row per column and bucket: the share window is over a small table.
        parts.append(counts.select("column_name", "bucket", share.alias(side)))
    joined = parts[0].join(parts[1], ["column_name", "bucket"], "full")
    e = F.greatest(F.coalesce(F.col("expected"), F.lit(0.0)), F.lit(PSI_FLOOR))
    a = F.greatest(F.coalesce(F.col("actual"), F.lit(0.0)), F.lit(PSI_FLOOR))
    return joined.groupBy("column_name").agg(F.sum((a - e) * F.log(a / e)).alias("psi"),
                                             F.count("*").alias("buckets"))


def evaluate_scored_intake(spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD,
                           out_dir: str | None = None) -> DataFrame:
    """How the scores and decisions of new applications held up against their later outcomes.

    One row with the AUC and the four outcomes of the decision over labelled applications.
    Also writes the ROC points and a sweep over other thresholds.
    """
    scored = score_new_applications(spark, data_dir)
    outcomes = load(spark, data_dir, OUTCOMES).select(KEY, LABEL)
    known = storage.checkpoint(scored.join(outcomes, KEY).select(LABEL, "probability"))
    out = out_dir or storage.fresh_dir(spark, "intake_evaluation")
    storage.write_version(evaluation.roc_curve(known, LABEL, "probability"), f"{out}/roc")
    storage.write_version(evaluation.threshold_sweep(known, LABEL, "probability"), f"{out}/thresholds")
    auc = evaluation.roc_auc(known, LABEL, "probability").first()["auc"]
    at = evaluation.threshold_sweep(known, LABEL, "probability", [threshold])
    return at.select(F.lit(scored.count()).cast("bigint").alias("scored"), (F.expr("tp + fp + tn + fn")).alias("labelled"),
                     F.expr("tp + fn").alias("positives"), F.lit(auc).cast("double").alias("auc"),
                     "tp", "fp", "tn", "fn", "precision", "recall", "f1")


def refresh_intake_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Retrain the intake model with known outcomes; save whichever model ranks held-out intake better.

    The current model learns from applications alone, the refreshed one also from labelled
    intake. A fifth of that intake, by key, is kept from both and compares them.
    """
    from riskframe.plans.intake import ingest_job

    run = ingest_job(spark, table_path(data_dir, INTAKE), storage.fresh_dir(spark, "intake_typed"))
    columns = [LABEL, *INTAKE_FEATURES_NUMERIC, *INTAKE_FEATURES_TEXT]
    apps = intake_features(load(spark, data_dir, APPLICATIONS)).select(KEY, *columns)
    intake = intake_features(spark.read.parquet(f"{run}/typed")).join(load(spark, data_dir, OUTCOMES).select(KEY, LABEL), KEY)
    intake = storage.checkpoint(intake.select(KEY, *columns))
    test = intake.where(_split_col() == "test")
    training = {"current": apps, "refreshed": apps.unionByName(intake.where(_split_col() == "train"))}
    models, rows = {}, []
    for name, train in training.items():
        models[name] = intake_model(train)
        tested = models[name].transform(test).select(LABEL, evaluation.probability_of_positive("probability").alias("p"))
        rows.append((name, train.count(), test.count(), test.where(F.col(LABEL) == 1).count(),
                     evaluation.roc_auc(tested, LABEL, "p").first()["auc"]))
    current, refreshed = (r[-1] for r in rows)
    best = "refreshed" if refreshed is not None and refreshed > current else "current"
    models[best].write().save(out_dir or storage.fresh_dir(spark, "models/intake_promoted"))
    return spark.createDataFrame([(*r, r[0] == best) for r in rows], "model string, train_rows bigint, test_rows bigint, "
                                 "test_positives bigint, auc double, promoted boolean")


def build_model_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The complete model input: feature table without gaps, then one 0/1 entry per category.

    Fills and categories come from training rows only; a value unseen there gives zeros.
    Also writes the column and value behind each position of ``features``.
    """
    table = storage.checkpoint(final_feature_table(spark, data_dir))
    train = table.where(_split_col() == "train")
    numeric = [c for c in table.columns if c not in (KEY, LABEL)]
    doubles = [c for c in numeric if table.schema[c].dataType == T.DoubleType()]
    whole = [c for c in numeric if c not in doubles]
    fills = missing.fit_means(train, None, doubles).unionByName(missing.fit_modes(train, None, whole).drop("fill_text"))
    filled = missing.apply_fills(table, fills, None)

    apps = load(spark, data_dir, APPLICATIONS).select(KEY, *APPLICATION_STRINGS)
    seen = apps.where(_split_col() == "train").unpivot([KEY], list(APPLICATION_STRINGS), "column_name", "value")
    # One entry per category of ten columns: as many as a model has inputs.
    pairs = {tuple(r) for r in seen.where("value IS NOT NULL").select("column_name", "value").distinct().collect()}
    categories = [(c, v) for c in APPLICATION_STRINGS for v in sorted((v for n, v in pairs if n == c), key=str.encode)]
    positions = [(i, c, v) for i, (c, v) in enumerate([(c, None) for c in numeric] + categories)]
    out = out_dir or storage.fresh_dir(spark, "model_matrix")
    storage.write_version(spark.createDataFrame(positions, "position int, column_name string, value string"), f"{out}/positions")

    hot = [F.array(*[F.coalesce(F.col(c) == v, F.lit(False)).cast("double") for n, v in categories if n == c]).cast("array<double>")
           for c in APPLICATION_STRINGS]
    numbers = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numeric])
    matrix = filled.join(apps, KEY).select(KEY, LABEL, _split_col().alias("split"), F.concat(numbers, *hot).alias("features"))
    storage.write_version(matrix, f"{out}/matrix")
    return storage.read_latest(spark, f"{out}/matrix")
