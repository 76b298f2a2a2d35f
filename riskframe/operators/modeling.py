"""Model training on Spark ML: encoding, PCA, logistic regression, boosted trees, search.

Trainers take a frame with a label and numeric feature columns, fit a ``Pipeline`` on
the training rows only (imputation, scaling and the model are all fitted there) and
return the ``PipelineModel``. Searches score settings by cross-validated AUC with folds
assigned by key, so copies of an oversampled row never straddle folds.
"""

from __future__ import annotations

import math
import random
from concurrent.futures import ThreadPoolExecutor
from itertools import chain, product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import PCA, Imputer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.frames import union_all
from riskframe.operators.evaluation import probability_of_positive, roc_auc

FEATURES = "features"
ROWS_PER_TASK = 500_000  # at a few hundred bytes a row, what a task can hold while it trains


def gather_for_training(df: DataFrame) -> DataFrame:
    """``df`` in at most one partition per core, or the least multiple that keeps to ``ROWS_PER_TASK``.

    A trainer runs hundreds of short steps over the same rows. With many small partitions,
    starting tasks would take longer than the steps themselves.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(cores * max(1, math.ceil(df.count() / (cores * ROWS_PER_TASK))))


def usable_features(train: DataFrame, cols) -> list[str]:
    """Feature columns with at least one present value among training rows (one aggregate)."""
    cols = list(cols)
    row = train.agg(*[F.count(F.when(~F.isnan(F.col(c).cast("double")), F.col(c))).alias(c) for c in cols]).first()
    return [c for c in cols if row[c] > 0]


def _prep_stages(cols, scale: bool = True, with_mean: bool = False) -> list:
    """Impute training means, assemble a vector and (optionally) standardise it."""
    filled = [f"__filled_{c}" for c in cols]
    stages = [Imputer(inputCols=list(cols), outputCols=filled, strategy="mean"),
              VectorAssembler(inputCols=filled, outputCol="__raw" if scale else FEATURES, handleInvalid="keep")]
    if scale:
        stages.append(StandardScaler(inputCol="__raw", outputCol=FEATURES, withMean=with_mean, withStd=True))
    return stages


def _cast_double(df: DataFrame, cols) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in cols})


def logistic_pipeline(cols, label: str, **params) -> Pipeline:
    lr = LogisticRegression(featuresCol=FEATURES, labelCol=label, **params)
    return Pipeline(stages=_prep_stages(cols) + [lr])


def pca_logistic_pipeline(cols, label: str, k: int = 2, **params) -> Pipeline:
    """Standardise, project to ``k`` principal components, then logistic regression."""
    stages = _prep_stages(cols, scale=True, with_mean=True)
    stages[-1] = StandardScaler(inputCol="__raw", outputCol="__scaled", withMean=True, withStd=True)
    stages += [PCA(k=k, inputCol="__scaled", outputCol=FEATURES),
               LogisticRegression(featuresCol=FEATURES, labelCol=label, **params)]
    return Pipeline(stages=stages)


def boosted_trees_pipeline(cols, label: str, **params) -> Pipeline:
    gbt = GBTClassifier(featuresCol=FEATURES, labelCol=label, **params)
    return Pipeline(stages=_prep_stages(cols, scale=False) + [gbt])


def _typed(df: DataFrame, cols, label: str) -> DataFrame:
    return _cast_double(df, cols).withColumn(label, F.col(label).cast("double"))


def _repeated(df: DataFrame, copies: str | None) -> DataFrame:
    """Every row as often as its column ``copies`` says."""
    return df.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))) if copies else df


def _prepare(stages: list, train: DataFrame, cols, label: str, copies: str | None) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit the stages before the model: ``(fitted stages, persisted vectors, these as the model reads them)``.

    Filling and assembling many columns costs far more than a pass over finished vectors,
    so it is done once and not in each pass of scaler and model.
    """
    first = next(i for i, s in enumerate(stages) if isinstance(s, VectorAssembler)) + 1
    train = _typed(train, cols, label)
    assembling = Pipeline(stages=stages[:first]).fit(_repeated(train, copies))
    kept = [label, stages[first - 1].getOutputCol(), *([copies] if copies else [])]
    vectors = assembling.transform(train).select(*kept).persist()
    scaling = Pipeline(stages=stages[first:]).fit(_repeated(vectors, copies))
    return PipelineModel([*assembling.stages, *scaling.stages]), vectors, scaling.transform(vectors)


def _weighted(model, copies: str | None):
    """``model`` to be fitted on rows that stand for ``copies`` rows each."""
    if not copies:
        return model
    settings = {model.weightCol: copies}
    if model.hasParam("standardization"):
        # The scaler before it has seen every copy; the model's own deviations of weighted rows differ a little.
        settings[model.standardization] = False
    return model.copy(settings)


def fit(pipeline: Pipeline, train: DataFrame, cols, label: str, copies: str | None = None) -> PipelineModel:
    """Fit every stage, the last one being the model.

    With ``copies``, a row counts as often as this column says: the result is that of
    repeated rows, but the model passes over each row once.
    """
    *stages, model = pipeline.getStages()
    prepared, vectors, rows = _prepare(stages, train, cols, label, copies)
    try:
        return PipelineModel([*prepared.stages, _weighted(model, copies).fit(rows)])
    finally:
        vectors.unpersist()


def predict(model: PipelineModel, df: DataFrame, cols, keep=()) -> DataFrame:
    """``(keep..., probability)`` with the class-1 probability as a double."""
    scored = model.transform(_cast_double(df, cols))
    return scored.select(*keep, probability_of_positive("probability").alias("probability"))


def split_report(pred: DataFrame, label: str, split: str = "split") -> DataFrame:
    """``(split, rows, positives, auc)`` from predictions of every split."""
    counts = pred.groupBy(split).agg(F.count("*").alias("rows"), F.count_if(F.col(label) == 1).alias("positives"))
    aucs = roc_auc(pred, label, "probability", by=[split]).select(split, "auc")
    return counts.join(aucs, split, "left").select(split, "rows", "positives", "auc")


def _described(stages: list) -> str:
    """Kinds and settings of unfitted stages: equal for stages that do the same."""
    return repr([(type(s).__name__, [(p.name, s.getOrDefault(p)) for p in s.params if s.isSet(p)]) for s in stages])


def cross_validate(make_pipeline, settings: list[dict], train: DataFrame, cols, label: str, fold: str = "fold",
                   folds: int = 3, parallelism: int = 4, copies: str | None = None) -> list[dict]:
    """Score every setting by the AUC of each held-out fold; returns one dict per setting
    with ``settings``, ``fold_auc`` (list) and ``mean_auc``. Fits run concurrently.

    The vectors of a fold are made once for all settings that prepare them alike, and all
    held-out predictions are scored together, in one grouped aggregate. With ``copies``, a
    row counts as often as this column says, in training and in scoring.
    """
    train = train.persist()
    pipelines = [make_pipeline(**s).getStages() for s in settings]
    preparations = {_described(p[:-1]): p for p in pipelines}
    counted = [copies] if copies else []

    def make_vectors(f: int, kind: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        *stages, model = preparations[kind]
        prepared, vectors, rows = _prepare(stages, train.where(F.col(fold) != f), cols, label, copies)
        held = prepared.transform(_typed(train.where(F.col(fold) == f), cols, label))
        held = held.select(label, model.getFeaturesCol(), *counted).persist()
        # Filled now: fits that start together would wait for each other's partitions.
        vectors.count(), held.count()
        return vectors, held, rows

    def predict_held_out(f: int, i: int) -> DataFrame:
        _, held, rows = made[f, _described(pipelines[i][:-1])]
        pred = _weighted(pipelines[i][-1], copies).fit(rows).transform(held)
        return pred.select(F.lit(f).alias("fold"), F.lit(i).alias("setting"), label, *counted,
                           probability_of_positive("probability").alias("probability"))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        keys = list(product(range(folds), preparations))
        made = dict(zip(keys, pool.map(make_vectors, *zip(*keys))))
        preds = list(pool.map(predict_held_out, *zip(*product(range(folds), range(len(settings))))))
    scored = roc_auc(union_all(preds), label, "probability", by=["fold", "setting"], copies=copies).collect()
    aucs = {(r["fold"], r["setting"]): r["auc"] for r in scored}
    for frame in chain([train], *(frames[:2] for frames in made.values())):
        frame.unpersist()
    results = []
    for i, setting in enumerate(settings):
        found = [aucs.get((f, i)) for f in range(folds)]
        present = [a for a in found if a is not None]
        results.append({"settings": setting, "fold_auc": found, "mean_auc": sum(present) / len(present) if present else None})
    return results


def grid_search(make_pipeline, grid: list[dict], train: DataFrame, cols, label: str, fold: str = "fold",
                folds: int = 3) -> tuple[PipelineModel, list[dict]]:
    """Score every setting of ``grid`` by cross-validated AUC and refit the best on all
    training rows. Returns ``(model, trials)``."""
    trials = cross_validate(make_pipeline, grid, train, cols, label, fold, folds)
    model = fit(make_pipeline(**best_setting(trials)), train, cols, label)
    return model, trials


def encoding_pipeline(numeric, categorical, out: str = FEATURES) -> Pipeline:
    """Index strings by training levels (binary order, unseen and NULL to an extra level),
    one-hot encode them, fill numbers with training means and assemble one vector."""
    from pyspark.ml.feature import OneHotEncoder

    numeric, categorical = list(numeric), list(categorical)
    stages = []
    if categorical:
        stages += [StringIndexer(inputCols=categorical, outputCols=[f"__idx_{c}" for c in categorical],
                                 stringOrderType="alphabetAsc", handleInvalid="keep"),
                   OneHotEncoder(inputCols=[f"__idx_{c}" for c in categorical],
                                 outputCols=[f"__hot_{c}" for c in categorical], handleInvalid="keep")]
    if numeric:
        stages.append(Imputer(inputCols=numeric, outputCols=[f"__filled_{c}" for c in numeric], strategy="mean"))
    stages.append(VectorAssembler(inputCols=[f"__filled_{c}" for c in numeric] + [f"__hot_{c}" for c in categorical],
                                  outputCol=out, handleInvalid="keep"))
    return Pipeline(stages=stages)


def random_settings(space: dict, trials: int, seed: int) -> list[dict]:
    """``trials`` settings drawn from ``space`` ({name: list of choices or (lo, hi)})."""
    rng = random.Random(seed)
    out = []
    for _ in range(trials):
        setting = {}
        for name, choice in space.items():
            if isinstance(choice, tuple):
                lo, hi = choice
                setting[name] = (rng.randint(lo, hi) if isinstance(lo, int) and isinstance(hi, int)
                                 else round(rng.uniform(lo, hi), 4))
            else:
                setting[name] = rng.choice(list(choice))
        out.append(setting)
    return out


def best_setting(results: list[dict]) -> dict:
    scored = [r for r in results if r["mean_auc"] is not None]
    return max(scored, key=lambda r: r["mean_auc"])["settings"] if scored else results[0]["settings"]


def index_categories(train: DataFrame, df: DataFrame, cols, order: str = "alphabetAsc"):
    """Fit ``StringIndexer`` on training levels (binary order) and index every row of ``df``.

    A NULL or unseen value gets the number of levels. Returns ``(indexed, levels)`` with
    ``levels`` the level count per column.
    """
    cols = list(cols)
    indexer = StringIndexer(inputCols=cols, outputCols=[f"__idx_{c}" for c in cols], stringOrderType=order,
                            handleInvalid="keep")
    model = indexer.fit(train)
    levels = {c: len(labels) for c, labels in zip(cols, model.labelsArray)}
    return model.transform(df), levels


def pca_fit(df: DataFrame, cols, k: int = 2, scale: bool = False) -> PipelineModel:
    """Centre (and optionally scale) the columns and fit a ``k``-component PCA."""
    stages = [VectorAssembler(inputCols=list(cols), outputCol="__raw"),
              StandardScaler(inputCol="__raw", outputCol="__centred", withMean=True, withStd=scale),
              PCA(k=k, inputCol="__centred", outputCol="components")]
    return Pipeline(stages=stages).fit(_cast_double(df, cols))
