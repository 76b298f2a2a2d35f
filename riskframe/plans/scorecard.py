"""A points scorecard: every feature in bins, every bin worth points, more points for safer clients."""

from __future__ import annotations

from itertools import chain

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.evaluation import running_totals
from riskframe.operators.quantiles import long_values
from riskframe.plans.columns import APPLICATION_NUMERIC, APPLICATION_STRINGS
from riskframe.sources import storage
from riskframe.sources.tables import APPLICATIONS, KEY, LABEL, load

MISSING_BIN, UNLISTED_BIN = 0, -1
POINTS_TO_DOUBLE = 20  # points that halve the odds of default
TENTHS = range(1, 10)


def tenth_limits(train: DataFrame, cols) -> dict[str, list[float]]:
    """Per column, the smallest values that at least one, two, ... nine tenths of its values don't exceed."""
    counts = long_values(train, cols).groupBy("column_name", "v").agg(F.count("*").alias("n"))
    sums = running_totals(counts, "v", ["n"], ["column_name"], descending=False)
    limits = sums.groupBy("column_name").agg(*[F.min(F.when(10 * F.col("cum_n") >= k * F.col("total_n"), F.col("v"))).alias(f"l{k}") for k in TENTHS])
    found = {r["column_name"]: sorted({r[f"l{k}"] for k in TENTHS}) for r in limits.collect()}
    return {c: found.get(c, []) for c in cols}


def levels(train: DataFrame, cols) -> dict[str, list[str]]:
    """Each string column's values in binary order. Meant for categories: one entry per value is held."""
    rows = train.unpivot([], list(cols), "column_name", "value").where("value is not null").distinct().orderBy("column_name", "value").collect()
    return {c: [r["value"] for r in rows if r["column_name"] == c] for c in cols}


def _lookup(entries: dict, key: Column, default) -> Column:
    if not entries:
        return F.lit(default)
    table = F.create_map(*map(F.lit, chain.from_iterable(entries.items())))
    return F.coalesce(F.try_element_at(table, key), F.lit(default))


def bins_of(df: DataFrame, limits: dict[str, list[float]], values: dict[str, list[str]]) -> DataFrame:
    """Key, label and the bin of every feature: 0 if missing, else from 1 up; -1 for a string the training rows lack."""
    out = []
    for c, upper in limits.items():
        v = F.col(c).cast("double")
        number = F.size(F.filter(F.array(*map(F.lit, upper)), lambda u: u < v)) + 1 if upper else F.lit(1)
        out.append(F.when(v.isNull() | F.isnan(v), MISSING_BIN).otherwise(number).alias(c))
    for c, known in values.items():
        place = _lookup({v: i for i, v in enumerate(known, 1)}, F.col(c), UNLISTED_BIN)
        out.append(F.when(F.col(c).isNull(), MISSING_BIN).otherwise(place).alias(c))
    return df.select(KEY, LABEL, *out)


def fit_scorecard(apps: DataFrame, train: Column, numeric=APPLICATION_NUMERIC, strings=APPLICATION_STRINGS) -> tuple[DataFrame, DataFrame]:
    """``(card, scores)``: one row per feature and bin of the training rows, and every application's score.

    A bin's weight of evidence says how much safer its clients are than all. A logistic regression over
    the weights settles how much each feature adds to the others; it may not turn a weight around.
    """
    spark = apps.sparkSession
    cols = [*numeric, *strings]
    limits, values = tenth_limits(apps.where(train), numeric), levels(apps.where(train), strings)
    binned = storage.checkpoint(bins_of(apps, limits, values))
    counts = binned.where(train).unpivot([LABEL], cols, "column_name", "bin").groupBy("column_name", "bin").agg(
        F.count("*").alias("applications"), F.count_if(F.col(LABEL) == 1).alias("positives"))
    positives, negatives = binned.where(train).agg(F.count_if(F.col(LABEL) == 1), F.count_if(F.col(LABEL) != 1)).first()
    bad = F.col("positives") + 0.5
    weight = F.log((F.col("applications") - F.col("positives") + 0.5) / bad * positives / negatives) if positives and negatives else F.lit(None).cast("double")
    rows = counts.withColumn("weight", weight).orderBy("column_name", "bin").collect()  # bounded by tenths and categories
    weights = {c: {r["bin"]: r["weight"] or 0.0 for r in rows if r["column_name"] == c} for c in cols}
    worth = dict.fromkeys(cols, 0.0)
    if positives and negatives:
        weighed = binned.where(train).select(F.col(LABEL).cast("double").alias(LABEL), *[_lookup(weights[c], F.col(c), 0.0).alias(c) for c in cols])
        model = LogisticRegression(labelCol=LABEL, regParam=0.01, maxIter=50, upperBoundsOnCoefficients=DenseMatrix(1, len(cols), [0.0] * len(cols)))
        fitted = model.fit(VectorAssembler(inputCols=cols, outputCol="features").transform(weighed))
        worth = dict(zip(cols, (-fitted.coefficients).toArray().tolist()))
    scale = POINTS_TO_DOUBLE / 0.6931471805599453
    points = {c: {b: round(worth[c] * w * scale) for b, w in weights[c].items()} for c in cols}

    def describe(r) -> tuple:
        c, b = r["column_name"], r["bin"]
        upper = limits[c][b - 1] if c in limits and 1 <= b <= len(limits[c]) else None
        return c, b, upper, values[c][b - 1] if c in values and b >= 1 else None, r["applications"], r["positives"], r["weight"], points[c][b]

    card = spark.createDataFrame([describe(r) for r in rows], "column_name string, bin int, upper double, value string, applications bigint, "
                                                              "positives bigint, weight double, points int")
    score = sum((_lookup(points[c], F.col(c), 0) for c in cols), F.lit(0))
    return card, binned.select(KEY, LABEL, score.cast("int").alias("score"))


def build_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the scorecard on the training applications and write every application's score."""
    out = out_dir or storage.fresh_dir(spark, "scorecard")
    card, scores = fit_scorecard(load(spark, data_dir, APPLICATIONS), F.col(KEY) % 5 != 0)
    storage.write_version(scores, f"{out}/scores")
    return card
