"""Scoring and evaluation of a probability (or any risk score) against a binary label.

Everything starts from ``score_counts``: positives and negatives per distinct score,
a distributed aggregate. ROC points and AUC then need running sums in score order;
a global window would put every distinct score into one task, so ``running_totals``
deals the scores out by range, sums inside each partition, and adds what the
partitions before it hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import q
from riskframe.sources.storage import checkpoint


def score_counts(df: DataFrame, label: str, score: str | Column, by=(), copies: str | None = None) -> DataFrame:
    """``(by..., score, pos, neg)`` over rows with a label and a score, each counted ``copies`` times."""
    s = q(score) if isinstance(score, str) else score
    by = list(by)
    src = df.where(q(label).isNotNull() & s.isNotNull())
    n = q(copies) if copies else F.lit(1)
    return src.groupBy(*[q(b).alias(b) for b in by], s.cast("double").alias("score")).agg(
        F.sum(F.when(q(label) == 1, n).otherwise(0)).alias("pos"), F.sum(F.when(q(label) != 1, n).otherwise(0)).alias("neg"))


def running_totals(counts: DataFrame, order: str, values, by=(), descending: bool = True) -> DataFrame:
    """Add ``cum_<v>`` (inclusive running sum in ``order``) and ``total_<v>`` per ``by`` group.

    ``counts`` must hold one row per (by..., order) value.
    """
    by, values = list(by), list(values)
    # Written once, so that both uses below see the same partitions.
    ranges = checkpoint(counts.repartitionByRange(F.desc(order) if descending else F.asc(order)))
    ranges = ranges.withColumn("__part", F.spark_partition_id())
    totals = ranges.groupBy(*by, "__part").agg(*[F.sum(v).alias(f"__sum_{v}") for v in values])
    # One row per group and partition.
    before = Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "__part", *[F.coalesce(F.sum(f"__sum_{v}").over(before), F.lit(0)).alias(f"__off_{v}") for v in values],
                            *[F.sum(f"__sum_{v}").over(Window.partitionBy(*by)).alias(f"total_{v}") for v in values])
    inside = Window.partitionBy(*by, "__part").orderBy(F.desc(order) if descending else F.asc(order)).rowsBetween(Window.unboundedPreceding, 0)
    local = ranges.select("*", *[F.sum(v).over(inside).alias(f"__loc_{v}") for v in values])
    # NULL is a group of its own, so the keys are compared null-safely.
    keys = [*by, "__part"]
    offsets = offsets.withColumnsRenamed({k: f"__key_{k}" for k in keys})
    joined = local.join(offsets, [q(k).eqNullSafe(q(f"__key_{k}")) for k in keys])
    return joined.select(*[c for c in counts.columns],
                         *[(F.col(f"__loc_{v}") + F.col(f"__off_{v}")).alias(f"cum_{v}") for v in values],
                         *[F.col(f"total_{v}") for v in values])


def roc_curve(df: DataFrame, label: str, score: str | Column, by=()) -> DataFrame:
    """``(by..., threshold, fpr, tpr)``: one point per distinct score ``s``, with the
    rates of rows scoring at or above ``s``. Rates are NULL when a class is empty."""
    by = list(by)
    counts = score_counts(df, label, score, by)
    run = running_totals(counts, "score", ["pos", "neg"], by, descending=True)
    return run.select(*by, F.col("score").alias("threshold"),
                      F.try_divide(F.col("cum_neg").cast("double"), F.col("total_neg")).alias("fpr"),
                      F.try_divide(F.col("cum_pos").cast("double"), F.col("total_pos")).alias("tpr"))


def roc_auc(df: DataFrame, label: str, score: str | Column, by=(), copies: str | None = None) -> DataFrame:
    """``(by..., positives, negatives, auc)``: the probability that a random positive
    scores above a random negative, ties counting one half. NULL if a class is empty.
    A row counts as often as its column ``copies`` says, if one is named."""
    by = list(by)
    counts = score_counts(df, label, score, by, copies)
    run = running_totals(counts, "score", ["neg"], by, descending=False)
    # cum_neg is inclusive, so negatives strictly below a score are cum_neg - neg.
    term = F.col("pos").cast("double") * (2 * (F.col("cum_neg") - F.col("neg")) + F.col("neg"))
    agg = run.groupBy(*by).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                               F.sum(term).alias("__t"))
    denom = 2.0 * F.col("positives").cast("double") * F.col("negatives")
    return agg.select(*by, F.col("positives").cast("bigint").alias("positives"),
                      F.col("negatives").cast("bigint").alias("negatives"),
                      F.when(denom > 0, F.col("__t") / denom).alias("auc"))


def default_thresholds() -> list[float]:
    """0.05, 0.10, ..., 0.95."""
    return [round(0.05 * i, 2) for i in range(1, 20)]


def threshold_sweep(df: DataFrame, label: str, score: str | Column, thresholds=None, by=()) -> DataFrame:
    """``(by..., threshold, tp, fp, tn, fn, precision, recall, f1)`` at each threshold.

    A row is positive when ``score >= threshold``. All thresholds are counted in one
    (grouped) aggregate; each ratio is NULL when its divisor is 0.
    """
    thresholds = list(thresholds) if thresholds is not None else default_thresholds()
    by = list(by)
    s = q(score) if isinstance(score, str) else score
    src = df.where(q(label).isNotNull() & s.isNotNull())
    pos = q(label) == 1
    aggs = [F.count_if(pos).alias("__p"), F.count("*").alias("__all")]
    for i, t in enumerate(thresholds):
        hit = s >= F.lit(t)
        aggs += [F.count_if(hit & pos).alias(f"__tp{i}"), F.count_if(hit & ~pos).alias(f"__fp{i}")]
    row = src.groupBy(*[q(b).alias(b) for b in by]).agg(*aggs) if by else src.agg(*aggs)
    structs = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"__tp{i}").alias("tp"),
                                 F.col(f"__fp{i}").alias("fp"),
                                 (F.col("__all") - F.col("__p") - F.col(f"__fp{i}")).alias("tn"),
                                 (F.col("__p") - F.col(f"__tp{i}")).alias("fn"))
                        for i, t in enumerate(thresholds)])
    out = row.select(*by, F.inline(structs))
    precision = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    out = out.select(*by, "threshold", *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "tn", "fn")],
                     precision.alias("precision"), recall.alias("recall"))
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)


def compare_models(predictions: DataFrame, label: str, score: str = "probability", model: str = "model",
                   threshold: float = 0.15) -> DataFrame:
    """``(model, test_auc, f1, rank)`` from long predictions ``(model, label, score)``.

    AUC and F1 at ``threshold`` come from grouped aggregates over all models at once;
    ``rank`` is 1 for the highest AUC, ties sharing a rank (a window over one row per
    model).
    """
    aucs = roc_auc(predictions, label, score, by=[model]).select(model, F.col("auc").alias("test_auc"))
    f1 = threshold_sweep(predictions, label, score, [threshold], by=[model]).select(model, "f1")
    out = aucs.join(f1, model, "full")
    return out.withColumn("rank", F.rank().over(Window.orderBy(F.col("test_auc").desc_nulls_last())).cast("int"))


def choose_threshold(sweep: DataFrame, metric: str = "f1") -> DataFrame:
    """The row with the best non-null ``metric``; ties go to the lowest threshold."""
    return (sweep.where(F.col(metric).isNotNull())
            .orderBy(F.col(metric).desc(), F.col("threshold").asc()).limit(1))


def classify(df: DataFrame, score: str | Column, threshold: float = 0.15, out: str = "decision") -> DataFrame:
    """Add a 0/1 decision: 1 when ``score >= threshold``, NULL when the score is NULL."""
    s = q(score) if isinstance(score, str) else score
    return df.withColumn(out, F.when(s.isNotNull(), (s >= F.lit(threshold)).cast("int")))


def confusion_matrix(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """``(tn, fp, fn, tp)`` in one aggregate; empty cells are 0."""
    y, p = q(label), q(prediction)
    src = df.where(y.isNotNull() & p.isNotNull())
    return src.agg(F.count_if((y != 1) & (p != 1)).alias("tn"), F.count_if((y != 1) & (p == 1)).alias("fp"),
                   F.count_if((y == 1) & (p != 1)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"))


def probability_of_positive(col: str = "probability") -> Column:
    """The class-1 probability from a ``pyspark.ml`` probability vector."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col))[1]
