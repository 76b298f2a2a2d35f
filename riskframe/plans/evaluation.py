"""Evaluation jobs for the fixed risk score ``1 - ext_score_2`` (higher is riskier)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import evaluation
from riskframe.sources.tables import APPLICATIONS, KEY, LABEL, load

DECISION_THRESHOLD = 0.15  # the operating threshold the project decides at
SCORE_SQL = "1 - ext_score_2"


def risk_score() -> Column:
    return F.lit(1.0) - F.col("ext_score_2")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = load(spark, data_dir, APPLICATIONS)
    return apps.select(KEY, LABEL, "contract_type", risk_score().alias("score"))


def _split() -> Column:
    return F.when(F.col(KEY) % 5 == 0, F.lit("test")).otherwise(F.lit("train"))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ROC point per distinct score."""
    return evaluation.roc_curve(_scored(spark, data_dir), LABEL, "score")


ROC_CURVE_SQL = f"""
WITH s AS (SELECT target, {SCORE_SQL} AS score FROM applications WHERE target IS NOT NULL AND ext_score_2 IS NOT NULL),
c AS (SELECT score, count_if(target = 1) AS pos, count_if(target <> 1) AS neg FROM s GROUP BY score)
SELECT score AS threshold,
       CAST(sum(neg) OVER (ORDER BY score DESC) AS DOUBLE) / nullif(sum(neg) OVER (), 0) AS fpr,
       CAST(sum(pos) OVER (ORDER BY score DESC) AS DOUBLE) / nullif(sum(pos) OVER (), 0) AS tpr
FROM c
"""


def roc_auc_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the score on training and on test applications."""
    return evaluation.roc_auc(_scored(spark, data_dir).withColumn("split", _split()), LABEL, "score", by=["split"])


def _auc_sql(group: str) -> str:
    return f"""
WITH s AS (SELECT {group} AS g, target, {SCORE_SQL} AS score FROM applications
           WHERE target IS NOT NULL AND ext_score_2 IS NOT NULL),
c AS (SELECT g, score, count_if(target = 1) AS pos, count_if(target <> 1) AS neg FROM s GROUP BY g, score),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY g ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
              AS below FROM c)
SELECT g, sum(pos) AS positives, sum(neg) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (2 * below + neg)) / (2.0 * sum(pos) * sum(neg)) END AS auc
FROM r GROUP BY g
"""


ROC_AUC_BY_SPLIT_SQL = ("SELECT g AS split, CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives, "
                        "auc FROM (" + _auc_sql("CASE WHEN app_id % 5 = 0 THEN 'test' ELSE 'train' END") + ")")


def roc_auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the score within each contract type (NULL forms its own group)."""
    return evaluation.roc_auc(_scored(spark, data_dir), LABEL, "score", by=["contract_type"])


ROC_AUC_BY_SEGMENT_SQL = ("SELECT g AS contract_type, CAST(positives AS BIGINT) AS positives, "
                          "CAST(negatives AS BIGINT) AS negatives, auc FROM (" + _auc_sql("contract_type") + ")")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 at thresholds 0.05, 0.10, ..., 0.95."""
    return evaluation.threshold_sweep(_scored(spark, data_dir), LABEL, "score")


def sweep_sql(source: str, score: str, thresholds=None) -> str:
    grid = thresholds or evaluation.default_thresholds()
    values = ", ".join(f"({t})" for t in grid)
    return f"""
WITH s AS (SELECT target, {score} AS score FROM {source} WHERE target IS NOT NULL AND ({score}) IS NOT NULL),
t AS (SELECT CAST(col0 AS DOUBLE) AS threshold FROM (VALUES {values})),
c AS (SELECT threshold, count_if(score >= threshold AND target = 1) AS tp, count_if(score >= threshold AND target <> 1) AS fp,
             count_if(score < threshold AND target <> 1) AS tn, count_if(score < threshold AND target = 1) AS fn
      FROM t, s GROUP BY threshold),
p AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c)
SELECT threshold, tp, fp, tn, fn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM p
"""


THRESHOLD_SWEEP_SQL = sweep_sql("applications", SCORE_SQL)


def choose_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sweep threshold with the best F1 (lowest threshold on ties)."""
    best = evaluation.choose_threshold(threshold_sweep(spark, data_dir), "f1")
    return best.select("threshold", "f1", "precision", "recall")


CHOOSE_THRESHOLD_SQL = ("SELECT threshold, f1, precision, recall FROM (" + THRESHOLD_SWEEP_SQL +
                        ") WHERE f1 IS NOT NULL ORDER BY f1 DESC, threshold LIMIT 1")


def classify_at_threshold(spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """A 0/1 decision for every application at the operating threshold."""
    return evaluation.classify(_scored(spark, data_dir), "score", threshold).select(KEY, "score", "decision")


CLASSIFY_AT_THRESHOLD_SQL = f"""
SELECT app_id, {SCORE_SQL} AS score, CASE WHEN ext_score_2 IS NULL THEN NULL
       WHEN {SCORE_SQL} >= 0.15 THEN 1 ELSE 0 END AS decision FROM applications
"""


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Counts of the four outcomes of the decision at the operating threshold."""
    decided = evaluation.classify(_scored(spark, data_dir), "score", threshold)
    return evaluation.confusion_matrix(decided, LABEL, "decision")


CONFUSION_MATRIX_SQL = f"""
SELECT count_if(target <> 1 AND {SCORE_SQL} < 0.15) AS tn, count_if(target <> 1 AND {SCORE_SQL} >= 0.15) AS fp,
       count_if(target = 1 AND {SCORE_SQL} < 0.15) AS fn, count_if(target = 1 AND {SCORE_SQL} >= 0.15) AS tp
FROM applications WHERE target IS NOT NULL AND ext_score_2 IS NOT NULL
"""
