"""Model reviews and the scorecard, by what they promise and against hand-worked cases."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskframe.operators.evaluation import roc_auc
from riskframe.operators.ranks import global_rank
from riskframe.plans import ledger, review, scorecard
from riskframe.sources.tables import load


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.1")


def test_ranks_run_through_all_partitions(spark):
    rows = spark.range(5000).select(F.col("id"), (F.col("id") * 7919 % 50).alias("v")).repartition(7)
    got = [(r["v"], r["id"]) for r in global_rank(rows, ["v", "id"]).orderBy("rank").collect()]
    assert got == sorted(got) and len(got) == 5000
    assert global_rank(rows, ["v", "id"]).agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()[:] == (1, 5000, 5000)


def test_open_credits_by_hand(spark):
    # Client 1: days -10..-5 and -7..-3 overlap; one is still open; one ends before it starts; one starts too late.
    rows = [(1, -10, -5, "Closed", 100.0), (1, -7, -3, "Closed", 50.0), (1, -7, None, "Active", float("nan")), (1, -4, -9, "Closed", 9.0),
            (1, 0, 5, "Closed", 9.0), (1, -20, None, "Closed", 9.0), (2, -5, -5, "Closed", None)]
    credits = spark.createDataFrame(rows, "app_id long, days_credit int, days_enddate_fact int, credit_active string, credit_sum double")
    made = spark.createDataFrame([(1, -1), (2, -1), (3, -1)], "app_id long, day int")
    got = {r["app_id"]: tuple(r)[1:] for r in ledger.open_credits(credits, made).collect()}
    assert got == {1: (3, -7, 150.0, 1), 2: (1, -5, None, 0), 3: (0, None, None, 0)}


def test_each_quarter_is_scored_by_a_model_of_the_past(spark, sf001, tmp_path):
    got = {str(r["quarter"]): r for r in review.backtest_by_quarter(spark, sf001, str(tmp_path)).collect()}
    apps = load(spark, sf001, "applications").select(F.trunc("applied_at", "quarter").cast("string"), "target").collect()
    sizes, positives = Counter(q for q, _ in apps), Counter(q for q, y in apps if y == 1)
    quarters = sorted(sizes)
    assert sorted(got) == quarters[1:] == sorted(os.listdir(tmp_path))
    for q, r in got.items():
        assert r["train_rows"] == sum(n for o, n in sizes.items() if o < q) and r["train_positives"] == sum(n for o, n in positives.items() if o < q)
        assert (r["test_rows"], r["test_positives"]) == (sizes[q], positives[q]) and (r["auc"] is None) == (positives[q] == 0)


def test_group_counts_add_up(spark):
    rows = [(0, True, "a"), (0, False, "a"), (1, True, None), (1, False, None), (0, False, "b")]
    df = spark.createDataFrame(rows, "target int, declined boolean, g string")
    got = {(r["attribute"], r["group_value"]): tuple(r)[2:] for r in review.group_decisions(df, {"g": F.col("g"), "all": F.lit(7)}).collect()}
    assert got == {("g", "a"): (2, 2, 1, 1, 0.5, 0.5), ("g", None): (2, 0, 1, 0, 0.5, None), ("g", "b"): (1, 1, 0, 0, 0.0, 0.0),
                   ("all", "7"): (5, 3, 2, 1, 0.4, 1 / 3)}


def test_decisions_are_audited_for_every_attribute(spark, sf001):
    got = review.audit_decisions_by_group(spark, sf001)
    totals = got.groupBy("attribute").agg(*[F.sum(c) for c in ("applications", "repaid", "declined", "declined_repaid")]).collect()
    assert {r[0] for r in totals} == {"bureau_count", "age", "gender", "income_type", "education"}
    assert len({tuple(r)[1:] for r in totals}) == 1
    assert totals[0][1] == load(spark, sf001, "applications").where("app_id % 5 = 0").count()


def test_corrected_probabilities_mean_real_risks(spark, sf01):
    rows = sorted(review.calibrate_balanced_model(spark, sf01).collect(), key=lambda r: r["bucket"])
    assert [r["bucket"] for r in rows] == list(range(1, 11))
    for column in ("raw_mean", "corrected_mean"):
        assert [r[column] for r in rows] == sorted(r[column] for r in rows)
    n, share = sum(r["applications"] for r in rows), sum(r["positives"] for r in rows) / sum(r["applications"] for r in rows)
    assert abs(sum(r["corrected_mean"] * r["applications"] for r in rows) / n - share) <= share / 2
    assert sum(r["raw_mean"] * r["applications"] for r in rows) / n > 2 * share


def test_fills_by_class_flatter_the_model(spark, sf01):
    rows = {r["split"]: r for r in review.measure_imputation_leak(spark, sf01).collect()}
    assert rows["test"]["leak"] > 0.02 and rows["test"]["auc_train_only"] > 0.5
    assert rows["test"]["leak"] == pytest.approx(rows["test"]["auc_by_class"] - rows["test"]["auc_train_only"])


def test_reasons_lower_the_risk_of_declined_applications(spark, sf001):
    got = review.explain_declined_intake(spark, sf001).collect()
    assert got and all(r["probability"] >= 0.15 and r["effect"] > 0 and 1 <= r["rank"] <= 3 for r in got)
    by_app = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        by_app.setdefault(r["app_id"], []).append(r["effect"])
    assert all(e == sorted(e, reverse=True) for e in by_app.values())


def test_scorecard_bins_by_hand(spark):
    values = [None, float("nan"), *range(1, 11), 10, 10]
    rows = [(i, i % 3 == 0, None if v is None else float(v), "xyz"[i % 3] if i % 4 else None) for i, v in enumerate(values)]
    df = spark.createDataFrame([(i, int(y), v, s) for i, y, v, s in rows] + [(99, 0, 4.0, "new")], "app_id long, target int, v double, s string")
    card, scores = scorecard.fit_scorecard(df, F.col("app_id") < 99, ["v"], ["s"])
    card = {(r["column_name"], r["bin"]): r for r in card.collect()}
    present = sorted(float(v) for v in range(1, 11)) + [10.0, 10.0]
    uppers = sorted({present[math.ceil(k * 12 / 10) - 1] for k in range(1, 10)})
    assert [card["v", b]["upper"] for b in sorted(b for c, b in card if c == "v") if b] == uppers
    assert card["v", 0]["applications"] == 2 and card["v", 0]["upper"] is None
    assert [card["s", b]["value"] for b in sorted(b for c, b in card if c == "s")] == [None, "x", "y", "z"]
    bad = sum(y for _, y, _, _ in rows)
    r = card["v", 0]
    assert r["weight"] == pytest.approx(math.log((2 - r["positives"] + 0.5) / (r["positives"] + 0.5) * bad / (len(rows) - bad)))
    place = 1 + sum(u < 4.0 for u in uppers)
    assert scores.where("app_id = 99").first()["score"] == card["v", place]["points"]


def test_scorecard_ranks_held_out_applications(spark, sf01):
    card, scores = scorecard.fit_scorecard(load(spark, sf01, "applications"), F.col("app_id") % 5 != 0)
    assert roc_auc(scores.where("app_id % 5 = 0"), "target", -F.col("score")).first()["auc"] > 0.6
    assert card.groupBy("column_name").agg(F.sum("applications").alias("n")).select("n").distinct().count() == 1
