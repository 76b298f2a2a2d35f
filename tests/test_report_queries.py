"""Jobs without reference SQL: selection reports, PCA and the trained models, by what they promise."""

import os

import pytest
from pyspark.sql import functions as F
from riskframe.plans import cleaning, history, intake, modeling
from riskframe.plans.columns import APPLICATION_STRINGS
from riskframe.sources import csv, storage
from riskframe.sources.tables import HISTORY_TABLES, load


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.1")


def test_pca_shares_fall_and_stay_below_one(spark, sf001):
    rows = modeling.pca_two_components(spark, sf001).orderBy("component").collect()
    assert [r["component"] for r in rows] == [1, 2]
    assert rows[0]["variance"] >= rows[1]["variance"] > 0 and 0 < rows[0]["ratio"] + rows[1]["ratio"] <= 1 + 1e-9


def test_prepared_table_has_no_gaps(spark, sf001):
    table = cleaning.prepare_model_table(spark, sf001)
    assert 0 < table.count() <= load(spark, sf001, "applications").count()
    assert table.dropna().count() == table.count()


@pytest.mark.parametrize("job, extra, least", [
    (modeling.train_logistic, {}, 0.65), (modeling.train_default_boosted_trees, {}, 0.65), (modeling.train_pca_logistic, {}, 0.5),
    (modeling.train_tuned_boosted_trees, {"trials": modeling.TUNING_TRIALS}, 0.65),
    (modeling.train_balanced_logistic_grid, {"grid_size": len(modeling.LOGISTIC_GRID)}, 0.65)], ids=lambda j: getattr(j, "__name__", ""))
def test_trained_models_rank_held_out_applications(spark, sf01, job, extra, least):
    rows = {r["split"]: r.asDict() for r in job(spark, sf01).collect()}
    apps = load(spark, sf01, "applications").groupBy((F.col("app_id") % 5 == 0).alias("test")).agg(F.count("*"), F.sum("target"))
    sizes = {"test" if r[0] else "train": r[1:] for r in apps.collect()}
    assert {s: (r["rows"], r["positives"]) for s, r in rows.items()} == sizes
    assert rows["test"]["positives"] >= 50 and rows["test"]["auc"] > least
    assert all(r[k] == v for r in rows.values() for k, v in extra.items())
    assert all(0 < r.get("explained", 1) <= 1 for r in rows.values())


def test_models_are_compared_on_the_same_rows(spark, sf001):
    rows = sorted(modeling.compare_models(spark, sf001).collect(), key=lambda r: -r["test_auc"])
    assert {r["model"] for r in rows} == {"logistic", "pca_logistic", "boosted_default", "boosted_tuned", "logistic_balanced"}
    assert all(r["rank"] == 1 + sum(o["test_auc"] > r["test_auc"] for o in rows) and 0 <= (r["f1"] or 0) <= 1 for r in rows)
    alone = {r["split"]: r["auc"] for r in modeling.train_logistic(spark, sf001).collect()}
    assert alone["test"] == pytest.approx(next(r["test_auc"] for r in rows if r["model"] == "logistic"), abs=1e-9)


def test_model_matrix_has_no_gaps_and_one_entry_per_training_category(spark, sf001, tmp_path):
    matrix = {r["app_id"]: r for r in modeling.build_model_matrix(spark, sf001, out_dir=str(tmp_path / "m")).collect()}
    positions = storage.read_latest(spark, str(tmp_path / "m/positions")).orderBy("position").collect()
    apps = load(spark, sf001, "applications").collect()
    assert len(matrix) == len(apps)
    training = [a for a in apps if a["app_id"] % 5]
    entries = [(c, v) for c in APPLICATION_STRINGS for v in sorted({a[c] for a in training if a[c] is not None}, key=str.encode)]
    assert [(p["column_name"], p["value"]) for p in positions if p["value"] is not None] == entries
    incomes = [a["income"] for a in training if a["income"] is not None]
    for a in apps:
        got = matrix[a["app_id"]]["features"]
        assert len(got) == len(positions) and None not in got
        assert got[-len(entries):] == [float(a[c] == v) for c, v in entries]
        assert got[0] == pytest.approx(a["income"] if a["income"] is not None else sum(incomes) / len(incomes))


def test_scored_intake_is_compared_with_its_outcomes(spark, sf01):
    r = modeling.evaluate_scored_intake(spark, sf01).first()
    assert r["scored"] >= r["labelled"] == r["tp"] + r["fp"] + r["tn"] + r["fn"]
    assert r["positives"] == r["tp"] + r["fn"] >= 50 and r["auc"] >= 0.6


def test_refresh_promotes_the_better_model(spark, sf01):
    rows = {r["model"]: r for r in modeling.refresh_intake_model(spark, sf01).collect()}
    better = "refreshed" if rows["refreshed"]["auc"] > rows["current"]["auc"] else "current"
    assert [m for m, r in rows.items() if r["promoted"]] == [better]
    assert rows["refreshed"]["train_rows"] > rows["current"]["train_rows"]


def test_prepared_history_keeps_rows_and_has_no_gaps(spark, sf001, tmp_path):
    out = str(tmp_path / "prepared")
    report = history.prepare_history_tables(spark, sf001, out_dir=out).collect()
    for name in HISTORY_TABLES:
        table = storage.read_latest(spark, f"{out}/{name}")
        actions = {r["column_name"]: r["action"] for r in report if r["table_name"] == name}
        assert table.count() == history.labelled(spark, sf001, name).count()
        assert actions and all((c in table.columns) == (a in ("mean", "mode")) for c, a in actions.items())
        filled = [c for c in actions if c in table.columns]
        assert table.dropna(subset=filled).count() == table.count()


def test_csv_tables_come_back_typed(spark, tmp_path):
    rows = [(1, 0.5, " text, \"quoted\"", "7"), (2, float("nan"), "", None), (-3, float("inf"), None, "x")]
    df = spark.createDataFrame(rows, "a bigint, b double, c string, d string")
    csv.write_csv(df, str(tmp_path / "csv"))
    report = intake.load_csv_tables(spark, {"t": str(tmp_path / "csv")}, out_dir=str(tmp_path / "out")).collect()
    found = {r["column_name"]: (r["inferred_type"], r["rows"], r["nulls"]) for r in report}
    assert found == {"a": ("bigint", 3, 0), "b": ("double", 3, 0), "c": ("string", 3, 1), "d": ("string", 3, 1)}
    assert sorted(map(str, storage.read_latest(spark, str(tmp_path / "out/t")).collect())) == sorted(map(str, df.collect()))
