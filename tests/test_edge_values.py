"""Values that ordinary tables rarely hold: infinities, null groups, padded and empty texts."""

import numpy as np
from pyspark.sql import functions as F

from riskframe.operators import evaluation, missing
from riskframe.operators.quantiles import exact_quantiles
from riskframe.sources.csv import read_csv, write_csv


def test_quantiles_end_on_infinities(spark):
    values = [float("-inf")] * 3 + [float(i) for i in range(200)] + [float("inf")] * 5
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r["p"]: r["value"] for r in exact_quantiles(df, ["v"], [0.0, 0.25, 0.5, 1.0], buckets=4, direct_limit=4).collect()}
    finite = np.sort(values)
    assert got == {0.0: float("-inf"), 0.25: np.quantile(finite, 0.25), 0.5: np.quantile(finite, 0.5), 1.0: float("inf")}


def test_null_group_has_its_own_auc(spark):
    rows = [(None, 1, 0.9), (None, 0, 0.1), ("a", 1, 0.2), ("a", 0, 0.8)]
    df = spark.createDataFrame(rows, "g string, y int, s double")
    assert {r["g"]: r["auc"] for r in evaluation.roc_auc(df, "y", "s", by=["g"]).collect()} == {None: 1.0, "a": 0.0}
    assert evaluation.roc_curve(df, "y", "s", by=["g"]).where("g IS NULL").count() == 2


def test_csv_keeps_padding_and_empty_texts(spark, tmp_path):
    rows = [(1, " lead"), (2, "trail "), (3, ""), (4, None), (5, "  ")]
    write_csv(spark.createDataFrame(rows, "id int, s string"), str(tmp_path / "t"))
    assert [r["s"] for r in read_csv(spark, str(tmp_path / "t")).orderBy(F.col("id").cast("int")).collect()] == [r[1] for r in rows]


def test_clean_nulls_uses_its_threshold(spark):
    df = spark.createDataFrame([(y, v) for y in (0, 1) for v in (None, 1.0, 2.0)], "y int, v double")
    assert "v" in missing.clean_nulls(df, "y", threshold=50)[1].columns
    assert "v" not in missing.clean_nulls(df, "y", threshold=10)[1].columns


def test_csv_without_line_breaks_is_split_over_tasks(spark, tmp_path):
    write_csv(spark.range(20_000).select("id", F.lit('a "quoted, value"').alias("s")).coalesce(1), str(tmp_path / "t"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        whole, parts = (read_csv(spark, str(tmp_path / "t"), line_breaks=b) for b in (True, False))
        assert whole.rdd.getNumPartitions() == 1 and parts.rdd.getNumPartitions() > 3
        assert whole.exceptAll(parts).count() == 0 and parts.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_running_totals_over_several_ranges(spark):
    rows = [(g, float(i), i % 5) for g in ("a", None) for i in range(500)]
    counts = spark.createDataFrame(rows, "g string, score double, n int").repartition(6)
    for descending in (True, False):
        for r in evaluation.running_totals(counts, "score", ["n"], ["g"], descending).collect():
            covered = range(int(r["score"]), 500) if descending else range(int(r["score"]) + 1)
            assert r["cum_n"] == sum(i % 5 for i in covered) and r["total_n"] == 1000
