"""Salted joins equal plain joins; versioned tables commit whole."""

import pytest
from pyspark.sql import functions as F

from riskframe.operators.joins import hot_keys, join_to_many, salted_join
from riskframe.operators.labels import attach_label
from riskframe.sources import storage


@pytest.fixture()
def skewed(spark):
    # Key 7 holds 40 % of the rows; some keys have no label and some rows no key.
    big = spark.range(5000).select(
        F.when(F.col("id") % 5 < 2, F.lit(7)).when(F.col("id") % 97 == 0, F.lit(None))
        .otherwise(F.col("id") % 300).cast("long").alias("k"),
        (F.col("id") % 11).alias("v"))
    small = spark.range(250).select(F.col("id").alias("k"), (F.col("id") % 2).cast("int").alias("label"))
    return big, small


def test_hot_keys_finds_the_heavy_key(skewed):
    big, _ = skewed
    assert hot_keys(big, "k", fraction=0.1) == [7]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
def test_salted_join_equals_plain_join(skewed, how):
    big, small = skewed
    plain = big.join(small, "k", how)
    salted = salted_join(big, small, "k", how, salts=8, fraction=0.1)
    assert sorted(salted.columns) == sorted(plain.columns)
    salted = salted.select(*plain.columns)
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_join_to_many_equals_a_left_join_and_spreads_the_hot_key(spark, skewed):
    many, one = skewed
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        for k, v in zip(before, ("-1", "false")):
            spark.conf.set(k, v)
        plain, spread = one.join(many, "k", "left"), join_to_many(one, many, "k", salts=16)
        assert spread.columns == plain.columns
        assert spread.exceptAll(plain).count() == 0 and plain.exceptAll(spread).count() == 0
        tasks = spread.where("k = 7").groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) > 3 and max(r["count"] for r in tasks) < 1000  # of 2,000 rows
        assert plain.where("k = 7").select(F.spark_partition_id()).distinct().count() == 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_versions_commit_whole(spark, tmp_path):
    table = str(tmp_path / "t")
    first = storage.write_version(spark.range(3), table)
    second = storage.write_version(spark.range(5), table)
    assert storage.latest_version(spark, table) == second != first
    assert storage.read_latest(spark, table).count() == 5
    # A version without its commit marker is never read.
    (tmp_path / "t" / "v=99999999T999999999999-ffffffff").mkdir()
    assert storage.latest_version(spark, table) == second


def test_multi_table_versions_need_the_commit_marker(spark, tmp_path):
    table = str(tmp_path / "m")
    path = f"{table}/v={storage.new_version()}"
    spark.range(2).write.parquet(f"{path}/part")
    assert storage.latest_version(spark, table, marker=storage.COMMIT_MARKER) is None
    storage.commit(spark, path)
    assert storage.latest_version(spark, table, marker=storage.COMMIT_MARKER) == path


@pytest.mark.parametrize("fraction", [0.1, 1.0])  # with a hot key and without
def test_label_joins_gather_no_table_on_the_driver(skewed, capsys, fraction):
    big, small = skewed
    salted_join(big, small, "k", fraction=fraction).explain()
    bridge = small.select("k", F.col("k").alias("via"))
    attach_label(big.withColumnRenamed("k", "via"), small, "k", "label", via=bridge, via_key="via").explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 3 and "Broadcast" not in plans
