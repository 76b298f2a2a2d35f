"""The scheduled jobs run from their command line with locations as parameters."""

import os

from riskframe.plans import run
from riskframe.sources import storage


def test_features_job_writes_a_committed_csv_version(spark, sf0001, tmp_path):
    out = str(tmp_path / "final")
    first = run.main(["features", "--data", sf0001, "--out", out, "--local", "--shuffle-partitions", "4"])
    second = run.main(["features", "--data", sf0001, "--out", out, "--local", "--shuffle-partitions", "4"])
    assert storage.latest_version(spark, out) == second != first
    header = next(f for f in os.listdir(second) if f.endswith(".csv"))
    with open(os.path.join(second, header), encoding="utf-8") as fh:
        assert fh.readline().startswith("app_id,target,income")
    a = spark.read.option("header", True).csv(first)
    b = spark.read.option("header", True).csv(second)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_then_score(spark, sf0001, tmp_path):
    intake = str(tmp_path / "intake")
    run.main(["ingest", "--feed", f"{sf0001}/application_intake.parquet", "--out", intake, "--local"])
    scores = run.main(["score", "--data", sf0001, "--intake", intake, "--out", str(tmp_path / "scores"), "--local"])
    typed = spark.read.parquet(f"{storage.latest_version(spark, intake, marker=storage.COMMIT_MARKER)}/typed")
    scored = spark.read.parquet(scores)
    assert scored.count() == typed.count()
    counts = spark.read.parquet(f"{storage.latest_version(spark, intake, marker=storage.COMMIT_MARKER)}/counts").first()
    assert counts["read"] == counts["valid"] + counts["quarantined"]
    assert counts["written"] == typed.count() == counts["valid"] - counts["repeated"]
