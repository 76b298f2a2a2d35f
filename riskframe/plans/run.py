"""Run the scheduled jobs from the command line, with input and output locations as parameters.

    python -m riskframe.plans.run ingest   --feed DIR/application_intake.parquet --out DIR/intake
    python -m riskframe.plans.run features --data DIR --out DIR/final_features
    python -m riskframe.plans.run tune     --data DIR --out DIR/boosted_tuned
    python -m riskframe.plans.run score    --data DIR --intake DIR/intake --out DIR/scores [--model PATH]

Every job writes a new committed version under ``--out`` and prints its path; a rerun
after a stop writes a fresh complete version and leaves earlier ones untouched. The
session keeps the launcher's master; pass ``--local`` to run on this machine.
"""

from __future__ import annotations

import argparse

from riskframe.session import build_session
from riskframe.sources import storage


def main(argv=None) -> str:
    parser = argparse.ArgumentParser(prog="riskframe.plans.run")
    parser.add_argument("job", choices=["ingest", "features", "tune", "score"])
    parser.add_argument("--data", help="folder with one <table>.parquet per source table")
    parser.add_argument("--feed", help="intake feed files (Parquet or CSV)")
    parser.add_argument("--feed-format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--intake", help="output folder of a previous ingest run")
    parser.add_argument("--model", help="saved intake model to score with (trained from --data if absent)")
    parser.add_argument("--out", required=True, help="output table folder")
    parser.add_argument("--local", action="store_true", help="run on local[*] instead of the launcher's master")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)

    spark = build_session("local[*]" if args.local else None, shuffle_partitions=args.shuffle_partitions)
    if args.job == "ingest":
        from riskframe.plans.intake import ingest_job

        path = ingest_job(spark, args.feed, args.out, fmt=args.feed_format)
    elif args.job == "features":
        from riskframe.plans.features import build_final_feature_table_job

        path = build_final_feature_table_job(spark, args.data, args.out)
    elif args.job == "tune":
        from riskframe.plans.modeling import tune_boosted_trees

        tune_boosted_trees(spark, args.data, out_dir=args.out)
        path = storage.latest_version(spark, args.out, marker=storage.COMMIT_MARKER)
    else:
        from riskframe.plans.modeling import score_new_applications_job

        run = storage.latest_version(spark, args.intake, marker=storage.COMMIT_MARKER)
        typed = spark.read.parquet(f"{run}/typed")
        path = score_new_applications_job(spark, args.data, typed, args.out, model_path=args.model)
    print(path)
    return path


if __name__ == "__main__":
    main()
