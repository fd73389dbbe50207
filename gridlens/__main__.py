"""Command-line entry points for schedulers.

    python -m gridlens analytics --readings PATH --out DEST
    python -m gridlens ingest    --readings PATH --out FOLDER
    python -m gridlens train     --readings PATH --models ROOT
    python -m gridlens predict   --readings PATH --models ROOT --out PATH [--n 500 | --all]
    python -m gridlens merge     --readings PATH --files PATH --table FOLDER

``--readings`` is a Parquet path of raw reading records or, with
``--text``, of delimited meter files with a header.  ``merge`` adds newly
delivered records to a lasting table of current readings.  Every job
fails with an error (and writes nothing) on a missing or empty input.
The Spark session comes from the environment (spark-submit settings).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="gridlens")
    sub = p.add_subparsers(dest="job", required=True)
    a = sub.add_parser("analytics", help="publish the three analytics reports")
    a.add_argument("--readings", required=True)
    a.add_argument("--out", required=True)
    a.add_argument("--grain", default="second", choices=["second", "minute", "hour"])
    i = sub.add_parser("ingest", help="parse raw records into readings and quarantine")
    i.add_argument("--readings", required=True)
    i.add_argument("--out", required=True)
    t = sub.add_parser("train", help="fit, evaluate and publish the voltage models")
    t.add_argument("--readings", required=True)
    t.add_argument("--models", required=True)
    t.add_argument("--seed", type=int, default=42)
    r = sub.add_parser("predict", help="score readings with the latest completed models")
    r.add_argument("--readings", required=True)
    r.add_argument("--models", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--n", type=int, default=500)
    r.add_argument("--all", action="store_true", help="score every complete reading")
    m = sub.add_parser("merge", help="merge new records into the lasting readings table")
    m.add_argument("--readings", required=True)
    m.add_argument("--files", required=True, help="the delivery log (Parquet)")
    m.add_argument("--table", required=True)
    for job in (a, i, t, r):
        job.add_argument("--text", action="store_true", help="the readings are meter text files")
        job.add_argument("--sep", default=";")
        job.add_argument("--null-value", default="?")
        job.add_argument("--date-format", default="d/M/yyyy")
        job.add_argument("--meter-id", type=int, default=0)
    args = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"gridlens-{args.job}").getOrCreate()
    readings = args.readings
    if getattr(args, "text", False):
        from gridlens.sources.text import read_raw_text

        readings = read_raw_text(spark, args.readings, args.meter_id, args.sep, args.null_value, args.date_format)
    if args.job == "analytics":
        from gridlens.plans.analytics import analytics_job

        analytics_job(spark, readings, args.out, args.grain)
    elif args.job == "ingest":
        from gridlens.plans.readings import ingest_job

        ingest_job(spark, readings, args.out)
    elif args.job == "train":
        from gridlens.plans.training import train_job

        result = train_job(spark, readings, args.models, args.seed)
        for line in result.metrics:
            print(line)
    elif args.job == "predict":
        from gridlens.plans.prediction import predict_job

        predict_job(spark, readings, args.models, args.out, None if args.all else args.n)
    elif args.job == "merge":
        from gridlens.plans.readings import merge_job

        print(f"{len(merge_job(spark, readings, args.files, args.table))} days changed")
    return 0


if __name__ == "__main__":
    sys.exit(main())
