"""Run one job from the command line.

    python -m brigade <job> <table folder> [--show N] [--out FOLDER]

<job> is a job name such as popular_dishes or place_orders (see the README's job
table). The result is shown (default 20 rows) or written as Parquet to --out.
"""

import argparse
import importlib

from pyspark.sql import SparkSession

MODULES = ("brigade.plans.reports", "brigade.plans.listings", "brigade.plans.documents",
           "brigade.plans.planning", "brigade.plans.quality", "brigade.plans.tables", "brigade.plans.writes",
           "brigade.streaming.daily_sales", "brigade.streaming.place_orders_stream",
           "brigade.streaming.request_validation")


def find_job(name):
    for module in MODULES:
        job = getattr(importlib.import_module(module), name, None)
        if callable(job):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None):
    parser = argparse.ArgumentParser(prog="python -m brigade", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("location")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    args = parser.parse_args(argv)
    spark = (SparkSession.builder.appName(f"brigade-{args.job}")
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.ui.enabled", "false")
             .getOrCreate())
    result = find_job(args.job)(spark, args.location)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
