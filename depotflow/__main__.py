"""Run one job from the command line and write its result as Parquet.

    python -m depotflow billing_vas /data/warehouse /lake/billing_vas [--cluster]

Loads and streams keep their own state below ``spark.checkpoint.dir``; their
returned fact is written to the output path as well.
"""

from __future__ import annotations

import argparse

from depotflow import jobs
from depotflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    names = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                   and getattr(getattr(jobs, n), "__module__", "") == "depotflow.jobs")
    parser = argparse.ArgumentParser(prog="depotflow", description="Run a warehouse data job on Spark.")
    parser.add_argument("job", choices=names)
    parser.add_argument("source", help="folder holding one <table>.parquet per source table")
    parser.add_argument("output", help="where the result is written as Parquet")
    parser.add_argument("--cluster", action="store_true", help="use the large-cluster sizing")
    args = parser.parse_args(argv)
    spark = build_session(cluster=args.cluster, app_name=f"depotflow-{args.job}")
    getattr(jobs, args.job)(spark, args.source).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
