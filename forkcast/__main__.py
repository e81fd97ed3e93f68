"""Command line: ``python -m forkcast list`` or
``spark-submit -m forkcast run JOB --data DIR --out PATH [--format parquet|csv|json]``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from forkcast.jobs import all_jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="forkcast")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the source tables")
    run.add_argument("--out", required=True, help="where to write the result (must not exist yet)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--ui", action="store_true", help="serve the Spark web UI while the job runs")
    args = parser.parse_args(argv)
    jobs = all_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = (
        SparkSession.builder.appName(f"forkcast-{args.job}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .getOrCreate()
    )
    result = jobs[args.job](spark, args.data)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").option("escape", '"').csv(args.out)
    else:
        getattr(writer, args.format)(args.out)


if __name__ == "__main__":
    main()
