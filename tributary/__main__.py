"""Run one job from the command line.

    spark-submit --py-files tributary.zip tributary/__main__.py <job> <tables_dir> <output_dir> [--format parquet]
    python -m tributary <job> <tables_dir> <output_dir>

``job`` is a job name such as ``account_totals`` or ``user_sessions`` (see
``python -m tributary --list``).  The job's result is written to
``output_dir`` in the chosen format; jobs with their own sinks also write
those under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

from pyspark.sql import SparkSession

import tributary.plans as plans


def available_jobs() -> dict[str, object]:
    jobs = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"tributary.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_"):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tributary", description="Run one tributary job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.tables_dir or not args.output_dir:
        parser.error("give a known job, a tables folder and an output folder")
    spark = SparkSession.builder.appName(f"tributary-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    result.write.format(args.format).save(args.output_dir)


if __name__ == "__main__":
    main()
