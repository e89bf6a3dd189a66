"""Run one job over a data folder and write its result as Parquet.

    python -m bucketscope prefix_cost_report /data/storage /reports/prefix_costs
    python -m bucketscope --list

The output folder must not exist yet; jobs never overwrite stored results.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from bucketscope.plans import access, ingest, models, patterns, report, snapshots, storage, usage

_MODULES = (report, access, storage, snapshots, ingest, models, usage, patterns)


def batch_jobs() -> dict:
    """Every ``job(spark, data_dir, ...)`` of the plan modules, by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and all(
                p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values() if p.name not in ("spark", "data_dir")
            ):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m bucketscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--as-of", help="reporting instant, UTC (ISO 8601), for jobs that take one")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = batch_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.data_dir or not args.output:
        parser.error("give a job from --list, a data folder and an output folder")
    job = jobs[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(job).parameters:
        kwargs["as_of"] = dt.datetime.fromisoformat(args.as_of)
    spark = SparkSession.builder.appName(f"bucketscope-{args.job}").getOrCreate()
    job(spark, args.data_dir, **kwargs).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
