"""Command line: run one job and write its result as Parquet.

    python -m ridelake list
    python -m ridelake daily_kpis /data/exports /warehouse/out/daily_kpis
    python -m ridelake full-refresh /landing/orders /landing/attributes /warehouse/rides

A job name is any function of ``ridelake.jobs``; it reads the landed export
tables in the given folder. ``full-refresh`` loads two CSV export folders and
rebuilds the raw tables, the order fact and the daily KPI table under a root.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _job_names() -> list[str]:
    from ridelake import jobs

    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ridelake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, 'list' or 'full-refresh'")
    parser.add_argument("args", nargs="*", help="tables folder and output path (or full-refresh folders)")
    parser.add_argument("--mode", default="errorifexists", help="write mode of the output (default: errorifexists)")
    opts = parser.parse_args(argv)

    if opts.job == "list":
        print("\n".join(_job_names()))
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ridelake-{opts.job}").getOrCreate()
    if opts.job == "full-refresh":
        from ridelake.plans.loads import full_refresh

        if len(opts.args) != 3:
            parser.error("full-refresh needs: orders_folder attributes_folder root")
        full_refresh(spark, *opts.args)
        return 0

    from ridelake import jobs

    if opts.job not in _job_names():
        parser.error(f"unknown job {opts.job!r}; see 'python -m ridelake list'")
    if len(opts.args) != 2:
        parser.error("a job needs: tables_folder output_path")
    tables, output = opts.args
    getattr(jobs, opts.job)(spark, tables).write.mode(opts.mode).parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
