"""Run one catalog job from the command line.

    python -m marquee <job> <source_dir> [--out PATH] [--format parquet|csv] [--show N]
    python -m marquee --list

Without ``--out`` the first rows are printed; with it the result is written there (replacing it).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marquee.plans import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marquee", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("source_dir", nargs="?", help="folder holding the raw catalog tables")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--query", help="SQL text over the stored tables, for run_sql")
    parser.add_argument("--as-of-year", type=int, help="year that content ages are counted to")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.source_dir or args.job not in job_names():
        parser.error("give a job from --list and a source folder")

    from marquee.session import build_session
    from marquee.sources.storage import CSV_OPTIONS

    spark = build_session(f"marquee-{args.job}", args.master)
    job, options = getattr(jobs, args.job), {}
    for name, value in (("query", args.query), ("as_of_year", args.as_of_year)):
        if value is not None:
            if name not in inspect.signature(job).parameters:
                parser.error(f"{args.job} takes no {name}")
            options[name] = value
    result = job(spark, args.source_dir, **options)
    if args.out:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.options(**CSV_OPTIONS)
        writer.save(args.out)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
