"""Run one job from the command line.

    python -m weft list
    python -m weft teacher_ranking_report /data/tables --show 20
    python -m weft word_count_job hdfs:///tables --master yarn --out hdfs:///results/words

Jobs are the functions of ``weft.plans`` and ``weft.streaming.jobs`` that take
(spark, root). ``--out`` writes the returned rows as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import accesslog, iplocation, kafka, people, visits, words
from .session import build_session
from .streaming import jobs as stream_jobs

MODULES = (visits, words, iplocation, accesslog, people, kafka, stream_jobs)


def available_jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="weft", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8] (default: from spark-submit)")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            print(name)
        return 0
    if args.job not in jobs or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; try 'list'")
    spark = build_session(args.master, app_name=f"weft-{args.job}")
    result = jobs[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
