"""Run one job from the command line.

    python -m tagpulse JOB BASE_DIR [--out PATH] [--show N] [--master local[8]] [--work DIR]
                       [--servers HOST:PORT] [--interval SECONDS]

BASE_DIR holds the landed tables (``topic_records.parquet``, ``feed_lines.parquet``,
``search_results.parquet``).  With ``--out`` the result is written as parquet; otherwise the
first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tagpulse.plans import feed_jobs, parsed_jobs, search_jobs, stream_jobs, table_jobs, topic_jobs

MODULES = (topic_jobs, search_jobs, feed_jobs, stream_jobs, table_jobs, parsed_jobs)


def jobs() -> dict:
    """Every public job of ``(spark, base_dir, ...)`` in the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m tagpulse", description="Run one tagpulse job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("base_dir", help="folder holding the landed tables")
    parser.add_argument("--out", help="write the result here as parquet (a new folder)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master for a local run, for example local[8]")
    parser.add_argument("--work", help="checkpoint and output folder of a streaming job (resumes when reused)")
    parser.add_argument("--servers", help="broker of the live topic, for jobs that take one")
    parser.add_argument("--interval", type=float, help="seconds between micro-batches of a job that keeps running")
    args = parser.parse_args(argv)

    fn = available[args.job]
    given = {name: getattr(args, name) for name in ("work", "servers", "interval") if getattr(args, name) is not None}
    if unknown := given.keys() - inspect.signature(fn).parameters.keys():
        parser.error(f"{args.job} does not take --{', --'.join(sorted(unknown))}")

    from tagpulse.session import build_session

    spark = build_session(args.master)
    result = fn(spark, args.base_dir, **given)
    if args.out:
        result.write.parquet(args.out)  # refuses an existing folder rather than replacing it
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
