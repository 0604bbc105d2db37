"""Command line: run one job over a data folder and show or store its result.

    python -m tessera list
    python -m tessera export /data/tables house_cells "price%rooms" "|" houses [--out DIR]
    python -m tessera run merge_listing_profiles /data/tables [--out DIR] [--show 20] [--master local[8]]

``--out`` is passed to jobs that write outputs; without it they write into a new run folder
under ``spark.checkpoint.dir``. ``--save PATH`` stores the returned table as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tessera.plans import corpus, deliveries, dumps, friends, houses, keyvalues, links, membership, places, points, reviews, schools, sites
from tessera.streaming import jobs as streaming

MODULES = (sites, schools, houses, dumps, friends, links, keyvalues, corpus, membership, points, places, deliveries, reviews, streaming)


def _jobs() -> dict[str, object]:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "base"] and rest_defaulted and sig.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    export = sub.add_parser("export", help="export a cell table as delimited lines into a dated folder")
    export.add_argument("base", help="folder holding <table>.parquet inputs")
    export.add_argument("arguments", nargs=4, metavar=("TABLE", "COLUMNS", "SEPARATOR", "NAME"), help="columns are separated by %%")
    export.add_argument("--out", help="folder for the dated export")
    export.add_argument("--master", default=None, help="Spark master when no session is configured")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("base", help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="output folder for jobs that write results")
    run.add_argument("--save", help="store the returned table as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--master", default=None, help="Spark master when no session is configured")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.command == "export":
        from tessera.session import build_session

        sites.export_table_by_arguments(build_session(args.master), args.base, args.out, tuple(args.arguments))
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; try 'list'", file=sys.stderr)
        return 2
    from tessera.session import build_session

    spark = build_session(args.master)
    fn = jobs[args.job]
    kwargs = {"out": args.out} if args.out and "out" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.base, **kwargs)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
