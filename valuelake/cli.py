"""Command line: list the jobs, or run one over a data folder.

    python -m valuelake list
    python -m valuelake run value_companies /data/landed --out /data/out/prices
    python -m valuelake run metric_series /data/landed --show 20

Jobs are the public functions of ``valuelake.plans`` that take
``(spark, data_dir)`` and return a DataFrame. ``--out`` writes Parquet (or
``--format``); without it the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from valuelake.plans import brief, fundamentals, incremental, metrics, news, valuation

MODULES = [fundamentals, metrics, valuation, news, incremental, brief]


def jobs() -> dict[str, Callable]:
    """Job name -> function, for every public job of the plans modules."""
    out = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            if params[:2] == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame",):
                out[name] = fn
    return dict(sorted(out.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="valuelake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet")
    run.add_argument("--mode", default="errorifexists")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master", default=None, help="Spark master for a local run")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see `python -m valuelake list`", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession
    builder = SparkSession.builder.appName(f"valuelake-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    df = registry[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode(args.mode).format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0
