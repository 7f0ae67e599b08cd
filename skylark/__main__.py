"""Run a query on tables, or a whole job on raw files.

    python -m skylark weather.station_means /data/tables --output /data/out/means
    python -m skylark rank-pages '/data/dump/*.bz2' --output /data/out/ranks
    python -m skylark predict-presence /data/new --model /data/out/forest/model --output /data/out/seen

A query is named as ``<module>.<function>`` of :mod:`skylark.queries` (modules
``weather``, ``links``, ``snapshot``, ``checklists``).  Its result is written as
Parquet to ``--output``, or shown with ``--show``.  Jobs are those of
:mod:`skylark.jobs`; they write their files into ``--output``.
"""

from __future__ import annotations

import argparse
import importlib

from skylark.jobs import JOBS
from skylark.session import build_session

MODULES = ("weather", "links", "snapshot", "checklists")


def resolve(name: str):
    module, _, function = name.partition(".")
    if module not in MODULES or not function or function.startswith("_"):
        raise SystemExit(f"unknown query {name!r}; use <module>.<function> with module in {MODULES}, "
                         f"or a job: {', '.join(JOBS)}")
    query = getattr(importlib.import_module(f"skylark.queries.{module}"), function, None)
    if not callable(query):
        raise SystemExit(f"unknown query {name!r}")
    return query


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m skylark", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", help=f"<module>.<function>, e.g. weather.station_means, or one of {', '.join(JOBS)}")
    parser.add_argument("input", help="folder holding the input tables as <name>.parquet; for a job, its raw files")
    parser.add_argument("--output", help="write the result here")
    parser.add_argument("--model", help="folder of a saved forest, for predict-presence")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)
    job = JOBS.get(args.query)
    query = None if job else resolve(args.query)
    if job and not args.output:
        raise SystemExit(f"{args.query} needs --output")
    spark = build_session(args.master) if args.master else build_session()
    if job:
        result = job(spark, args.input, args.output, args.model)
    else:
        result = query(spark, args.input)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
