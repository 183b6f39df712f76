"""Run one query from the command line.

    python -m plaintive QUERY BASE [--out PATH] [--master URL] [--show N]

QUERY is a query function name from ``plaintive.plans`` (for example
``raw_sector_report``), BASE the folder holding the Parquet tables. With
``--out`` the result is written there as Parquet; otherwise the first rows
are printed.
"""

from __future__ import annotations

import argparse
import sys

from .plans import analytics, complaints, labelling, labels, pages, reports, streams, topic
from .session import build_session

PLAN_MODULES = (complaints, reports, labels, labelling, topic, pages, streams, analytics)


def find_query(name: str):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m plaintive", description="Run one complaint-analytics query.")
    parser.add_argument("query")
    parser.add_argument("base", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    fn = find_query(args.query)
    spark = build_session(args.master, app_name=f"plaintive-{args.query}")
    df = fn(spark, args.base)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=60)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
