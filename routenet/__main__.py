"""Run one query from the command line: ``python -m routenet QUERY FEED_DIR [--rows N]``.

Prints the first rows of the result.  ``--list`` prints the query names.  The session
comes from the usual Spark configuration (``spark-submit`` or ``spark-defaults.conf``);
``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import inspect

from routenet import jobs


def query_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == "routenet.jobs" and not n.startswith("_") and n != "net_of"
        and list(inspect.signature(f).parameters)[:2] == ["spark", "feed_dir"]
        and all(p.default is not p.empty for p in list(inspect.signature(f).parameters.values())[2:])
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="routenet", description="Run a route-network query.")
    parser.add_argument("query", nargs="?", help="query name")
    parser.add_argument("feed_dir", nargs="?", help="folder holding the five feed tables")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(query_names()))
        return
    if args.query not in query_names():
        parser.error(f"unknown query {args.query!r}; see --list")
    if not args.feed_dir:
        parser.error("FEED_DIR is required")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"routenet-{args.query}").getOrCreate()
    getattr(jobs, args.query)(spark, args.feed_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
