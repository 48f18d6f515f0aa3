"""Run one batch query from the command line.

    python -m emporium QUERY SOURCE_DIR [--day YYYY-MM-DD] [--limit N] [--out PATH] [--show N]

With --out the result is written as Parquet to PATH (a new folder); otherwise the first
rows are printed. Derived layers are kept under the session's spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from .plans import queries


def _query_names() -> list[str]:
    return sorted(
        n for n, f in vars(queries).items()
        if inspect.isfunction(f) and f.__module__ == queries.__name__ and n != "warehouse"
        and list(inspect.signature(f).parameters)[:2] == ["spark", "source_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m emporium", description="Run one warehouse query.")
    parser.add_argument("query", choices=_query_names())
    parser.add_argument("source_dir", help="folder holding one Parquet dataset per raw table")
    parser.add_argument("--day", help="report day (UTC+8), for the daily reports")
    parser.add_argument("--limit", type=int, help="number of rows of a top-k report")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"emporium-{args.query}").config("spark.ui.enabled", "false").getOrCreate()
    fn = getattr(queries, args.query)
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.day and "day" in params:
        kwargs["day"] = args.day
    if args.limit and "limit" in params:
        kwargs["limit"] = args.limit
    df = fn(spark, args.source_dir, **kwargs)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
