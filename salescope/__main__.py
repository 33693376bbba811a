"""Run one query over a warehouse folder and show or save its result.

    python -m salescope --list
    python -m salescope sales_by_region /data/warehouse
    python -m salescope wide_sales_table /data/warehouse --out /data/out/wide --format parquet
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from salescope.config import RECOMMENDED_CONF
from salescope.plans.catalog import QUERIES, describe


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salescope", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder holding the warehouse tables")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="output format")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(QUERIES):
            print(f"{name:40s} {describe(name)}")
        return 0
    if args.query not in QUERIES or not args.base_dir:
        parser.error("give a query name from --list and a warehouse folder")
    builder = SparkSession.builder.appName(f"salescope {args.query}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = QUERIES[args.query](spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).option("header", "true").save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
