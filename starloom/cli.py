"""Command-line entry points for the warehouse jobs.

    python -m starloom.cli fct_orders_load --folder SRC --start 1995-01-01 --end 1996-01-01 [--namespace NS]
    python -m starloom.cli fct_lineitem_load --folder SRC --start 1995-01-01 --end 1996-01-01 [--namespace NS]
    python -m starloom.cli backfill_orders --folder SRC --start 1992-01-01 --end 1999-01-01 --namespace NS
    python -m starloom.cli dim_date_build --folder SRC [--namespace NS]
    python -m starloom.cli dim_customer_snapshot --folder SRC [--namespace NS]

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and the shared ``spark.checkpoint.dir`` are whatever spark-submit or
the environment configures.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="starloom")
    p.add_argument("job", choices=["fct_orders_load", "fct_lineitem_load", "backfill_orders", "dim_date_build",
                                   "dim_customer_snapshot"])
    p.add_argument("--folder", required=True, help="folder holding the source tables as <name>.parquet")
    p.add_argument("--start", help="window start, inclusive (yyyy-MM-dd)")
    p.add_argument("--end", help="window end, exclusive (yyyy-MM-dd)")
    p.add_argument("--namespace", help="namespace of the target tables (created if absent)")
    p.add_argument("--max-months", type=int, help="backfill: stop after this many months")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"starloom-{args.job}").getOrCreate()
    from .plans import dimensions, jobs
    from .session import create_namespace, work_root

    if args.namespace and not spark.catalog.databaseExists(args.namespace):
        create_namespace(spark, args.namespace, f"{work_root(spark)}/warehouse/{args.namespace}.db")
    if args.job in ("fct_orders_load", "fct_lineitem_load"):
        if not (args.start and args.end):
            raise SystemExit("--start and --end are required")
        fn = jobs.fct_orders_load if args.job == "fct_orders_load" else jobs.fct_lineitem_load
        out = fn(spark, args.folder, args.start, args.end, namespace=args.namespace)
        print(f"{args.job}: {out.count()} rows stored")
    elif args.job == "backfill_orders":
        table, n = jobs.fct_orders_backfill(
            spark, args.folder, args.start or "1992-01-01", args.end or "1999-01-01",
            namespace=args.namespace, max_windows=args.max_months,
        )
        print(f"{table}: {n} months loaded")
    elif args.job == "dim_date_build":
        print(f"dim_date: {jobs.dim_date_build(spark, args.folder, namespace=args.namespace).count()} days")
    else:
        out = dimensions.dim_customer_snapshot(spark, args.folder, namespace=args.namespace)
        print(f"dim_customer: {out.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
