"""Run one job from the command line and write its result as Parquet.

    python -m tillroll JOB TABLES_FOLDER --out RESULT_FOLDER
    spark-submit tillroll/cli.py JOB TABLES_FOLDER --out RESULT_FOLDER

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are those given to ``spark-submit`` (``spark.checkpoint.dir`` must
name a shared folder for jobs that write intermediate tables). Without
``--out`` the first rows are printed instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import (catalog, extract, ingest, purchases, shop, shop_checks, shop_orders, star_schema,
                            store, store_changes)
from tillroll.streaming import purchases as stream_purchases
from tillroll.streaming import store_changes as stream_store

# Modules whose public job functions (spark, tables_folder) can be run by name.
JOB_MODULES = (shop, shop_checks, shop_orders, purchases, store, ingest, star_schema, extract, catalog,
               store_changes, stream_purchases, stream_store)


def _is_job(func) -> bool:
    """A job takes (spark, root), gives every other parameter a default and
    returns a DataFrame."""
    sig = inspect.signature(func)
    params = list(sig.parameters.values())
    if len(params) < 2 or [p.name for p in params[:2]] != ["spark", "root"]:
        return False
    if sig.return_annotation not in ("DataFrame", DataFrame):
        return False
    return all(p.default is not inspect.Parameter.empty for p in params[2:])


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if (callable(job) and not name.startswith("_") and getattr(job, "__module__", "") == module.__name__
                and _is_job(job)):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll", description="Run a tillroll job on a folder of tables.")
    parser.add_argument("job", help="job name, e.g. customer_sales_rank")
    parser.add_argument("tables", help="folder holding one <table>.parquet per table")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"tillroll-{args.job}").getOrCreate()
    result = job(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
