"""Run one job from the command line.

    python -m stellate plans.loads.snowflake_load /data/retail --show 20
    python -m stellate plans.sales.rfm_scores /data/retail --out /data/reports/rfm

The job is named by its module path under ``stellate`` and function name; it
is called with ``(spark, source_folder)``.  The result is shown, or written
as Parquet to ``--out`` (which must not exist yet).
"""

from __future__ import annotations

import argparse
import importlib

from stellate.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m stellate", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module.function under stellate, e.g. plans.loads.snowflake_load")
    parser.add_argument("source", help="folder holding the <name>.parquet source tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"stellate.{module_name}"), function_name)
    spark = build_session(args.master)
    result = job(spark, args.source)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
