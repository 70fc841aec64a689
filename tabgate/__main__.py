"""Run one job or report from the command line.

    python -m tabgate profiling.column_profile /path/to/data [--out /path/to/output] [--rows 20]

The first argument names a function in ``tabgate.plans`` as ``module.function``;
the data folder holds the input tables. The result is shown, or written as
Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

from tabgate.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tabgate", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="module.function in tabgate.plans, e.g. monitoring.detect_drift")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the launcher's")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tabgate.plans.{module_name}"), func_name)
    spark = build_session(master=args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
