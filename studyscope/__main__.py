"""Run one job from the command line: ``python -m studyscope <job> <data_dir> [--out FOLDER] [--show N]``.

With ``--out`` the result is published there as a new table version (its folder is printed); otherwise
the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from studyscope import jobs
from studyscope.session import apply_recommended_conf
from studyscope.sources.sinks import publish_table


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    runnable = available_jobs()
    parser = argparse.ArgumentParser(prog="studyscope", description=__doc__)
    parser.add_argument("job", choices=sorted(runnable))
    parser.add_argument("data_dir", help="folder holding the seven raw tables")
    parser.add_argument("--out", help="publish the result here as a new table version")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"studyscope {args.job}").getOrCreate()
    apply_recommended_conf(spark)
    result = runnable[args.job](spark, args.data_dir)
    if args.out:
        print(publish_table(result, args.out))
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
