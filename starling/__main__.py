"""Run one job from the command line.

    python -m starling JOB SOURCE_DIR [--show N] [--out PATH]

``SOURCE_DIR`` holds the staging tables as Parquet.  The result is printed
(``--show``) or written as Parquet (``--out``).  Builds and other stored
tables go under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from starling import jobs


def available() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "source_dir"] and name not in ("staging", "warehouse",
                                                               "derived_warehouse",
                                                               "current_build",
                                                               "warehouse_root"):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m starling")
    parser.add_argument("job", choices=available())
    parser.add_argument("source_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result here as Parquet instead")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"starling-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
