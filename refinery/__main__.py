"""Run one job from the command line.

    python -m refinery JOB DATA_DIR [--out PATH] [--show N] [--as-of YYYY-MM-DD]

JOB is any job function of ``refinery.jobs`` (for example ``silver_publish``,
``medallion_run`` or ``profile_all_columns``); DATA_DIR holds the input tables
as ``<table>.parquet``. The result is written as Parquet to ``--out`` or shown.
The same module runs under ``spark-submit``.
"""

from __future__ import annotations

import argparse
import sys

from refinery.jobs import cleaning, landing, profiling, publishing, sales
from refinery.session import build_session

JOB_MODULES = (cleaning, profiling, landing, publishing, sales)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="refinery", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet here, replacing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--as-of", help="run date (ISO) for derived ages")
    args = parser.parse_args(argv)

    job = find_job(args.job)
    spark = build_session(f"refinery-{args.job}")
    if args.as_of:
        spark.conf.set("refinery.asOf", args.as_of)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
