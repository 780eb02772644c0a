"""Run one job from the command line.

    python -m audiencekit JOB TABLES_DIR [--out PATH] [--show N]

``JOB`` is ``module.function`` under ``audiencekit.plans`` or
``audiencekit.streaming.jobs`` (for example ``audience.audience_band_report``
or ``jobs.stream_prospect_upsert``). The result is written as Parquet to
``--out`` when given, otherwise its first rows are printed. Under
``spark-submit`` the cluster's session is used; run directly, a local one.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from audiencekit.session import local_session

PACKAGES = ("audiencekit.plans", "audiencekit.streaming")


def find_job(name: str):
    module, _, func = name.rpartition(".")
    for package in PACKAGES:
        try:
            mod = importlib.import_module(f"{package}.{module}")
        except ModuleNotFoundError:
            continue
        if hasattr(mod, func):
            return getattr(mod, func)
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m audiencekit", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.getActiveSession() or local_session()
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
