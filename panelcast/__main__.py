"""Run one job from the command line and store or show its result.

    python -m panelcast prepare.hourly_demand_panel /data/taxi --out /results/panel
    python -m panelcast evaluate.worst_zones_last_week /data/taxi --show 15

The job is ``module.function`` under ``panelcast.plans`` or
``panelcast.streaming``, called with the session and the data folder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PACKAGES = ("panelcast.plans", "panelcast.streaming")


def resolve(name: str):
    module_name, _, function = name.rpartition(".")
    for package in PACKAGES:
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        if hasattr(module, function):
            return getattr(module, function)
    raise SystemExit(f"no job {name!r} in {', '.join(PACKAGES)}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="panelcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function, e.g. prepare.hourly_demand_panel")
    parser.add_argument("data_dir", help="folder holding the raw tables")
    parser.add_argument("--out", help="write the result here (replacing earlier output)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"panelcast {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
