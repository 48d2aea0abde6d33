"""Run one job from the command line and write its result as Parquet.

    python -m irradiant regions.cluster_hourly_means /data/pv /data/out/means
    python -m irradiant training.train_gbt_squared /data/pv /data/out/preds --master local[8]

The job is ``<module>.<function>`` under ``irradiant.plans`` (or ``streaming.jobs.<function>``,
``sources.ingest.<function>``); it is called with the session and the tables folder.
"""

from __future__ import annotations

import argparse
import importlib


def resolve(name: str):
    module, _, func = name.rpartition(".")
    for prefix in ("irradiant.plans.", "irradiant."):
        try:
            return getattr(importlib.import_module(prefix + module), func)
        except (ImportError, AttributeError):
            continue
    raise SystemExit(f"unknown job {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="irradiant", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function, e.g. regions.cluster_hourly_means")
    parser.add_argument("tables_dir", help="folder holding pv_readings.parquet and the other tables")
    parser.add_argument("out", help="where to write the result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from irradiant.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName(f"irradiant {args.job}")
    if args.master:
        builder = builder.master(args.master).config("spark.ui.enabled", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    resolve(args.job)(spark, args.tables_dir).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
