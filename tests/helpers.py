"""Building small reading tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from irradiant.columns import READINGS_SCHEMA


def make_readings(spark, rows: list[dict], schema=READINGS_SCHEMA):
    """Rows given as dicts; missing columns are NULL, ``type`` defaults to 'fixed'."""
    base = {"type": "fixed"}
    full = []
    for i, r in enumerate(rows):
        rec = {**base, **r}
        rec.setdefault("row_id", i)
        rec.setdefault("time", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=15 * i))
        full.append(tuple(rec.get(f.name) for f in schema.fields))
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    return spark.createDataFrame(full, nullable)


def t(h: int, m: int = 0, day: int = 1, month: int = 1) -> dt.datetime:
    return dt.datetime(2024, month, day, h, m)
