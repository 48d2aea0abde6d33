"""Time expressions on zone-less wall-clock timestamps.

All of them read only the fields of a ``timestamp_ntz`` value, so their
results never depend on the session time zone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from irradiant.columns import LOCAL_TZ, TIME


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_bucket(c: str | Column = TIME) -> Column:
    """Floor a wall-clock time to the hour, as ``timestamp_ntz``."""
    t = _col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def day_bucket(c: str | Column = TIME) -> Column:
    """Floor a wall-clock time to midnight, as ``timestamp_ntz``."""
    t = _col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.lit(0), F.lit(0), F.lit(0))


def to_utc(c: str | Column = TIME, tz: str = LOCAL_TZ) -> Column:
    """Read a wall-clock time in zone ``tz`` and give the same instant as UTC wall-clock time."""
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), _col(c))


def epoch_seconds(c: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a zone-less timestamp, with fractions."""
    t = _col(c)
    # from the fields themselves, as differences of timestamps pass through the session's zone
    return F.unix_date(t.cast("date")) * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.date_part(F.lit("SECOND"), t).cast("double")


def localize_time(df: DataFrame, tz: str = LOCAL_TZ, time_col: str = TIME) -> DataFrame:
    """Add ``time_utc``, ``hour`` and ``hour_utc`` to readings whose times are wall-clock times in ``tz``."""
    return df.withColumn("time_utc", to_utc(time_col, tz)).withColumns(
        {"hour": hour_bucket(time_col), "hour_utc": hour_bucket("time_utc")}
    )


def cyclic_time_features(df: DataFrame, time_col: str = TIME) -> DataFrame:
    """``minute_of_day`` with its sine and cosine, and the sine and cosine of the day of the year."""
    t = F.col(time_col)
    minute = (F.hour(t) * 60 + F.minute(t)).cast("smallint")
    doy = F.dayofyear(t)
    day_angle = doy * F.lit(2 * math.pi / 365.25)
    minute_angle = minute * F.lit(2 * math.pi / 1440)
    return df.withColumns(
        {
            "minute_of_day": minute,
            "hour_sin": F.sin(minute_angle),
            "hour_cos": F.cos(minute_angle),
            "day_sin": F.sin(day_angle),
            "day_cos": F.cos(day_angle),
        }
    )


def calendar_features(df: DataFrame, time_col: str = TIME) -> DataFrame:
    """Day of year, ISO week, weekend flag, month and meteorological season."""
    t = F.col(time_col)
    month = F.month(t)
    return df.withColumns(
        {
            "day_of_year": F.dayofyear(t),
            "week_of_year": F.weekofyear(t),
            "is_weekend": (F.weekday(t) >= 5).cast("tinyint"),
            "month": month.cast("tinyint"),
            # December to February is 1, March to May 2, June to August 3, autumn 4.
            "season": F.floor((month % 12 + 3) / 3).cast("tinyint"),
        }
    )


TIME_FEATURES = (
    "minute_of_day", "hour_sin", "hour_cos", "day_of_year", "day_sin", "day_cos",
    "week_of_year", "is_weekend", "month", "season",
)


def time_features(df: DataFrame, time_col: str = TIME) -> DataFrame:
    """All ten calendar and cyclic features."""
    return calendar_features(cyclic_time_features(df, time_col), time_col)
