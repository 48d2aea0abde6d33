"""Missing values and flooring."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T



def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in the given (default: all floating) columns."""
    cols = list(columns) if columns is not None else double_columns(df)
    if not cols:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in cols})


def present(c: str | Column) -> Column:
    """True when the value is neither NULL nor NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def floor_at_zero(c: str | Column) -> Column:
    """``max(x, 0)`` that keeps NULL as NULL (``greatest`` would turn it into 0)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col < 0, F.lit(0.0)).otherwise(col)


def inverse_log1p(c: str | Column) -> Column:
    """Undo a ``log1p`` target, then floor at zero."""
    col = F.col(c) if isinstance(c, str) else c
    return floor_at_zero(F.expm1(col))
