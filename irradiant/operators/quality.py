"""Data-quality operators: re-sent copies, late arrivals, coverage and column profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from irradiant.columns import COORDS, LABEL, ROW_ID, SITE, TIME
from irradiant.functions.missing import present
from irradiant.functions.time import epoch_seconds
from irradiant.operators.joins import materialize
from irradiant.operators.ranking import running_totals


# Consecutive ids whose arrival order one task follows.
ARRIVAL_SPAN = 100_000


def content_columns(df: DataFrame, id_col: str = ROW_ID) -> list[str]:
    return [c for c in df.columns if c != id_col]


def duplicate_groups(readings: DataFrame, id_col: str = ROW_ID) -> DataFrame:
    """Groups of two or more rows equal in every column but ``id_col``.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.  Output
    ``(first_row_id, pv_id, time, n_copies)``.
    """
    cols = content_columns(readings, id_col)
    return (
        readings.groupBy(*cols)
        .agg(F.min(id_col).alias("first_row_id"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
        .select("first_row_id", SITE, TIME, "n_copies")
    )


def drop_copies(readings: DataFrame, id_col: str = ROW_ID) -> DataFrame:
    """Keep only the first arrival (smallest ``id_col``) of each set of copies.

    The kept row's own values are returned (a grouping key would turn -0.0
    into 0.0).  Running it twice gives the same rows.
    """
    cols = content_columns(readings, id_col)
    first = readings.groupBy(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(cols)]).agg(
        F.min(F.struct(id_col, *cols)).alias("_first")
    )
    return first.select("_first.*").select(*readings.columns)


def site_series(readings: DataFrame, id_col: str = ROW_ID) -> DataFrame:
    """One row per site and time with the number of different readings and the mean of each measure.

    Readings equal in all columns but ``id_col`` count once.  NULL, NaN and
    the sentinel -9999 are missing; a measure without a value stays NULL.
    """
    different = readings.drop(id_col).distinct()
    measures = [f.name for f in readings.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    means = [F.avg(F.when(present(c) & (F.col(c) != -9999.0), F.col(c))).alias(c) for c in measures]
    return different.groupBy(SITE, TIME).agg(F.count(F.lit(1)).alias("n_readings"), *means)


def late_rows(readings: DataFrame, tolerance_seconds: int = 3600, id_col: str = ROW_ID) -> DataFrame:
    """Rows that arrived after a reading more than ``tolerance_seconds`` newer.

    Arrival order is ``id_col`` order.  For each row, ``m`` is the largest
    time among rows that arrived before it.  The running maximum is computed
    in two passes so no single task sees every row: a maximum per span of
    ``ARRIVAL_SPAN`` ids, a running maximum over those few spans, then a
    running maximum inside each span.
    """
    ranged = readings.select(id_col, SITE, TIME).withColumn("_part", F.floor(F.col(id_col) / ARRIVAL_SPAN))
    inside = Window.partitionBy("_part").orderBy(id_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(TIME).over(inside))
    per_part = local.groupBy("_part").agg(F.max(TIME).alias("_pmax"))
    across = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.select("_part", F.max("_pmax").over(across).alias("_carry"))
    joined = local.join(F.broadcast(carry), "_part", "left").withColumn(
        "_m", F.greatest(F.col("_local"), F.col("_carry"))
    )
    behind = epoch_seconds("_m") - epoch_seconds(TIME)
    late = joined.where(F.col("_m").isNotNull()).withColumn("lateness_seconds", behind)
    return late.where(F.col("lateness_seconds") > tolerance_seconds).select(
        id_col, SITE, TIME, F.col("lateness_seconds").cast("bigint")
    )


def site_coverage(readings: DataFrame) -> DataFrame:
    """Per site: rows, distinct times, time range, labelled rows and located rows."""
    x, y = COORDS
    return readings.groupBy(SITE).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(TIME).alias("n_times"),
        F.min(TIME).alias("first_time"),
        F.max(TIME).alias("last_time"),
        F.count(F.when(present(LABEL), 1)).alias("n_labelled"),
        F.count(F.when(present(x) & present(y), 1)).alias("n_located"),
    )


def _as_text(c: str, dtype: T.DataType):
    col = F.col(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    return col.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: NULLs, NaNs, -9999 sentinels, smallest and largest value as text, distinct values.

    All columns are profiled in one aggregation; the result is unpivoted to
    one row per column.
    """
    aggs = []
    names = []
    for f in df.schema.fields:
        c, dt = f.name, f.dataType
        is_float = isinstance(dt, (T.DoubleType, T.FloatType))
        valid = present(c) if is_float else F.col(c).isNotNull()
        value = F.when(valid, F.col(c))
        names.append(c)
        aggs += [
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__null"),
            (F.count(F.when(F.isnan(c), 1)) if is_float else F.lit(0)).alias(f"{c}__nan"),
            (F.count(F.when(F.col(c) == -9999.0, 1)) if is_float else F.lit(0)).alias(f"{c}__sentinel"),
            F.min(value).alias(f"{c}__min"),
            F.max(value).alias(f"{c}__max"),
            F.approx_count_distinct(value).alias(f"{c}__approx"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for f in df.schema.fields:
        c = f.name
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__null").cast("bigint").alias("n_null"),
                F.col(f"{c}__nan").cast("bigint").alias("n_nan"),
                F.col(f"{c}__sentinel").cast("bigint").alias("n_sentinel"),
                _as_text(f"{c}__min", f.dataType).alias("min_value"),
                _as_text(f"{c}__max", f.dataType).alias("max_value"),
            )
        )
    profile = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    distinct = distinct_counts(df)
    return profile.join(F.broadcast(distinct), "column_name", "left").select(
        "column_name", "n_null", "n_nan", "n_sentinel", "min_value", "max_value",
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
    )


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-NULL, non-NaN values per column: ``(column_name, n_distinct)``.

    Values of every column are unpivoted as text keyed by column, reduced to
    distinct pairs (partially, before the shuffle), then counted.
    """
    cols = list(columns) if columns is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = []
    for c in cols:
        is_float = isinstance(types[c], (T.DoubleType, T.FloatType))
        valid = present(c) if is_float else F.col(c).isNotNull()
        # adding 0.0 turns -0.0 into 0.0, so equal doubles give equal text
        value = F.col(c) + F.lit(0.0) if is_float else F.col(c)
        text = F.when(valid, value.cast("string"))
        pairs.append(F.struct(F.lit(c).alias("column_name"), text.alias("value")))
    long = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.*").where(F.col("value").isNotNull())
    return long.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))


def compare_columns(train: DataFrame, test: DataFrame) -> DataFrame:
    """Which columns two tables share, miss or add, with non-NULL (and non-NaN) counts per side."""

    def counts(df: DataFrame, side: str) -> DataFrame:
        types = {f.name: f.dataType for f in df.schema.fields}
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for c in df.columns:
            valid = present(c) if isinstance(types[c], (T.DoubleType, T.FloatType)) else F.col(c).isNotNull()
            aggs.append(F.count(F.when(valid, 1)).alias(c))
        wide = df.agg(*aggs)
        stack = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias(f"{side}_non_null")) for c in df.columns])
        )
        return wide.select(F.col("__rows").alias(f"{side}_rows"), stack.alias("s")).select(
            "s.*", f"{side}_rows"
        )  # one row per column of the table

    a, b = counts(train, "train"), counts(test, "test")
    joined = a.join(b, "column_name", "full_outer")
    everywhere = Window.partitionBy()
    return joined.select(
        "column_name",
        F.col("train_non_null").isNotNull().alias("in_train"),
        F.col("test_non_null").isNotNull().alias("in_test"),
        F.col("train_non_null").cast("bigint"),
        F.col("test_non_null").cast("bigint"),
        F.max("train_rows").over(everywhere).cast("bigint").alias("train_rows"),
        F.max("test_rows").over(everywhere).cast("bigint").alias("test_rows"),
    )


def distribution_drift(train: DataFrame, test: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How far each column's values in ``test`` are spread differently from those in ``train``.

    ``drift`` is the largest difference, over all numbers, between the two tables' shares of values up to that number
    (0: spread alike, 1: no overlap), and NULL where a table has no value.  ``train_missing`` and ``test_missing`` are
    the shares of rows with NULL or NaN, which are left out of ``drift``.  Exchanging the tables changes no drift.
    """

    def counted(df: DataFrame, side: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.when(present(c), F.col(c)).alias("value")) for c in columns])
        sides = [F.count(F.lit(1)).alias(side), F.lit(0).cast("long").alias("test" if side == "train" else "train")]
        counts = df.select(F.inline(pairs)).groupBy("column_name", "value").agg(*sides)
        return counts.select("column_name", "value", "train", "test")

    counts = counted(train, "train").unionByName(counted(test, "test")).groupBy("column_name", "value")
    counts = materialize(counts.agg(F.sum("train").alias("train"), F.sum("test").alias("test")))
    rows = counts.groupBy("column_name").agg(
        *[F.sum(side).alias(f"{side}_rows") for side in ("train", "test")],
        *[F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col(side))), F.lit(0)).alias(f"{side}_gaps") for side in ("train", "test")],
    )
    share = lambda side: F.col(side) / F.nullif(F.col(f"{side}_rows") - F.col(f"{side}_gaps"), F.lit(0))
    through = running_totals(counts.where("value IS NOT NULL"), ["column_name"], "value", ["train", "test"]).join(rows, "column_name")
    drift = through.groupBy("column_name").agg(F.max(F.abs(share("train") - share("test"))).alias("drift"))
    names = train.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    missing = lambda side: F.try_divide(f"{side}_gaps", f"{side}_rows").alias(f"{side}_missing")
    return names.join(rows, "column_name", "left").join(drift, "column_name", "left").select("column_name", missing("train"), missing("test"), "drift")
