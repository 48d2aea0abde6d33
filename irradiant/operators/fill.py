"""Ordered gap fills that scale past a handful of groups and hot keys.

A fill "forward then backward" gives each NULL the nearest earlier value in
the group's order, else the nearest later one; "backward then forward" does
the reverse.  One window per group would put each group (a region, or a site
holding a third of all rows) in a single task.  Instead the group's order is
cut into nested blocks, for example region > site > day:

1. each block is reduced to its first and last known value per column, before
   anything is shuffled;
2. at every level a window over these small summaries carries the last value
   of earlier blocks (or the first of later ones) into the next block;
3. each block gets its carried values as one more row in front, and a running
   window over the block fills every gap.

The columns that are filled are read twice, all others once, and the table
itself is shuffled and sorted once.

The result equals one window per group ordered by
``(level keys..., order...)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from irradiant.functions.time import day_bucket, hour_bucket
from irradiant.operators.joins import materialize

FORWARD = "forward_then_backward"
BACKWARD = "backward_then_forward"


def with_gaps(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Those of ``columns`` that have a NULL, found in one pass; the others need no fill."""
    if not columns:
        return []
    found = df.agg(*[F.bool_or(F.col(c).isNull()) for c in columns]).first()
    return [c for c, gap in zip(columns, found, strict=True) if gap]


def segmented_fill(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[Sequence[str]],
    order: Sequence[str],
    direction: str = FORWARD,
    fallback: bool = True,
) -> DataFrame:
    """Fill NULLs of ``columns`` in the order ``(levels[1:] keys..., order...)`` within each ``levels[0]`` group.

    ``levels`` lists key columns from the group down to the finest block; with
    the group alone, each group is filled in one task.
    ``order`` must make the order total inside a finest block (end it with a
    unique id).  ``fallback`` enables the second direction.  Non-NULL values
    never change, and rows whose group key is NULL stay as they are.
    """
    if direction not in (FORWARD, BACKWARD):
        raise ValueError(direction)
    if not columns:
        return df
    forward = direction == FORWARD
    group = list(levels[0])
    nested = [list(lv) for lv in levels[1:]]

    def ordered(cols):
        return [F.col(k).asc() if forward else F.col(k).desc() for k in cols]

    grouped = reduce(and_, [F.col(k).isNotNull() for k in group])
    if not nested:
        whole = Window.partitionBy(*group).orderBy(*ordered(order))
        ends = whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        running = whole.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        fill = lambda c: F.coalesce(F.last(c, ignorenulls=True).over(running), F.first(c, ignorenulls=True).over(ends) if fallback else F.lit(None))
        return df.withColumns({c: F.when(grouped, fill(c)).otherwise(F.col(c)) for c in columns})

    tag = {c: f"_v{i}" for i, c in enumerate(columns)}
    keys_at = [group + [k for lv in nested[: i + 1] for k in lv] for i in range(len(nested))]
    block_keys = keys_at[-1]

    # 1. first and last known value of each finest block, in fill direction
    known = {c: F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("value"))) for c in columns}
    first, last = (F.min, F.max) if forward else (F.max, F.min)
    summary = df.where(grouped).groupBy(*block_keys).agg(
        *[pick(known[c]).alias(f"{tag[c]}_{part}") for c in columns for pick, part in ((first, "head"), (last, "tail"))]
    )
    values = [F.col(f"{tag[c]}_{part}.value").alias(f"{tag[c]}_{part}") for c in columns for part in ("head", "tail")]
    summary = materialize(summary.select(*block_keys, *values))

    # 2. from the finest level up: carry the tail of earlier blocks, and summarise each parent
    carried = None
    for depth in range(len(nested) - 1, -1, -1):
        keys = keys_at[depth]
        parent = keys_at[depth - 1] if depth else group
        w = Window.partitionBy(*parent).orderBy(*ordered(nested[depth]))
        before = w.rowsBetween(Window.unboundedPreceding, -1)
        all_of_parent = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        level = summary.select(
            *keys,
            *[F.last(f"{tag[c]}_tail", ignorenulls=True).over(before).alias(f"{tag[c]}_c{depth}") for c in columns],
            *[F.first(f"{tag[c]}_head", ignorenulls=True).over(all_of_parent).alias(f"{tag[c]}_phead") for c in columns],
            *[F.last(f"{tag[c]}_tail", ignorenulls=True).over(all_of_parent).alias(f"{tag[c]}_ptail") for c in columns],
        )
        carry = level.select(*keys, *[f"{tag[c]}_c{depth}" for c in columns])
        carried = carry if carried is None else carried.join(carry, keys, "left")
        summary = level.groupBy(*parent).agg(
            *[F.first(f"{tag[c]}_phead").alias(f"{tag[c]}_head") for c in columns],
            *[F.first(f"{tag[c]}_ptail").alias(f"{tag[c]}_tail") for c in columns],
        )
    # summary now has one row per group: its head is the fallback for the other direction
    if fallback:
        carried = carried.join(summary.select(*group, *[f"{tag[c]}_head" for c in columns]), group, "left")
    parts = [f"{{}}_c{d}" for d in range(len(nested) - 1, -1, -1)] + (["{}_head"] if fallback else [])
    carried = carried.select(*block_keys, *[F.coalesce(*[p.format(tag[c]) for p in parts]).alias(c) for c in columns])

    # 3. the carried values go in front of their block, and one window fills it
    rows = df.withColumn("_row", F.lit(1)).unionByName(carried.withColumn("_row", F.lit(0)), allowMissingColumns=True)
    running = Window.partitionBy(*block_keys).orderBy("_row", *ordered(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = rows.withColumns({c: F.when(grouped, F.last(c, ignorenulls=True).over(running)).otherwise(F.col(c)) for c in columns})
    return filled.where("_row = 1").drop("_row")


# Rows of a site that are filled together.  Sites with more are cut by the day, or by the hour where their days hold more.
HOT_BLOCK_ROWS = 1_000_000


def site_cut(rows: Column, days: Column, block_rows: int) -> Column:
    """How a site's rows are cut for gap fills: 0 not at all, 1 by the day, 2 by the hour."""
    return F.when(rows <= block_rows, 0).when(rows <= days * block_rows, 1).otherwise(2)


def hot_sites(readings: DataFrame, site: str, time_col: str, block_rows: int = HOT_BLOCK_ROWS) -> DataFrame:
    """``(site, _cut)``: how each site's rows are cut for gap fills (see ``site_cut``).

    Partial aggregation keeps this cheap however skewed the sites are.
    """
    per_site = readings.groupBy(site).agg(F.count(F.lit(1)).alias("_n"), F.min(time_col).alias("_t0"), F.max(time_col).alias("_t1"))
    days = F.datediff(F.to_date("_t1"), F.to_date("_t0")) + 1
    return per_site.select(site, site_cut(F.col("_n"), days, block_rows).alias("_cut"))


def block_start(time_col: str, cut: Column) -> Column:
    """Start of a row's fill block: its day or hour where the site is cut so, else the same for all rows."""
    start = F.when(cut == 2, hour_bucket(time_col)).when(cut == 1, day_bucket(time_col))
    return F.coalesce(start, F.lit("1970-01-01").cast("timestamp_ntz"))
