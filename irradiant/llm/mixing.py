"""Interleaving sources by target weights with Pfair scheduling.

Documents of a source form blocks, and the mix is a sequence of slots for one
block each.  A source with ``units`` out of ``total`` owes a block in each
``total / units`` slots: its block ``j`` is released at ``floor(j * total /
units)`` and due at ``ceil((j + 1) * total / units)``.  Serving the released
block with the earliest deadline keeps every source within less than one block
of its target at every slot.  The pattern repeats after ``total`` slots, so
only one cycle is worked out; a block's slot follows from its number.

When a source has run out, the others share its slots by their weights.

Many sources are scheduled in groups of bounded size.  The slots of a group are
in turn the blocks of one source among the groups, level by level, so that each
level adds less than one block to a source's distance from its target.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from irradiant.llm.tables import stored

# Documents numbered together in one task.
NUMBERED_ROWS = 20_000
# Documents in one partition of the result, at most about so many.
RESULT_ROWS = 200_000
# Sources, or groups of them, that are scheduled together.
GROUP_SOURCES = 100
# Stands for rows without a source or a weight.
OTHER = "\x00other"


@dataclass
class Phase:
    """Slots from ``slot`` on, in which a source's blocks from ``block`` to before ``until`` are placed by ``offsets``."""

    source: str
    block: int
    until: int
    slot: int
    total: int
    offsets: list[int]


def cycle(units: dict[str, int]) -> dict[str, list[int]]:
    """Slots of each source within one cycle of ``sum(units)`` slots."""
    total = sum(units.values())
    waiting = [(0, source, 0) for source in units]
    ready: list[tuple[int, str, int]] = []
    slots: dict[str, list[int]] = {source: [] for source in units}
    heapq.heapify(waiting)
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            _, source, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(j + 1) * total // units[source]), source, j))
        _, source, j = heapq.heappop(ready)
        slots[source].append(slot)
        if j + 1 < units[source]:
            heapq.heappush(waiting, ((j + 1) * total // units[source], source, j + 1))
    return slots


def schedule(units: dict[str, int], blocks: dict[str, int]) -> list[Phase]:
    """Phases that place all ``blocks``; each ends when a source runs out."""
    done, slot, phases = dict.fromkeys(blocks, 0), 0, []
    while active := {s: units[s] for s in sorted(blocks) if done[s] < blocks[s]}:
        total, slots = sum(active.values()), cycle(active)
        lasts = [divmod(blocks[s] - done[s] - 1, active[s]) for s in active]
        length = min(c * total + slots[s][j] + 1 for s, (c, j) in zip(active, lasts, strict=True))
        for s in active:
            placed = length // total * active[s] + sum(x < length % total for x in slots[s])
            phases.append(Phase(s, done[s], done[s] + placed, slot, total, slots[s]))
            done[s] += placed
        slot += length
    return phases


def tempered_units(sizes: dict[str, int], exponent: float = 0.5, total: int = 1000) -> dict[str, int]:
    """Target weights as whole units of about ``total``, in proportion to each size to the power ``exponent``."""
    powers = {s: n**exponent for s, n in sizes.items()}
    return {s: max(1, round(total * p / sum(powers.values()))) for s, p in powers.items()}


def _phases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phases of each group's sources."""
    for batch in batches:
        for group in batch.to_pylist():
            units, blocks = (dict(zip(group["sources"], group[c], strict=True)) for c in ("units", "blocks"))
            rows = [(p.source, group["parent"], p.block, p.until, p.slot, p.total, p.offsets) for p in schedule(units, blocks)]
            kinds = pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())
            names = ["_source", "_parent", "_from", "_until", "_slot", "_total", "_offsets"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def _levels(spark: SparkSession, weights: dict[str, float], blocks: dict[str, int], exact: bool) -> Iterator[DataFrame]:
    """Phase tables from the sources up to the last group, whose slots are those of the mix.

    ``exact``: weights are whole units and taken as they are.
    """
    while blocks:
        # neighbours by weight share a group, so that whole units fit all of them
        order = sorted(blocks, key=lambda s: (-weights[s], s))
        groups = {str(i // GROUP_SOURCES): order[i : i + GROUP_SOURCES] for i in range(0, len(order), GROUP_SOURCES)}
        rows = []
        for parent, own in groups.items():
            units = {s: weights[s] for s in own}
            rows.append((parent, own, list((units if exact else tempered_units(units, 1)).values()), [blocks[s] for s in own]))
        table = spark.createDataFrame(rows, "parent string, sources array<string>, units array<long>, blocks array<long>")
        schema = "_source string, _parent string, _from long, _until long, _slot long, _total long, _offsets array<int>"
        table = stored(table.repartition(min(len(rows), 1000)).mapInArrow(_phases, schema), "mix-phases")
        if len(groups) == 1:
            yield F.broadcast(table)
            return
        yield table
        weights = {parent: sum(weights[s] for s in own) for parent, own in groups.items()}
        blocks = {parent: sum(blocks[s] for s in own) for parent, own in groups.items()}


def mix_sources(docs: DataFrame, units: dict[str, int] | None = None, block: int = 32, key: str = "doc_id", source: str = "source") -> DataFrame:
    """All rows of ``docs`` in mixed order, with ``mix_slot`` and ``mix_position``.

    ``units``: target weight of each source; by default in proportion to the
    square root of its documents.  Sources without a weight and rows without
    a source are mixed as one source with one unit; by default only the latter
    are, as their number asks for.  Within a source
    the order is pseudo-random but the same in every run.  Columns of ``docs``
    named like the new ones are replaced.
    """
    docs = docs.drop("mix_slot", "mix_position")
    group = F.col(source).cast("string")
    group = F.coalesce(group if units is None else F.when(group.isin(list(units)), group), F.lit(OTHER))
    # the columns of docs stay in one struct, apart from those that are worked with
    rows = docs.select(group.alias("_group"), F.xxhash64(F.lit(11), key, "text").alias("_order"), F.struct(*docs.columns).alias("_doc"))
    n = docs.count()
    parts = max(1, -(-n // NUMBERED_ROWS))
    rows = rows.withColumn("_part", F.shiftrightunsigned("_order", 33) % parts)
    # each part's first number in its source
    counts = rows.groupBy("_group", "_part").count()
    totals = {r["_group"]: r["total"] for r in counts.groupBy("_group").agg(F.sum("count").alias("total")).collect()}
    before = W.partitionBy("_group").orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    counts = counts.select("_group", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))

    weights = {s: n**0.5 if units is None else units.get(s, 1) for s, n in totals.items()}
    blocks = {s: -(-n // block) for s, n in totals.items()}
    within = W.partitionBy("_group", "_part").orderBy("_order", F.col("_doc")[key])
    numbered = rows.withColumn("_row", F.row_number().over(within) - 1).join(counts, ["_group", "_part"])
    placed = numbered.withColumn("_row", F.col("_row") + F.col("_before")).withColumn("_at", F.floor(F.col("_row") / block))
    for table in _levels(docs.sparkSession, weights, blocks, units is not None):
        own = (F.col("_group") == F.col("_source")) & (F.col("_at") >= F.col("_from")) & (F.col("_at") < F.col("_until"))
        step = F.col("_at") - F.col("_from")
        slot = F.col("_slot") + F.floor(step / F.size("_offsets")) * F.col("_total") + F.get("_offsets", (step % F.size("_offsets")).cast("int"))
        placed = placed.join(table, own).select("_doc", "_row", F.col("_parent").alias("_group"), slot.alias("_at"))
    placed = placed.select(F.col("_at").alias("_slot"), (F.col("_at") * block + F.col("_row") % block).alias("_position"), "_doc")
    # each partition is a stretch of the mix, and large tables have more of them
    files = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n // RESULT_ROWS))
    target = F.floor(F.col("_slot") * files / max(1, sum(blocks.values()))).cast("int")
    placed = placed.repartitionById(files, target).sortWithinPartitions("_position")
    return placed.select(*(F.col("_doc")[c].alias(c) for c in docs.columns), F.col("_slot").alias("mix_slot"), F.col("_position").alias("mix_position"))
