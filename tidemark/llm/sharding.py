"""Shards of equal size by histogram sort.

Rows are put in order of a key, and the borders of the shards are keys.  To find
them, the exact sizes of all rows below some candidate keys are counted, and new
candidates are chosen around each border until the sizes below it are as near to
the wanted ones as they have to be.  The rows themselves move once, after all
borders are known.

The upper part of a key comes from the row's group and its lower part from the row,
so groups lie together.  A group is cut only if it is so large that no border
beside it would do.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.storage import stored, unused

#: Low bits of a key that tell the rows of a group apart.
ROW_BITS = 24
#: Most keys whose sizes below are counted at once, and most ranges that rows are sorted in.
PROBES, RANGES = 1 << 16, 1 << 14
_LEAST, _END = -(1 << 62), 1 << 62


def sort_key(group: Column, row: Column) -> Column:
    """A 63-bit key that spreads groups evenly and keeps each of them together."""
    low = (1 << ROW_BITS) - 1
    return F.shiftright(F.xxhash64(group), 1).bitwiseAND(~low).bitwiseOR(F.xxhash64(row).bitwiseAND(low))


@dataclass(frozen=True, order=True)
class Border:
    """A key with the number of rows below it and their size."""

    key: int
    rows: int
    size: int


def _range_of(key: Column, borders: list[int]) -> Column:
    """How many ``borders``, given in order, lie at or below ``key``."""
    limits = np.array(borders, np.int64)
    return F.arrow_udf(lambda keys: pa.array(np.searchsorted(limits, np.asarray(keys), "right")), "long")(key)


def _candidates(low: Border, high: Border, count: int) -> set[int]:
    """About ``count`` keys spread between two borders, at the start of groups as long as there are enough."""
    width = high.key - low.key
    keys = {low.key + width * i // (count + 1) for i in range(1, count + 1)}
    if width > count << ROW_BITS:
        keys = {k >> ROW_BITS << ROW_BITS for k in keys}
    elif width > 2 << ROW_BITS:
        keys = {k << ROW_BITS for k in range((low.key >> ROW_BITS) + 1, -(-high.key >> ROW_BITS))}
    return {k for k in keys if low.key < k < high.key}


def find_borders(keyed: DataFrame, shards: int, tolerance: float, range_size: int) -> list[list[Border]]:
    """The borders at which the ranges of each shard start.

    ``keyed`` has ``key`` and ``size``.  The sizes below a shard's start are off by at
    most ``tolerance`` of a shard, unless a single row is larger than that.  Shards
    are divided into ranges of about ``range_size`` for the sort.
    """
    rows, size = keyed.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    start, end = Border(_LEAST, 0, 0), Border(_END, rows, size)
    each = max(1, min(RANGES // shards, -(-size // (shards * range_size))))
    wanted = {n: size * n / (each * shards) for n in range(1, each * shards)}
    allowed = {n: size / shards * tolerance if n % each == 0 else size / (each * shards) / 4 for n in wanted}
    known, found = [start, end], {}
    while wanted:
        sizes = [b.size for b in known]
        around = {}
        for n, goal in list(wanted.items()):
            low, high = known[bisect_right(sizes, goal) - 1], known[min(bisect_left(sizes, goal), len(known) - 1)]
            best = min(low, high, key=lambda b: abs(b.size - goal))
            if abs(best.size - goal) <= allowed[n] or high.rows - low.rows <= 1 or high.key - low.key <= 1:
                found[n] = best
                del wanted[n]
            else:
                around[n] = (low, high)
        gaps = set(around.values())
        probes = sorted({k for low, high in gaps for k in _candidates(low, high, max(1, min(4096, PROBES // len(gaps))))})
        if probes:
            cells = dict.fromkeys(range(len(probes) + 1), (0, 0))
            for row in (keyed.groupBy(_range_of(F.col("key"), probes).alias("cell"))
                        .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")).collect()):
                cells[row["cell"]] = (row["n"], row["size"])
            below = np.cumsum([cells[i] for i in range(len(probes))], axis=0).tolist()
            known = sorted({*known, *(Border(k, n, s) for k, (n, s) in zip(probes, below, strict=True))})
    found |= {0: start, each * shards: end}
    lists = []
    for shard in range(shards):
        first, after = found[shard * each], found[(shard + 1) * each]
        inner = sorted(min(max(found[shard * each + i], first), after) for i in range(1, each))
        lists.append([first, *inner])
    return lists


def shard_evenly(rows: DataFrame, group: Column, row: Column, size: Column, shards: int = 8,
                 tolerance: float = 0.002, range_size: int = 256 << 20) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the place in the shard without gaps.

    Shards get the same total of ``size`` (integers above 0).  Rows of one ``group``
    stay together if they are few enough; ``row`` tells them apart.  Equal rows share out their
    places in any order, and rows that agree in ``group`` and ``row`` are never
    separated.  Nulls count as a value.  Columns called ``shard`` and ``slot`` are
    replaced.
    """
    key, number, own = (unused(rows, name) for name in ("key", "range", "row"))
    keyed = stored(rows.select(sort_key(group, row).alias("key"), size.cast("long").alias("size")), "keys")
    borders = find_borders(keyed, shards, tolerance, range_size)
    flat = [border for ranges in borders for border in ranges]
    shard_of = [shard for shard, ranges in enumerate(borders) for _ in ranges]
    base = [border.rows - ranges[0].rows for ranges in borders for border in ranges]
    # At most RANGES rows.
    ranges = F.broadcast(rows.sparkSession.createDataFrame(
        list(zip(range(len(flat)), shard_of, base, strict=True)), f"`{number}` long, shard int, slot long"))
    placed = (rows.drop("shard", "slot").withColumn(key, sort_key(group, row)).withColumn(own, row)
              .withColumn(number, _range_of(F.col(key), [b.key for b in flat]) - 1))
    place = F.row_number().over(Window.partitionBy(number).orderBy(key, own)) - 1
    return (placed.withColumn(own, place).join(ranges, number)
            .withColumn("slot", F.col("slot") + F.col(own)).drop(key, number, own))
