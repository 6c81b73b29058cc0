"""Versions of keyed rows over time: numbering, retention, point-in-time state, diffs.

Inputs are *arrivals*: rows carrying the key, the payload and an ``arrival``
struct that is unique and increases with arrival time.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.operators.merge import latest_per_key
from tidemark.operators.scan import number_within


def number_versions(arrivals: DataFrame, keys: Sequence[str], arrival: str = "arrival",
                    version: str = "version", current: str | None = "is_current") -> DataFrame:
    """Number each key's arrivals from 1 in arrival order and flag the last one.

    Uses range-partitioned numbering, so a key with very many versions is
    numbered by several tasks.
    """
    out = number_within(arrivals, keys, [arrival], version, count_name="_versions")
    if current:
        out = out.withColumn(current, F.col(version) == F.col("_versions"))
    return out.drop("_versions")


def keep_newest(rows: DataFrame, keys: Sequence[str], newest_first: Sequence[Column],
                keep: int = 3, version: str = "version") -> DataFrame:
    """Keep the ``keep`` newest versions per key, numbered from 1 for the newest.

    The rank filter lets Spark apply a per-key group limit on the map side
    before the shuffle, so only ``keep`` rows per key and task are exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*newest_first)
    return (rows.withColumn(version, F.row_number().over(w).cast("int"))
            .where(F.col(version) <= keep))


def state_as_of(arrivals: DataFrame, keys: Sequence[str], visible: Column,
                arrival: str = "arrival") -> DataFrame:
    """Per key, the row of its last visible arrival (incoming replaces stored)."""
    return latest_per_key(arrivals.where(visible), keys, [F.col(arrival)])


def states_at_two_times(arrivals: DataFrame, keys: Sequence[str], fields: Sequence[str],
                        visible_1: Column, visible_2: Column,
                        arrival: str = "arrival") -> DataFrame:
    """Per key, the state at two times, computed in one aggregation pass.

    Returns the keys plus ``s1`` and ``s2`` structs (null when the key had no
    visible arrival at that time).
    """
    row = F.struct(*[F.col(f) for f in fields])
    a = F.col(arrival)
    return arrivals.groupBy(*keys).agg(
        F.max_by(F.when(visible_1, row), F.when(visible_1, a)).alias("s1"),
        F.max_by(F.when(visible_2, row), F.when(visible_2, a)).alias("s2"))


def same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def changed_fields(arrivals: DataFrame, keys: Sequence[str], fields: Sequence[str],
                   arrival: str = "arrival", version: str = "version") -> DataFrame:
    """One row per re-arrival and per field whose text differs from the previous arrival."""
    numbered = number_within(arrivals.select(*keys, arrival, *fields), keys, [arrival], version,
                             previous=fields)
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"prev_{f}").alias("old_value"),
                               F.col(f).alias("new_value")) for f in fields])
    diffs = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    return (numbered.where(F.col(version) >= 2)
            .select(*keys, version, F.explode(diffs).alias("d"))
            .select(*keys, version, "d.field", "d.old_value", "d.new_value"))


def all_same(a: str, b: str, fields: Sequence[str]) -> Column:
    return reduce(lambda x, y: x & y, [F.col(f"{a}.{f}").eqNullSafe(F.col(f"{b}.{f}"))
                                       for f in fields])
