"""Tables laid out by ranges of their key.

Each range has a folder of its own, and rows lie in it in key order.  A batch then
meets only the folders that can hold its keys, and within them the minima and maxima
that Parquet keeps let a search by key skip row groups.

A range is known by its lowest key.  Those are kept in a small table, which only ever gains
keys above all stored ones, so no stored row changes its range.  Keys that grow with
time, such as sequence numbers, keep opening new ranges, and old ones are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sinks import tables


def read_lows(spark: SparkSession, path: str) -> list:
    """Lowest keys of all ranges but the first, ascending: one value for each folder."""
    lows = tables.try_read_parquet(spark, path)
    return [] if lows is None else [row["low"] for row in lows.distinct().orderBy("low").collect()]


def range_number(key: Column, lows: list) -> Column:
    """How many ``lows`` are at or below ``key``, found by halving; 0 for null."""
    if not lows:
        return F.lit(0)
    bounds = F.array(*map(F.lit, lows))
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(lows).bit_length()))])
    # Past the last bound ``get`` is null, and so is the comparison.
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= key, at + step).otherwise(at))


def add_ranges(rows: DataFrame, key: str, path: str, range_rows: int, highest=None) -> None:
    """Open ranges of about ``range_rows`` rows for the keys of ``rows`` above ``highest``, the greatest stored key."""
    new = rows.select(F.col(key).alias("low")).where(F.col("low").isNotNull())
    if highest is not None:
        new = new.where(F.col("low") > F.lit(highest))
    count = new.count() // range_rows
    if count < 1:
        return
    parts = new.repartitionByRange(count, "low").select("low", F.spark_partition_id().alias("part"))
    lows = parts.groupBy("part").agg(F.min("low").alias("low")).select("low")
    if highest is None:
        # Keys below all bounds have the first range.
        lows = lows.where(F.col("low") > F.lit(new.agg(F.min("low")).first()[0]))
    lows.coalesce(1).write.mode("append").parquet(path)
