"""Running totals over a global order without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
task.  Here rows are range-partitioned on the order instead, each range
computes its local running value, and a table with one row per range
(bounded by the partition count) supplies the total of all earlier ranges.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.workspace import new_folder, remember, remove_own


def _ranged(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """Rows range-partitioned on ``order`` and tagged with their range number.

    Spark reads the rows once for the sample and once more to deal them out, so they are stored
    first and not worked out twice.
    The tagged rows are checkpointed (written once under the session's
    checkpoint folder) so every later use sees the same range numbers: range
    bounds come from a sample, and two recomputations must not disagree.
    """
    spark = df.sparkSession
    place = remember(new_folder(spark, "rows-to-range"))
    try:
        df.write.parquet(place)
        rows = spark.read.schema(df.schema).parquet(place)
        return rows.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    finally:
        remove_own(spark, place)


def running(df: DataFrame, order: Sequence[str], value: Column, how: str = "sum",
            name: str = "running", inclusive: bool = True,
            partitions: int | None = None) -> DataFrame:
    """Add ``name``: the running ``sum`` or ``max`` of ``value`` in ``order``.

    Rows must be unique on ``order``.  With ``inclusive=False`` a row's own
    value is left out (a strict prefix); an empty prefix gives null for
    ``max`` and 0 for ``sum``.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = _ranged(df.withColumn("_v", value), n, order)
    frame = Window.partitionBy("_pid").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    local = ranged.withColumn("_local", agg("_v").over(frame))
    totals = ranged.groupBy("_pid").agg(agg("_v").alias("_t"))
    prior = totals.select("_pid", agg("_t").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"))
    joined = local.join(F.broadcast(prior), "_pid", "left")
    if how == "sum":
        result = F.coalesce(F.col("_prior"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    else:
        result = F.greatest(F.col("_prior"), F.col("_local"))
    return joined.withColumn(name, result).drop("_pid", "_v", "_local", "_prior")


def position(df: DataFrame, order: Sequence[str], name: str = "position",
             partitions: int | None = None) -> DataFrame:
    """1-based position of each row in ``order`` (rows unique on ``order``)."""
    return running(df, order, F.lit(1).cast("bigint"), "sum", name, True, partitions)


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  name: str = "version", previous: Sequence[str] = (),
                  partitions: int | None = None, count_name: str | None = None) -> DataFrame:
    """Number each key's rows from 1 in ``order`` and carry the previous row's values.

    Rows are range-partitioned on (keys, order), so a key that holds a large
    share of the rows is spread over consecutive ranges instead of one task.
    Each range numbers its rows locally.  Only the first and last key of a range can go on in
    another one; a summary of these (row count and last row) supplies the offset and the previous
    value across range boundaries.  ``order`` must be unique within a key.  For every column in
    ``previous`` the result has ``prev_<column>`` (null on a key's first row);
    ``count_name`` adds the key's total row count.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys, order, previous = list(keys), list(order), list(previous)
    ranged = _ranged(df, n, [*keys, *order])
    w = Window.partitionBy("_pid", *keys).orderBy(*order)
    local = ranged.withColumn("_rn", F.row_number().over(w))
    for c in previous:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(w))
    last = F.max_by(F.struct(*[F.col(c) for c in previous]) if previous else F.lit(None),
                    F.struct(*[F.col(c) for c in order]))
    key = F.struct(*keys)
    ends = ranged.groupBy("_pid").agg(F.min(key).alias("_low"), F.max(key).alias("_high"))
    at_ends = ranged.join(F.broadcast(ends), "_pid").where(key.eqNullSafe(F.col("_low")) | key.eqNullSafe(F.col("_high")))
    per = at_ends.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_n"), last.alias("_last"))
    wk = Window.partitionBy(*keys).orderBy("_pid")
    per = (per.withColumn("_before", F.coalesce(
               F.sum("_n").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
           .withColumn("_prev_last", F.lag("_last").over(wk))
           .withColumn("_total", F.sum("_n").over(Window.partitionBy(*keys)))
           .select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_pid").alias("_p"),
                   "_before", "_prev_last", "_total"))
    cond = F.col("_pid") == F.col("_p")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    if count_name:
        local = local.withColumn("_here", F.count(F.lit(1)).over(Window.partitionBy("_pid", *keys)))
    out = local.join(F.broadcast(per), cond, "left").withColumn(name, (F.coalesce("_before", F.lit(0)) + F.col("_rn")).cast("int"))
    for c in previous:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_rn") == 1, F.col(f"_prev_last.{c}"))
                             .otherwise(F.col(f"_lag_{c}")))
    if count_name:
        out = out.withColumn(count_name, F.coalesce("_total", "_here"))
    drop = ["_pid", "_p", "_rn", "_here", "_before", "_prev_last", "_total", *[f"_k_{k}" for k in keys],
            *[f"_lag_{c}" for c in previous]]
    return out.drop(*drop)
