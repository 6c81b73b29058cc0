"""Keyed merges of a stored table with an incoming batch.

All merges are single Catalyst plans over built-in operators:

* deduplication is an aggregate (``max_by`` over an ordering struct), which
  Spark combines map-side before the shuffle, so a key holding a large share
  of the rows is reduced inside each map task instead of in one reducer;
* key matching is a null-safe anti join on the key columns, which adaptive
  execution turns into a broadcast join when the measured key side is small
  and keeps as a shuffle join otherwise;
* schema drift is resolved by name: new columns are added, missing ones
  null-filled, and a type conflict raises before anything is written.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


class SchemaConflict(ValueError):
    """A batch column has a type that differs from the stored column of that name."""


def text_rank(col: Column | str) -> Column:
    """Ordering value for a text column where null ranks lowest."""
    c = F.col(col) if isinstance(col, str) else col
    return F.struct(c.isNotNull().alias("present"), c.alias("value"))


def keys_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Null-safe equality on every key column (a null partition value is a value)."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], unused: Sequence[str] = ()) -> DataFrame:
    """Keep, per key, the row whose ``order`` tuple is greatest.

    ``order`` must end in columns that are unique per row (an arrival key)
    so that the winner does not depend on partitioning.  The result has the
    input's columns in the input's order, without the ``unused`` ones.
    """
    keys = list(keys)
    columns = [c for c in df.columns if c not in unused]
    payload = [c for c in columns if c not in keys]
    rank = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), rank).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in payload]
                      ).select(*columns)


def check_compatible(current: DataFrame, incoming: DataFrame) -> None:
    """Raise ``SchemaConflict`` when a shared column has different types."""
    stored = {f.name: f.dataType for f in current.schema.fields}
    for f in incoming.schema.fields:
        # Types compare without nullability: a nullable field may receive non-null data.
        if f.name in stored and stored[f.name].simpleString() != f.dataType.simpleString():
            raise SchemaConflict(
                f"column {f.name!r} is {stored[f.name].simpleString()} in the table "
                f"but {f.dataType.simpleString()} in the batch")


def evolve(current: DataFrame, incoming: DataFrame) -> list[str]:
    """Column order of the merged table: stored columns, then new batch columns."""
    check_compatible(current, incoming)
    return current.columns + [c for c in incoming.columns if c not in current.columns]


def union_evolving(current: DataFrame, incoming: DataFrame) -> DataFrame:
    cols = evolve(current, incoming)
    return current.unionByName(incoming, allowMissingColumns=True).select(*cols)


def anti_join(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``current`` whose key (null-safe) does not occur in ``incoming``."""
    k = incoming.select(*keys)
    return current.join(k, keys_match(current, k, keys), "left_anti")


def upsert(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys and replace matching rows whole; incoming always wins.

    ``incoming`` must already be unique on ``keys``.
    """
    check_compatible(current, incoming)
    return union_evolving(anti_join(current, incoming, keys), incoming)


def upsert_reading_once(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``upsert``, for sides that aren't stored: each of them is worked out only once.

    The anti join of ``upsert`` needs ``incoming`` a second time, but can leave ``current`` where it is.
    """
    sides = union_evolving(current.withColumn("_side", F.lit(0)), incoming.withColumn("_side", F.lit(1)))
    latest = F.max("_side").over(Window.partitionBy(*keys))
    return sides.withColumn("_latest", latest).where("_side = _latest").drop("_side", "_latest")


def upsert_by_ordering(current: DataFrame, incoming: DataFrame, keys: Sequence[str],
                       order: Sequence[Column]) -> DataFrame:
    """For keys on both sides keep the row with the greater ``order``; incoming wins ties."""
    merged = union_evolving(current.withColumn("_side", F.lit(0)),
                            incoming.withColumn("_side", F.lit(1)))
    return latest_per_key(merged, keys, [*order, F.col("_side")]).drop("_side")


def prevailing(current: DataFrame, incoming: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows of ``incoming`` whose key is new or whose ``order`` is not below that of the stored row."""
    rank = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    stored = current.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], rank.alias("_stored"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)])
    beaten = incoming.withColumn("_rank", rank).join(stored, same & (F.col("_stored") > F.col("_rank")), "left_anti")
    return beaten.drop("_rank")


def moved_rows(current: DataFrame, incoming: DataFrame, keys: Sequence[str],
               partition_by: Sequence[str]) -> DataFrame:
    """Keys whose partition values change: one row per key with old and new values."""
    new = incoming.select(*keys, *[F.col(p).alias(f"new_{p}") for p in partition_by])
    old = current.select(*keys, *partition_by)
    joined = old.join(new, keys_match(old, new, keys), "inner").select(
        *[old[k] for k in keys], *[old[p].alias(f"old_{p}") for p in partition_by],
        *[new[f"new_{p}"] for p in partition_by])
    same = reduce(lambda a, b: a & b,
                  [F.col(f"old_{p}").eqNullSafe(F.col(f"new_{p}")) for p in partition_by])
    return joined.where(~same)


def delete_keys(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove every stored row whose key occurs in ``incoming`` (exact, null-safe)."""
    return anti_join(current, incoming, keys)


def insert(current: DataFrame, incoming: DataFrame, batch_col: str = "batch",
           current_batch: int = 1, incoming_batch: int = 2) -> DataFrame:
    """Append without key matching, tagging each side with its batch number."""
    a = current.withColumn(batch_col, F.lit(current_batch))
    b = incoming.withColumn(batch_col, F.lit(incoming_batch))
    merged = union_evolving(a, b)
    return merged.select(batch_col, *[c for c in merged.columns if c != batch_col])


def replace_partitions(current: DataFrame, incoming: DataFrame,
                       partition_by: Sequence[str]) -> DataFrame:
    """Replace whole partitions present in ``incoming``; other partitions stay.

    The set of incoming partition values is small (one row per partition)
    and deduplicated before the anti join.
    """
    parts = incoming.select(*partition_by).distinct()
    kept = current.join(parts, keys_match(current, parts, partition_by), "left_anti")
    return union_evolving(kept, incoming)


def current_state(history: DataFrame, keys: Sequence[str], batch_col: str = "batch",
                  order: Sequence[Column] = ()) -> DataFrame:
    """Resolve an append-only change history: per key, the row of the highest batch."""
    out = latest_per_key(history, keys, [F.col(batch_col), *order])
    return out.drop(batch_col)
