"""What the next ingest run would do to the stored table, order by order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.ingest import IngestSpec, new_files, parsed_batch, read_current, winners
from tidemark.jobs.progress import ProgressStore
from tidemark.operators.merge import text_rank
from tidemark.workspace import new_folder


def preview_batch(spark: SparkSession, landing, spec: IngestSpec, show: Sequence[str]) -> DataFrame:
    """One row for each key in the files of ``landing`` that no run has read yet.

    ``action`` is ``insert`` for new keys, ``same`` if the stored row equals the incoming one in
    every column, else ``update``.  ``older`` tells that the stored row has the greater ordering
    value, so that the batch would turn it back.  The columns in ``show`` come as ``old_``
    and ``new_``.  Nothing is written but scratch data.  A table laid out by key is
    read only where the batch's keys can be.
    """
    place, files = new_folder(spark, "preview"), new_files(landing, ProgressStore(spark, spec.progress))
    with parsed_batch(spark, landing, files, spec, place + "_lines") as (_, records):
        winners(records, spec).write.parquet(place)
    batch = spark.read.parquet(place)
    stored = read_current(spark, spec)
    if stored is None:
        stored = spec.with_folders(spec.initial) if spec.initial is not None else batch.limit(0)
    stored = spec.that_can_hold(stored, batch)
    keys = [*spec.keys, *(spec.folders if spec.key_scope == "partition" else [])]
    columns = list(dict.fromkeys([*stored.columns, *batch.columns]))

    def whole(rows: DataFrame):
        return F.struct(*[(F.col(c) if c in rows.columns else F.lit(None)).alias(c) for c in columns])

    old = stored.select(*[F.col(k).alias(f"_{i}") for i, k in enumerate(keys)], whole(stored).alias("old"))
    new = batch.select(*keys, whole(batch).alias("new"))
    # The leading key is in every record, so plain equality does for it.
    same_key = new[keys[0]] == old["_0"]
    for i, key in enumerate(keys[1:], 1):
        same_key &= new[key].eqNullSafe(old[f"_{i}"])
    found = F.col("old").isNotNull()
    equal = F.lit(True)
    for column in columns:
        equal &= F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}"))
    action = F.when(~found, "insert").when(equal, "same").otherwise("update")
    older = found & (text_rank(F.col(f"old.{spec.ordering}")) > text_rank(F.col(f"new.{spec.ordering}")))
    pairs = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in show for side in ("old", "new")]
    return new.join(old, same_key, "left").select(*spec.keys, action.alias("action"), older.alias("older"), *pairs)
