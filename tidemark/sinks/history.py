"""Append-only change history with a current-state view (merge-on-read).

Each batch is stored under its own ``batch=<n>`` folder by a dynamic
partition overwrite, so appending the same batch again replaces it instead
of adding rows.  The view resolves, per key, the row of the highest batch
when it is read.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sinks import tables


def append_batch(history_path: str, batch: DataFrame, batch_no: int,
                 compression: str = "snappy") -> None:
    tagged = batch.withColumn("batch", F.lit(batch_no).cast("int"))
    tables.write_parquet(tagged, history_path, ["batch"], compression, mode="overwrite",
                         dynamic=True)


def register_history(spark: SparkSession, name: str, history_path: str) -> None:
    schema = spark.read.parquet(history_path).schema
    tables.register_table(spark, name, history_path, schema, ["batch"])


def register_current_view(spark: SparkSession, view: str, history_table: str,
                          keys: Sequence[str]) -> None:
    """``CREATE OR REPLACE VIEW``: per key, the history row of the highest batch."""
    cols = [c for c in spark.table(history_table).columns if c != "batch"]
    row = ", ".join(f"`{c}`" for c in cols)
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT r.* FROM ("
        f"SELECT max_by(struct({row}), batch) AS r FROM {history_table} "
        f"GROUP BY {', '.join(f'`{k}`' for k in keys)})")
