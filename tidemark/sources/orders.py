"""Order records from a landing area, and the stored order snapshot.

An *arrival* is one version of an order: a snapshot row (which arrived
before any file) or a valid record of a data file.  Arrivals are ordered by
``arrival`` = (source, landed_at, file_path, line_no), with snapshot rows
first; that struct is unique per arrival, so every "latest" choice below is
deterministic however the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.merge import latest_per_key, text_rank
from tidemark.sources.landing import Landing
from tidemark.sources.records import (
    CORE_COLUMNS,
    ORDER_COLUMNS,
    ORDER_SCHEMA,
    parse_lines,
    quarantine_rows,
    valid_records,
)

KEY = ["orderid"]


def arrival(source: int | Column, landed_at: str | Column = "landed_at",
            file_path: str | Column = "file_path", line_no: str | Column = "line_no") -> Column:
    def c(x):
        return F.col(x) if isinstance(x, str) else x
    src = F.lit(source) if isinstance(source, int) else source
    return F.struct(src.alias("source"), c(landed_at).alias("landed_at"),
                    c(file_path).alias("file_path"), c(line_no).alias("line_no"))


def parsed_lines(landing: Landing, files: DataFrame | None = None,
                 schema=ORDER_SCHEMA) -> DataFrame:
    """Every line of the data files, classified and parsed, with file metadata."""
    return parse_lines(landing.data_lines(files), schema)


def file_records(landing: Landing, files: DataFrame | None = None,
                 schema=ORDER_SCHEMA) -> DataFrame:
    """Valid order records with ``file_path``, ``line_no``, ``landed_at`` and ``arrival``."""
    recs = valid_records(parsed_lines(landing, files, schema))
    return recs.withColumn("arrival", arrival(1))


def quarantine(landing: Landing, files: DataFrame | None = None) -> DataFrame:
    return quarantine_rows(parsed_lines(landing, files))


def winner_order() -> list[Column]:
    """Batch winner rule: greatest ``ts`` as text (null lowest), then the later arrival."""
    return [text_rank("ts"), F.col("arrival")]


def batch_winners(records: DataFrame, keys=KEY, columns=ORDER_COLUMNS) -> DataFrame:
    """One row per key: the record with the greatest ts, ties to the later arrival."""
    cols = list(dict.fromkeys([*columns, *keys]))
    slim = records.select(*cols, "arrival")
    return latest_per_key(slim, keys, winner_order()).select(*cols)


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/order_snapshot.parquet")


def snapshot_as_table(snapshot: DataFrame) -> DataFrame:
    """The stored order table in the full order schema (later fields null)."""
    cols = []
    for f in ORDER_SCHEMA.fields:
        if f.name in snapshot.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return snapshot.select(*cols)


def arrivals(snapshot: DataFrame | None, records: DataFrame) -> DataFrame:
    """Snapshot rows (first) and file records as one stream of order versions."""
    cols = ["orderid", *[c for c in CORE_COLUMNS if c != "orderid"]]
    rec = records.select(*cols, "file_path", "line_no", "landed_at", "arrival")
    if snapshot is None:
        return rec
    snap = snapshot.select(
        *cols, F.lit(None).cast("string").alias("file_path"),
        F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("timestamp").alias("landed_at"),
        arrival(0, F.lit(None).cast("timestamp"), F.lit(None).cast("string"),
                F.lit(None).cast("int")).alias("arrival"))
    return snap.unionByName(rec)
