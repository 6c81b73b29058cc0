"""Stored sketches and the layout for searches, on rows made up for the tests."""

import datetime as dt
import glob
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tidemark.sinks.layout import write_along_curve


def test_searches_by_either_column_skip_most_files(spark, tmp_dir):
    rows = spark.range(60_000).select(F.rand(1).alias("a"), F.when(F.col("id") % 50 > 0, F.exp(5 * F.rand(2))).alias("b"), "id")
    write_along_curve(rows, f"{tmp_dir}/t", ["a", "b"])
    stored = spark.read.parquet(f"{tmp_dir}/t")
    assert stored.count() == 60_000 and stored.exceptAll(rows).isEmpty()
    files = [pq.ParquetFile(f).metadata.row_group(0) for f in glob.glob(f"{tmp_dir}/t/*.parquet")]
    for column, low, high in ((0, 0.4, 0.41), (1, 100, 1000)):
        limits = [f.column(column).statistics for f in files]
        held = [s for s in limits if s and s.has_min_max and s.max >= low and s.min <= high]
        assert 0 < len(held) < len(files) / 3
    write_along_curve(rows.limit(0), f"{tmp_dir}/none", ["a", "b"])
