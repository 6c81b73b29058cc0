"""Raw files in the shared store, opened from inside tasks."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tidemark.workspace import new_folder


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``uri`` and the path within it.

    Local paths, ``file:``, ``s3:``, ``gs:``, ``hdfs:`` and ``abfs:`` addresses
    work; the ``s3a`` and ``s3n`` spellings count as ``s3``.
    """
    scheme, separator, rest = uri.partition(":")
    if separator and scheme in ("s3a", "s3n"):
        uri = f"s3:{rest}"
    if separator and scheme == "file":
        uri = f"file:///{rest.lstrip('/')}"
    return fs.FileSystem.from_uri(uri)


def limit_batches(spark: SparkSession, size: str = "16m") -> None:
    """Hand texts to Python in batches of at most ``size``; tasks need several times that to work on them."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written to the cluster's shared folder and read back, which ends their lineage."""
    folder = new_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def unused(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``rows`` is called so."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
