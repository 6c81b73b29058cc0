"""Writing tables: compressed Parquet, partition folders, catalog registration.

These are thin, explicit wrappers around ``DataFrameWriter`` and Spark SQL
DDL so that every job writes the same way: codec, partition columns and
overwrite mode are arguments, never hidden defaults.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Options for Parquet that a job soon reads back.  Most texts are unique, so dictionaries take time and save no space.
PASSING = {"compression": "zstd", "parquet.enable.dictionary": "false"}


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  compression: str = "snappy", mode: str = "errorifexists",
                  dynamic: bool = False) -> None:
    """Write ``df`` as Parquet; ``dynamic`` overwrites only the partitions present in it."""
    w = df.write.mode(mode).option("compression", compression)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def folder_value(value: Column) -> Column:
    """A folder name for each partition value; null and the empty text get names of their own.

    Spark stores both in one folder, so writing one of them would replace the other.
    All other values keep their text, with one more ``_`` before those that start so.
    """
    text = value.cast("string")
    return (F.when(text.isNull(), "_null").when((text == "") | text.startswith("_"), F.concat(F.lit("_"), text))
            .otherwise(text))


def try_read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a Parquet folder, or None when it does not exist yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        if schema is None:
            df.schema  # resolve now so a missing path fails here
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def read_partitioned(spark: SparkSession, path: str, partition_by: Sequence[str]
                     ) -> DataFrame | None:
    """Read partition folders keeping partition values as text (None when absent)."""
    df = try_read_parquet(spark, path)
    if df is None or not partition_by:
        return df
    data = [f for f in df.schema.fields if f.name not in partition_by]
    schema = StructType(data + [StructField(p, StringType()) for p in partition_by])
    return spark.read.schema(schema).parquet(path)


def create_table_as(df: DataFrame, name: str, path: str | None = None) -> None:
    """``CREATE TABLE name AS SELECT``: Parquet, fails if the table already exists."""
    w = df.write.format("parquet").mode("errorifexists")
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the database part of ``db.table`` if missing, optionally at ``location``."""
    if "." in name:
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}{where}")


def register_table(spark: SparkSession, name: str, location: str, schema,
                   partition_by: Sequence[str] = ()) -> None:
    """Expose a Parquet folder as ``db.table``, following its columns and partitions.

    Creates the table on first use, adds columns the data gained since, then
    re-lists partitions (dropping those whose folder no longer holds data)
    and refreshes cached metadata.
    """
    ensure_database(spark, name)
    if not spark.catalog.tableExists(name):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{part} LOCATION '{location}'")
    else:
        known = {f.name for f in spark.table(name).schema.fields}
        new = [f for f in schema.fields if f.name not in known]
        if new:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def partition_spec(values: dict) -> str:
    """SQL partition spec such as ``priority = 'LOW'`` for known partition values."""
    def lit(v):
        if v is None:
            return "null"
        return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"
    return ", ".join(f"`{k}` = {lit(v)}" for k, v in values.items())


def empty_partition(spark: SparkSession, table: str, values: dict) -> None:
    """Remove every row of one partition of a catalog table and unregister it.

    A static ``INSERT OVERWRITE`` of no rows clears the partition's files
    through the catalog; the partition is then dropped from the catalog.
    """
    cols = [f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in spark.table(table).schema.fields if f.name not in values]
    part = partition_spec(values)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({part}) "
              f"SELECT {', '.join(cols)} WHERE false")
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({part})")
