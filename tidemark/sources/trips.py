"""The partitioned trip table: Parquet under ``year=/month=/type=`` folders.

Partition values are kept as declared strings, so ``01`` stays ``01`` and
``3`` and ``03`` are different months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Data columns of a trip row, then the partition columns, all as declared.
TRIP_DATA_FIELDS = [
    StructField("vendorid", StringType()),
    StructField("pickup_datetime", TimestampNTZType()),
    StructField("dropoff_datetime", TimestampNTZType()),
    StructField("ratecode", IntegerType()),
    StructField("passenger_count", IntegerType()),
    StructField("trip_distance", DoubleType()),
    StructField("fare_amount", DoubleType()),
    StructField("total_amount", DoubleType()),
    StructField("payment_type", IntegerType()),
]
TRIP_PARTITIONS = ["year", "month", "type"]
TRIP_SCHEMA = StructType(TRIP_DATA_FIELDS + [StructField(p, StringType()) for p in TRIP_PARTITIONS])
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]


def _ddl_columns(fields) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


def declare_table(spark: SparkSession, name: str, location: str) -> None:
    """Declare the external trip table if absent; an existing table is never replaced."""
    parts = ", ".join(f"`{p}` string" for p in TRIP_PARTITIONS)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl_columns(TRIP_DATA_FIELDS)}, {parts}) "
        f"USING parquet PARTITIONED BY ({', '.join(TRIP_PARTITIONS)}) LOCATION '{location}'")


def discover_partitions(spark: SparkSession, name: str) -> None:
    """Register the partition folders present under the table's location."""
    spark.catalog.recoverPartitions(name)


def read_by_path(spark: SparkSession, path: str) -> DataFrame:
    """Read trip folders by path with the declared schema (string partition values)."""
    return spark.read.schema(TRIP_SCHEMA).parquet(path)


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip rows of the ``taxi_trips`` Parquet table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/taxi_trips.parquet").select(*TRIP_COLUMNS)
