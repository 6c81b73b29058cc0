"""Trip table jobs: partitioned storage, catalog declaration and monthly rollups.

Report functions take the trip rows as a DataFrame so they run the same over
the raw table or over the partitioned catalog table.  ``year``, ``month`` and
``type`` are partition folder values compared as exact text.
"""

from __future__ import annotations

import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import utc_instant, wall_clock_micros
from tidemark.operators.fares import expected_fares
from tidemark.operators.summaries import approx_quantiles, count_rows, exact_sum_as_double
from tidemark.sinks import tables
from tidemark.sinks.layout import write_along_curve
from tidemark.sources import trips as trip_src
from tidemark.sources.trips import TRIP_COLUMNS, TRIP_PARTITIONS
from tidemark.workspace import new_folder

MONTH = ["year", "month"]


def _partition_month_differs():
    """Pickup's year and month differ from the partition's, read as integers."""
    return ((F.year("pickup_datetime") != F.try_to_number(F.col("year"), F.lit("9999")))
            | (F.month("pickup_datetime") != F.try_to_number(F.col("month"), F.lit("99"))))


def monthly_totals(trips: DataFrame, by: Sequence[str] = MONTH) -> DataFrame:
    """Ride count and amount earned per group; every row counts, null amounts skipped."""
    return trips.groupBy(*by).agg(count_rows().alias("total_rides"),
                                  exact_sum_as_double(F.col("total_amount"))
                                  .alias("total_amount_earned"))


def rows_per_partition(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*TRIP_PARTITIONS).agg(count_rows().alias("rows"))


def monthly_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_totals(trip_src.read_table(spark, data_dir), [*MONTH, "type"])


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, passengers, distance and revenue per pickup day and type."""
    t = trip_src.read_table(spark, data_dir)
    return t.groupBy(F.to_date("pickup_datetime").alias("day"), "type").agg(
        count_rows().alias("trips"),
        F.sum(F.col("passenger_count").cast("bigint")).alias("passengers"),
        exact_sum_as_double(F.col("trip_distance")).alias("distance"),
        exact_sum_as_double(F.col("total_amount")).alias("revenue"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each data-quality rule, per partition.

    ``repeats`` (rows minus distinct rows) comes from one extra aggregation on
    all columns, first reduced to one row per distinct trip with its copies.
    """
    t = trip_src.read_table(spark, data_dir)

    def n(cond):
        return F.count(F.when(cond, True))
    rules = t.groupBy(*TRIP_PARTITIONS).agg(
        count_rows().alias("rows"),
        n(F.col("dropoff_datetime") < F.col("pickup_datetime")).alias("dropoff_before_pickup"),
        n(F.col("total_amount") < 0).alias("negative_amount"),
        n(F.col("total_amount").isNull()).alias("missing_amount"),
        n(F.col("trip_distance") == 0).alias("zero_distance"),
        n(_partition_month_differs()).alias("out_of_partition"))
    distinct_rows = (t.groupBy(*TRIP_COLUMNS).agg(count_rows().alias("c"))
                     .groupBy(*TRIP_PARTITIONS)
                     .agg(F.sum(F.col("c") - 1).alias("repeats")))
    joined = rules.join(distinct_rows, [rules[p].eqNullSafe(distinct_rows[p])
                                        for p in TRIP_PARTITIONS], "left")
    return joined.select(*[rules[p] for p in TRIP_PARTITIONS], "rows", "dropoff_before_pickup",
                         "negative_amount", "missing_amount", "zero_distance",
                         "out_of_partition",
                         F.coalesce(F.col("repeats"), F.lit(0)).cast("bigint").alias("repeats"))


def partition_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows filed under a partition other than their pickup month."""
    t = trip_src.read_table(spark, data_dir)
    return (t.where(_partition_month_differs())
            .groupBy(*TRIP_PARTITIONS, F.date_format("pickup_datetime", "yyyy-MM")
                     .alias("pickup_month"))
            .agg(count_rows().alias("rows")))


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of amount charged per year and month."""
    t = trip_src.read_table(spark, data_dir)
    return approx_quantiles(t, MONTH, "total_amount", [0.5, 0.95], ["p50", "p95"])


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per payment type and month, with the type's share of the month."""
    t = trip_src.read_table(spark, data_dir)
    per_type = t.groupBy(*MONTH, "payment_type").agg(count_rows().alias("trips"))
    per_month = per_type.groupBy(*MONTH).agg(F.sum("trips").alias("_all"))
    return (per_type.join(per_month, MONTH)
            .select(*MONTH, "payment_type", "trips",
                    (F.col("trips") / F.col("_all")).alias("share")))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, mean duration and mean amount by type, ISO weekday and pickup hour."""
    t = trip_src.read_table(spark, data_dir)
    valid = F.col("dropoff_datetime").isNotNull() & (
        F.col("dropoff_datetime") >= F.col("pickup_datetime"))
    # Difference of two wall-clock times, free of the session zone's daylight saving.
    minutes = (wall_clock_micros(F.col("dropoff_datetime"))
               - wall_clock_micros(F.col("pickup_datetime"))) / F.lit(60e6)
    weekday = ((F.dayofweek("pickup_datetime") + 5) % 7 + 1).cast("int")
    return t.groupBy("type", weekday.alias("weekday"),
                     F.hour("pickup_datetime").cast("int").alias("hour")).agg(
        count_rows().alias("trips"),
        F.avg(F.when(valid, minutes)).alias("avg_minutes"),
        F.avg("total_amount").alias("avg_amount"))


def write_partitioned(trips: DataFrame, path: str, compression: str = "snappy",
                      mode: str = "errorifexists", dynamic: bool = False) -> None:
    """Store trips under ``year=/month=/type=`` folders.

    The rebalance hint clusters rows by partition so each folder receives
    few files, while adaptive execution splits an oversized partition over
    several tasks and merges small ones.
    """
    clustered = trips.hint("rebalance", *TRIP_PARTITIONS)
    tables.write_parquet(clustered.select(*TRIP_COLUMNS), path, TRIP_PARTITIONS,
                         compression, mode, dynamic)


def partition_totals(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*TRIP_PARTITIONS).agg(
        count_rows().alias("rows"),
        exact_sum_as_double(F.col("total_amount")).alias("total_amount_earned"))


def partitioned_write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips into partition folders and total them per partition, read back by path."""
    path = new_folder(spark, "trips-partitioned")
    write_partitioned(trip_src.read_table(spark, data_dir), path)
    return partition_totals(trip_src.read_by_path(spark, path))


def dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct trip once, written partitioned as the input and read back."""
    path = new_folder(spark, "trips-dedup")
    write_partitioned(trip_src.read_table(spark, data_dir).dropDuplicates(), path)
    return trip_src.read_by_path(spark, path)


def store_for_searches(trips: DataFrame, name: str, path: str) -> None:
    """Store all trips as table ``name``, laid out for searches by pickup time and by distance.

    ``pickup_micros`` repeats the pickup time as a number, as Parquet's minima and
    maxima of times without a zone are not used to skip data.
    """
    write_along_curve(trips.withColumn("pickup_micros", wall_clock_micros(F.col("pickup_datetime"))), path,
                      ["pickup_micros", "trip_distance"])
    tables.register_table(trips.sparkSession, name, path, trips.sparkSession.read.parquet(path).schema)


def picked_up_between(table: DataFrame, start: str, end: str) -> DataFrame:
    """Trips of a table by ``store_for_searches`` picked up from ``start`` until before ``end``."""
    first, last = (F.unix_micros(utc_instant(t)) for t in (start, end))
    return table.where((F.col("pickup_micros") >= first) & (F.col("pickup_micros") < last)).select(*TRIP_COLUMNS)


def at_least_as_long(table: DataFrame, miles: float) -> DataFrame:
    return table.where((F.col("trip_distance") >= miles) & ~F.isnan("trip_distance")).select(*TRIP_COLUMNS)


def search_layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One search by pickup time and one by distance, on a table laid out for both."""
    name, path = f"trips_{uuid.uuid4().hex[:10]}", new_folder(spark, "trips-by-time-and-distance")
    store_for_searches(trip_src.read_table(spark, data_dir), name, path)
    found = {"time": picked_up_between(spark.table(name), "2024-02-10", "2024-02-11"),
             "distance": at_least_as_long(spark.table(name), 20)}
    time, distance = (rows.select(F.lit(search).alias("search"), *TRIP_COLUMNS) for search, rows in found.items())
    return time.unionByName(distance)


def fare_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's fare beside the one expected for its distance and duration, stored as a table."""
    found = expected_fares(trip_src.read_table(spark, data_dir)).select(
        "vendorid", "pickup_datetime", "dropoff_datetime", "trip_distance", "fare_amount", "type", "expected_fare")
    name = f"trip_fare_audit_{uuid.uuid4().hex[:10]}"
    tables.create_table_as(found, name, new_folder(spark, "fare-audit"))
    return spark.table(name)
