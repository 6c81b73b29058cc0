"""Trip table maintenance jobs over a partitioned folder declared in the catalog.

* ``monthly_rollup``: declare the external table, discover partitions, and
  store ride count and amount earned per year and month as a new table.
* ``refresh_monthly_summary``: after new partitions land, recompute only the
  affected (year, month) rows of a stored summary.
* ``compact``: rewrite each partition into fewer, larger files and switch
  the table to the rewritten copy in one catalog operation.
* ``repair_partitions``: move late trips to their pickup month and merge folders
  that differ only in spelling.
* ``deduplicate``: store each distinct trip once, partitioned as the input.
"""

from __future__ import annotations

import argparse
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.plans.trips import MONTH, monthly_totals, write_partitioned
from tidemark.sinks import tables
from tidemark.sources import trips as trip_src
from tidemark.sources.trips import TRIP_COLUMNS, TRIP_PARTITIONS

TARGET_FILE_BYTES = 128 * 1024 * 1024


def in_partitions(rows: list[Row]) -> Column:
    """True for the listed partition values, as literals, so that a scan skips all other folders."""
    return reduce(or_, [reduce(and_, [F.col(name).eqNullSafe(F.lit(value)) for name, value in row.asDict().items()])
                        for row in rows], F.lit(False))


def monthly_rollup(spark: SparkSession, table: str, location: str, summary: str,
                   summary_location: str | None = None) -> DataFrame:
    """Declare the trip table, discover its partitions, store the monthly summary.

    The summary is created with ``CREATE TABLE AS SELECT`` semantics and the
    job fails if it already exists.
    """
    trip_src.declare_table(spark, table, location)
    trip_src.discover_partitions(spark, table)
    totals = monthly_totals(spark.table(table))
    tables.ensure_database(spark, summary)
    tables.create_table_as(totals, summary, summary_location)
    return spark.table(summary)


def store_monthly_summary(spark: SparkSession, table: str, summary_path: str) -> None:
    """First load: the monthly summary, one folder per (year, month)."""
    totals = monthly_totals(spark.table(table))
    tables.write_parquet(totals, summary_path, MONTH, mode="overwrite", dynamic=True)


def refresh_monthly_summary(spark: SparkSession, table: str, summary_path: str) -> DataFrame:
    """Discover new partitions and upsert the summary rows of the months they touch.

    Touched months are the (year, month) pairs of partitions that were not
    registered before discovery.  Only those months are recomputed (the
    filter prunes the scan to their partitions) and only their summary
    folders are rewritten; other months are left unwritten.
    """
    # SHOW PARTITIONS runs eagerly: this is the catalog's list before discovery.
    old_parts = spark.sql(f"SHOW PARTITIONS {table}").withColumnRenamed("partition", "spec")
    trip_src.discover_partitions(spark, table)
    new_parts = spark.sql(f"SHOW PARTITIONS {table}").withColumnRenamed("partition", "spec")
    added = new_parts.join(old_parts, "spec", "left_anti")
    months = added.select(
        F.regexp_extract("spec", r"year=([^/]*)", 1).alias("year"),
        F.regexp_extract("spec", r"month=([^/]*)", 1).alias("month")).distinct()
    trips = spark.table(table).where(in_partitions(months.collect()))
    totals = monthly_totals(trips)
    tables.write_parquet(totals, summary_path, MONTH, mode="overwrite", dynamic=True)
    return months


def compact(spark: SparkSession, table: str, new_location: str,
            target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite every partition into files of about ``target_bytes`` and switch the table.

    The number of files per partition is its current size over the target.
    Rows are spread over that many buckets by a hash of the whole row, so a
    large partition is written by several tasks.  The rewritten copy goes to
    ``new_location``; the table is pointed at it only after the write has
    succeeded, so readers never see a partition half rewritten.
    """
    src = spark.table(table)
    sizes = (src.select(*TRIP_PARTITIONS, F.col("_metadata.file_path").alias("f"),
                        F.col("_metadata.file_size").alias("s"))
             .groupBy(*TRIP_PARTITIONS, "f").agg(F.max("s").alias("s"))
             .groupBy(*TRIP_PARTITIONS).agg(F.sum("s").alias("bytes")))
    buckets = sizes.select(*[F.col(p).alias(f"_{p}") for p in TRIP_PARTITIONS], F.greatest(
        F.lit(1), F.ceil(F.col("bytes") / F.lit(target_bytes))).cast("int").alias("k"))
    keyed = src.join(buckets, [F.col(p).eqNullSafe(F.col(f"_{p}")) for p in TRIP_PARTITIONS]
                     ).select(*TRIP_COLUMNS, "k")
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in TRIP_COLUMNS]), F.col("k"))
    spread = keyed.repartition(*[F.col(p) for p in TRIP_PARTITIONS], bucket).drop("k")
    tables.write_parquet(spread.select(*TRIP_COLUMNS), new_location, TRIP_PARTITIONS)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_location}'")
    spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)


def repaired(trips: DataFrame) -> DataFrame:
    """``trips`` with repaired partition values in ``new_year``, ``new_month`` and ``new_type``.

    Months get two digits and types lower case.  A pickup in the calendar month
    before its folder's takes the folder of its own month; other rows stay.
    """
    month = F.when(F.col("month").rlike("^[1-9]$"), F.concat(F.lit("0"), "month")).otherwise(F.col("month"))
    named = F.col("year").rlike("^[0-9]{4}$") & month.rlike("^(0[1-9]|1[0-2])$")
    folder = F.when(named, F.col("year").try_cast("int") * 12 + month.try_cast("int"))
    pickup = F.year("pickup_datetime") * 12 + F.month("pickup_datetime")
    late = F.coalesce(pickup == folder - 1, F.lit(False))
    return trips.select(
        "*", F.when(late, F.lpad(F.year("pickup_datetime").cast("string"), 4, "0")).otherwise(F.col("year")).alias("new_year"),
        F.when(late, F.lpad(F.month("pickup_datetime").cast("string"), 2, "0")).otherwise(month).alias("new_month"),
        F.lower("type").alias("new_type"))


def repair_partitions(spark: SparkSession, table: str, stage: str) -> None:
    """Put every trip into its repaired partition, rewriting only folders that lose or gain rows.

    The new content of those folders is first written whole to ``stage``, an unused
    folder.  A repair that stops after that is finished by a call with the same
    ``stage``.  The driver sees the names of touched partitions only.
    """
    touched = tables.try_read_parquet(spark, f"{stage}/touched")
    if touched is None:
        rows = repaired(spark.table(table))
        new = [F.col(f"new_{p}").alias(p) for p in TRIP_PARTITIONS]
        stays = reduce(and_, [F.col(p).eqNullSafe(F.col(f"new_{p}")) for p in TRIP_PARTITIONS])
        moves = rows.where(~stays).select(*TRIP_PARTITIONS, *[F.col(f"new_{p}") for p in TRIP_PARTITIONS]).distinct()
        found = moves.select(F.explode(F.array(F.struct(*TRIP_PARTITIONS), F.struct(*new))).alias("p")).select("p.*").distinct().collect()
        kept = [f.name for f in trip_src.TRIP_DATA_FIELDS]
        write_partitioned(rows.where(in_partitions(found)).select(*kept, *new), f"{stage}/rows", mode="overwrite")
        # Written last: from here on the stage is complete.
        names = StructType([StructField(p, StringType()) for p in TRIP_PARTITIONS])
        spark.createDataFrame(found, names).coalesce(1).write.mode("overwrite").parquet(f"{stage}/touched")
        touched = spark.read.parquet(f"{stage}/touched")
    if touched.isEmpty():
        return
    rows = trip_src.read_by_path(spark, f"{stage}/rows")
    location = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()["data_type"]
    write_partitioned(rows, location, mode="overwrite", dynamic=True)
    filled = {tuple(row) for row in rows.select(*TRIP_PARTITIONS).distinct().collect()}
    emptied = [row.asDict() for row in touched.collect() if tuple(row) not in filled]
    for values in emptied:
        tables.empty_partition(spark, table, values)
    spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    # The catalog may keep the empty folders of an external table, which listing them finds again.
    for values in emptied:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({tables.partition_spec(values)})")
    spark.catalog.refreshTable(table)


def deduplicate(trips: DataFrame, path: str) -> None:
    """Store each distinct trip once (all twelve columns equal, nulls equal), partitioned."""
    write_partitioned(trips.select(*TRIP_COLUMNS).dropDuplicates(), path)


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m tidemark.jobs.trips rollup --table ... --location ...``."""
    p = argparse.ArgumentParser(description=__doc__)
    p.add_argument("action", choices=["rollup", "refresh", "compact"])
    p.add_argument("--table", required=True)
    p.add_argument("--location", required=True)
    p.add_argument("--summary", help="summary table name (rollup) or folder (refresh)")
    p.add_argument("--summary-location", help="folder of the rollup's summary table")
    p.add_argument("--new-location", help="target folder for compaction")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"tidemark-trips-{args.action}").getOrCreate()
    if args.action == "rollup":
        monthly_rollup(spark, args.table, args.location, args.summary, args.summary_location)
    elif args.action == "refresh":
        trip_src.declare_table(spark, args.table, args.location)
        refresh_monthly_summary(spark, args.table, args.summary)
    else:
        trip_src.declare_table(spark, args.table, args.location)
        trip_src.discover_partitions(spark, args.table)
        compact(spark, args.table, args.new_location)


if __name__ == "__main__":
    main()
