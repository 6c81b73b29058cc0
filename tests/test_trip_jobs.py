"""Trip table jobs over partition folders written by the test (made-up trips)."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from tidemark.jobs import trips as jobs
from tidemark.plans.trips import write_partitioned
from tidemark.sinks import tables
from tidemark.sources import trips as trip_src
from tidemark.sources.trips import TRIP_COLUMNS, TRIP_PARTITIONS, TRIP_SCHEMA


def trips(spark):
    p = dt.datetime(2024, 1, 5, 10, 0)
    rows = [
        ("1", p, p + dt.timedelta(minutes=10), 1, 1, 1.5, 10.0, 12.5, 1, "2024", "01", "yellow"),
        ("1", p, p + dt.timedelta(minutes=10), 1, 1, 1.5, 10.0, 12.5, 1, "2024", "01", "yellow"),
        ("2", p, None, None, None, 0.0, -3.0, -3.0, None, "2024", "01", "Yellow"),
        (None, p, p, 99, 2, 2.0, None, None, 2, "2024", "3", None),
        ("6", p, p, 1, 0, 3.0, 5.0, 7.25, 5, "2023", "12", "fhv"),
    ]
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def test_rollup_reads_partitions_as_text_and_fails_when_present(spark, tmp_dir):
    write_partitioned(trips(spark), f"{tmp_dir}/trips")
    spark.sql("DROP TABLE IF EXISTS trip_jobs_a.summary")
    spark.sql("DROP TABLE IF EXISTS trip_jobs_a.trips")
    spark.sql("CREATE DATABASE IF NOT EXISTS trip_jobs_a")
    out = jobs.monthly_rollup(spark, "trip_jobs_a.trips", f"{tmp_dir}/trips",
                              "trip_jobs_a.summary", f"{tmp_dir}/summary")
    got = sorted(map(tuple, out.collect()))
    assert got == [("2023", "12", 1, 7.25), ("2024", "01", 3, 22.0), ("2024", "3", 1, None)]
    with pytest.raises(Exception):
        jobs.monthly_rollup(spark, "trip_jobs_a.trips", f"{tmp_dir}/trips",
                            "trip_jobs_a.summary", f"{tmp_dir}/summary2")


def test_discovery_and_compaction_keep_rows(spark, tmp_dir):
    rows = trips(spark)
    tables.write_parquet(rows.repartition(5), f"{tmp_dir}/small", TRIP_PARTITIONS)
    spark.sql("CREATE DATABASE IF NOT EXISTS trip_jobs_b")
    name = "trip_jobs_b.trips"
    trip_src.declare_table(spark, name, f"{tmp_dir}/small")
    assert spark.table(name).count() == 0
    trip_src.discover_partitions(spark, name)
    parts = sorted(map(tuple, spark.table(name).select(*TRIP_PARTITIONS).distinct().collect()),
                   key=repr)
    assert parts == sorted([("2024", "01", "yellow"), ("2024", "01", "Yellow"),
                            ("2024", "3", None), ("2023", "12", "fhv")], key=repr)
    before = sorted(map(repr, spark.table(name).select(*TRIP_COLUMNS).collect()))
    jobs.compact(spark, name, f"{tmp_dir}/compacted")
    after = sorted(map(repr, spark.table(name).select(*TRIP_COLUMNS).collect()))
    assert after == before
    assert len(glob.glob(f"{tmp_dir}/compacted/year=2024/month=01/type=yellow/*.parquet")) == 1


def test_incremental_summary_rewrites_only_touched_months(spark, tmp_dir):
    rows = trips(spark)
    write_partitioned(rows.where(F.col("year") == "2023"), f"{tmp_dir}/t")
    spark.sql("CREATE DATABASE IF NOT EXISTS trip_jobs_c")
    name = "trip_jobs_c.trips"
    trip_src.declare_table(spark, name, f"{tmp_dir}/t")
    trip_src.discover_partitions(spark, name)
    jobs.store_monthly_summary(spark, name, f"{tmp_dir}/s")
    kept = glob.glob(f"{tmp_dir}/s/year=2023/month=12/*.parquet")
    write_partitioned(rows.where(F.col("year") != "2023"), f"{tmp_dir}/t", mode="append")
    months = jobs.refresh_monthly_summary(spark, name, f"{tmp_dir}/s")
    assert sorted(map(tuple, months.collect())) == [("2024", "01"), ("2024", "3")]
    assert glob.glob(f"{tmp_dir}/s/year=2023/month=12/*.parquet") == kept
    summary = spark.read.schema("total_rides bigint, total_amount_earned double, "
                                "year string, month string").parquet(f"{tmp_dir}/s")
    assert summary.count() == 3


def test_rollup_command_line(spark, tmp_dir):
    write_partitioned(trips(spark), f"{tmp_dir}/trips")
    spark.sql("CREATE DATABASE IF NOT EXISTS trip_cli")
    jobs.main(["rollup", "--table", "trip_cli.trips", "--location", f"{tmp_dir}/trips",
               "--summary", "trip_cli.summary", "--summary-location", f"{tmp_dir}/summary"])
    got = sorted(map(tuple, spark.table("trip_cli.summary").collect()))
    assert got == [("2023", "12", 1, 7.25), ("2024", "01", 3, 22.0), ("2024", "3", 1, None)]


def test_repair_moves_late_trips_and_leaves_other_folders_alone(spark, tmp_dir):
    rows = trips(spark)
    late = rows.where("vendorid = '6'").withColumn("year", F.lit("2025")).withColumn("month", F.lit("2"))
    late = late.withColumn("pickup_datetime", F.expr("timestamp_ntz'2025-01-31 23:59:59'"))
    write_partitioned(rows.unionByName(late), f"{tmp_dir}/t")
    spark.sql("CREATE DATABASE IF NOT EXISTS trip_repairs")
    name = "trip_repairs.trips"
    trip_src.declare_table(spark, name, f"{tmp_dir}/t")
    trip_src.discover_partitions(spark, name)
    kept = glob.glob(f"{tmp_dir}/t/year=2023/month=12/type=fhv/*.parquet")
    for stage in ("first", "first", "second"):
        jobs.repair_partitions(spark, name, f"{tmp_dir}/{stage}")
        found = spark.table(name).groupBy(*TRIP_PARTITIONS).count().collect()
        assert sorted(map(tuple, found), key=repr) == sorted([
            ("2023", "12", "fhv", 1), ("2024", "01", "yellow", 3), ("2024", "03", None, 1),
            ("2025", "01", "fhv", 1)], key=repr)
    assert spark.sql(f"SHOW PARTITIONS {name}").count() == 4
    assert glob.glob(f"{tmp_dir}/t/year=2023/month=12/type=fhv/*.parquet") == kept
    assert not glob.glob(f"{tmp_dir}/t/year=2024/month=01/type=Yellow/*.parquet")
