"""Reports over the current order table.

The current table is what one ingest run over the whole landing area makes
of the stored snapshot: each orderid's batch winner replaces its snapshot
row, other snapshot rows stay.  Here it is computed as one plan, without
writing the table, so the summaries can be built straight from the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import merge
from tidemark.operators import order_summaries as summaries
from tidemark.sinks import tables
from tidemark.sources import landing as landing_src
from tidemark.sources import orders as src
from tidemark.workspace import new_folder


def current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows upserted with the batch winners of every data file."""
    landing = landing_src.read_tables(spark, data_dir)
    winners = src.batch_winners(src.file_records(landing))
    snapshot = src.snapshot_as_table(src.read_snapshot(spark, data_dir))
    return merge.upsert_reading_once(snapshot, winners, src.KEY)


def _stored(summary: DataFrame, label: str) -> DataFrame:
    path = new_folder(summary.sparkSession, label)
    tables.write_parquet(summary, path)
    return summary.sparkSession.read.parquet(path)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and value per order day and priority, stored as a table and read back."""
    return _stored(summaries.daily_summary(current_table(spark, data_dir)), "orders-daily-summary")


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-order month come back, stored as a table and read back."""
    return _stored(summaries.cohort_retention(current_table(spark, data_dir)), "customer-cohorts")


def sku_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and units per month and article, stored as a table and read back."""
    return _stored(summaries.sku_demand(current_table(spark, data_dir)), "sku-demand")


def customer_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers in the 28 days up to each order day, answered from one stored sketch per day."""
    return summaries.rolling_reach(_stored(summaries.daily_reach(current_table(spark, data_dir)), "daily-reach"))


def customer_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.customer_totals(current_table(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_customers(summaries.customer_totals(current_table(spark, data_dir)))


def value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.value_quantiles(current_table(spark, data_dir))


def monthly_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.monthly_customers(current_table(spark, data_dir), approximate=True)


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.monthly_customers(current_table(spark, data_dir))
