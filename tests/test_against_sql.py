"""Each report equals its DuckDB statement on the smallest data set."""

import pytest

from tests.conftest import duck
from tests.helpers import multiset
from tidemark.plans import duckdb_sql as sql
from tidemark.plans import landing, order_tables, orders, trips

CASES = [
    (landing.file_inventory, sql.FILE_INVENTORY),
    (landing.folder_inventory, sql.FOLDER_INVENTORY),
    (landing.files_after, sql.FILES_AFTER),
    (landing.files_ordered, sql.FILES_ORDERED),
    (landing.high_water_mark, sql.HIGH_WATER_MARK),
    (landing.late_files, sql.LATE_FILES),
    (landing.arrival_stats, sql.ARRIVAL_STATS),
    (orders.duplicate_deliveries, sql.DUPLICATE_DELIVERIES),
    (orders.json_scan, sql.JSON_SCAN),
    (orders.line_problems, sql.LINE_PROBLEMS),
    (orders.sql_transform, sql.URGENT_ORDERS),
    (orders.schema_drift, sql.SCHEMA_DRIFT),
    (orders.latest_per_order, sql.LATEST_PER_KEY),
    (orders.upsert_report, sql.UPSERT),
    (orders.upsert_by_ordering_report, sql.UPSERT_BY_ORDERING),
    (orders.upsert_partition_scoped_report, sql.UPSERT_PARTITION_SCOPED),
    (orders.write_insert_report, sql.WRITE_INSERT),
    (orders.write_delete_report, sql.WRITE_DELETE),
    (orders.write_replace_partitions_report, sql.WRITE_REPLACE_PARTITIONS),
    (orders.current_state_view, sql.UPSERT),
    (orders.history_retention, sql.HISTORY_RETENTION),
    (orders.version_history, sql.VERSION_HISTORY),
    (orders.state_as_of, sql.STATE_AS_OF),
    (orders.changes_between, sql.CHANGES_BETWEEN),
    (orders.field_changes, sql.FIELD_CHANGES),
    (order_tables.daily_summary, sql.ORDERS_DAILY_SUMMARY),
    (order_tables.customer_order_totals, sql.CUSTOMER_ORDER_TOTALS),
    (order_tables.top_customers, sql.TOP_CUSTOMERS),
    (order_tables.monthly_active_customers, sql.MONTHLY_ACTIVE_CUSTOMERS),
    (order_tables.customer_cohort_retention, sql.CUSTOMER_COHORT_RETENTION),
    (order_tables.sku_monthly_demand, sql.SKU_MONTHLY_DEMAND),
    (trips.monthly_by_type, sql.TRIP_MONTHLY_BY_TYPE),
    (trips.daily_summary, sql.TRIP_DAILY_SUMMARY),
    (trips.quality_report, sql.TRIP_QUALITY_REPORT),
    (trips.partition_mismatch, sql.TRIP_PARTITION_MISMATCH),
    (trips.payment_mix, sql.TRIP_PAYMENT_MIX),
    (trips.hourly_profile, sql.TRIP_HOURLY_PROFILE),
    (trips.partitioned_write_report, sql.TRIP_PARTITION_TOTALS),
    (trips.dedup_report, sql.TRIP_DEDUP),
    (trips.search_layout_report, sql.TRIP_SEARCHES),
]


@pytest.mark.parametrize("plan,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, small_dir, plan, statement):
    df = plan(spark, small_dir)
    cols, expected = duck(small_dir, statement)
    assert df.columns == cols
    assert multiset(df.collect()) == multiset(expected)


ZONE_SENSITIVE = [
    (trips.hourly_profile, sql.TRIP_HOURLY_PROFILE),
    (trips.daily_summary, sql.TRIP_DAILY_SUMMARY),
    (landing.arrival_stats, sql.ARRIVAL_STATS),
    (landing.files_after, sql.FILES_AFTER),
    (orders.state_as_of, sql.STATE_AS_OF),
]


@pytest.mark.parametrize("plan,statement", ZONE_SENSITIVE,
                         ids=[c[0].__name__ for c in ZONE_SENSITIVE])
def test_results_do_not_depend_on_session_zone(spark, data_root, plan, statement):
    sf_dir = f"{data_root}/sf0.01"
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = plan(spark, sf_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    _, expected = duck(sf_dir, statement)
    assert multiset(rows) == multiset(expected)
