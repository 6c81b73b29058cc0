"""Physical plans: pruning and pushdown reach the scan, no Python in the hot path,
deduplication aggregates before its shuffle, global orders avoid one-task windows."""

from tidemark.plans import landing, orders, trips


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_pushed_and_columns_pruned(spark, small_dir):
    p = plan(landing.files_after(spark, small_dir))
    assert "PushedFilters" in p and "modified_at" in p
    assert "ReadSchema: struct<file_path:string,modified_at:timestamp>" in p


def test_trip_summary_reads_only_needed_columns(spark, small_dir):
    p = plan(trips.monthly_by_type(spark, small_dir))
    assert "ReadSchema: struct<total_amount:double,year:string,month:string,type:string>" in p
    assert "partial_count" in p or "partial_sum" in p


def test_no_python_udf_in_order_plans(spark, small_dir):
    for df in (orders.latest_per_order(spark, small_dir), orders.json_scan(spark, small_dir),
               orders.schema_drift(spark, small_dir), orders.version_history(spark, small_dir)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_latest_per_key_combines_before_shuffle(spark, small_dir):
    p = plan(orders.latest_per_order(spark, small_dir))
    assert "partial_max_by" in p


def test_ordered_positions_window_per_range(spark, small_dir):
    p = plan(landing.files_ordered(spark, small_dir))
    windows = [line for line in p.splitlines() if "Window [" in line]
    # The running count is a window per range; only the per-range totals
    # (one row per range) are ordered in a single window.
    assert any("_pid" in w for w in windows)


def test_retention_limits_each_key_before_the_shuffle(spark, small_dir):
    p = plan(orders.history_retention(spark, small_dir))
    before_shuffle = p.split("Exchange hashpartitioning(orderid")[1]
    assert "WindowGroupLimit" in before_shuffle and "Partial" in before_shuffle
