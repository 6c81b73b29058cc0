"""Erasing the orders of inactive customers; all records are made up for the tests."""

import datetime as dt
import glob
import json
from dataclasses import replace

import pytest

from tidemark.jobs.erasure import erase, orders_of_inactive
from tidemark.jobs.ingest import IngestSpec, run_ingest, undo_last_run
from tidemark.sources.landing import from_tables

CUTOFF = dt.date(2024, 1, 1)
ORDERS = [("o1", "Ann", "2023-05-01"), ("o2", " ann\t", "2023-12-31T23"), ("o3", "bob", "2023-05-01"), ("o4", "BOB ", "2024-01-01"),
          ("o5", "cy", "2023-05-01"), ("o6", "cy", "soon"), ("o7", None, "2023-05-01"), ("o8", " ", "2023-05-01"), ("o9", "dee", "2023-02-30")]


@pytest.fixture(scope="module")
def landing(spark):
    time = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    lines = [(f"{i % 2}.json", i, json.dumps({"orderid": o, "customer_id": c, "ts": ts})) for i, (o, c, ts) in enumerate(ORDERS)]
    files = spark.createDataFrame([("0.json", time, time), ("1.json", time, time)],
                                  "file_path string, modified_at timestamp, landed_at timestamp")
    return from_tables(files, spark.createDataFrame(lines, "file_path string, line_no int, body string"))


def test_only_customers_whose_orders_are_all_old_are_inactive(spark):
    orders = spark.createDataFrame(ORDERS, "orderid string, customer_id string, ts string")
    assert {r["orderid"] for r in orders_of_inactive(orders, CUTOFF).collect()} == {"o1", "o2"}


@pytest.mark.parametrize("options", [{"table_type": "versions"}, {"table_type": "merge_on_read", "key_buckets": 4}])
def test_erased_orders_are_gone_from_all_files_and_stay_away(spark, landing, tmp_dir, options):
    spec = IngestSpec(table=f"erasure_{options['table_type']}.orders", path=f"{tmp_dir}/t", progress=f"{tmp_dir}/p", **options)
    run_ingest(spark, landing, spec)
    assert erase(spark, spec, orders_of_inactive(spark.table(spec.table), CUTOFF)) == []
    kept = {o for o, _, _ in ORDERS} - {"o1", "o2"}

    def everywhere():
        files = [f for f in glob.glob(f"{tmp_dir}/**/*.parquet", recursive=True) if "/base/" in f or "/changes/" in f]
        return {r["orderid"] for f in files for r in spark.read.parquet(f).select("orderid").collect()}

    assert everywhere() == kept
    state = spec.store(spark).current()
    assert erase(spark, spec, orders_of_inactive(spark.table(spec.table), CUTOFF)) == []
    assert spec.store(spark).current() == state
    with pytest.raises(ValueError, match="gone"):
        undo_last_run(spark, spec)
    run_ingest(spark, landing, replace(spec, progress=f"{tmp_dir}/again"))
    assert {r["orderid"] for r in spark.table(spec.table).collect()} == kept == everywhere()


def test_tables_in_place_refuse(spark, tmp_dir):
    with pytest.raises(ValueError):
        erase(spark, IngestSpec(table="x.y", path=tmp_dir, progress=tmp_dir), spark.createDataFrame([("a",)], "orderid string"))
