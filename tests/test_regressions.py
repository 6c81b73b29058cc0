"""Inputs that once lost rows or changed values."""

import json
import os

import pytest

from tidemark.jobs.ingest import IngestSpec, read_current, run_ingest
from tidemark.sources.landing import from_directory
from tidemark.sources.records import parse_lines
from tidemark.sources.schema import infer_schema


def order(key, **fields):
    """An order line made up for the tests."""
    return json.dumps({"orderid": key, "ts": "2024-01-01", "priority": "p", **fields})


def land(root, name, *lines):
    os.makedirs(root, exist_ok=True)
    with open(os.path.join(root, name), "w") as f:
        f.write("\n".join(lines) + "\n")


def starting_rows(spark, n=50):
    rows = [(f"s{i}", "2023-01-01", f"p{i % 5}") for i in range(n)]
    return spark.createDataFrame(rows, "orderid string, ts string, priority string")


@pytest.mark.parametrize("layout", [{"key_buckets": 16}, {"partition_by": ("priority",)}, {}])
def test_first_write_keeps_the_starting_rows_of_untouched_partitions(spark, tmp_dir, layout):
    land(f"{tmp_dir}/raw", "a.json", order("new"))
    spec = IngestSpec(table=f"first_{len(str(layout))}", path=f"{tmp_dir}/t", progress=f"{tmp_dir}/p",
                      initial=starting_rows(spark), **layout)
    run_ingest(spark, from_directory(spark, f"{tmp_dir}/raw"), spec)
    assert read_current(spark, spec).count() == 51


def test_odd_file_names_arrive_and_old_files_are_not_opened_again(spark, tmp_dir):
    names = ["a b.json", "c#d.json", "e%20f.json", "g+h.json", "i[1].json", "plain.json"]
    for name in names:
        land(f"{tmp_dir}/raw", name, order(name))
    spec = IngestSpec(table="odd_names", path=f"{tmp_dir}/t", progress=f"{tmp_dir}/p")
    run_ingest(spark, from_directory(spark, f"{tmp_dir}/raw"), spec)
    assert {r["orderid"] for r in read_current(spark, spec).collect()} == set(names)
    # Were it read again, this change would show.
    land(f"{tmp_dir}/raw", "plain.json", order("changed"))
    land(f"{tmp_dir}/raw", "later.json", order("later"))
    run_ingest(spark, from_directory(spark, f"{tmp_dir}/raw"), spec)
    assert {r["orderid"] for r in read_current(spark, spec).collect()} == {*names, "later"}


def test_nested_numbers_and_single_quotes(spark):
    lines = ['{"orderid":"a","x":{"order_value":7},"order_value":"12"}', '{"orderid":"b","order_value":148.50}',
             "{'orderid':'c'}"]
    parsed = parse_lines(spark.createDataFrame([(line,) for line in lines], "body string"))
    assert [(r["status"], r["order_value"]) for r in parsed.collect()] == [
        ("valid", "12"), ("valid", "148.50"), ("malformed", None)]


def test_inferred_types_hold_every_number(spark):
    lines = ['{"f":5.0,"long":123456789012345678901,"n":1,"none":null}', '{"f":2,"long":1,"n":2,"none":null}']
    bodies = spark.createDataFrame([(line,) for line in lines], "body string")
    known = spark.createDataFrame([], "none boolean").schema
    assert infer_schema(bodies, known=known).simpleString() == (
        "struct<f:double,long:decimal(21,0),n:bigint,none:boolean>")
