"""Tables laid out by ranges of their key; all records are made up for the tests."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from tidemark.jobs.ingest import IngestSpec, read_current, run_ingest
from tidemark.jobs.preview import preview_batch
from tidemark.sinks.key_ranges import range_number
from tidemark.sources.landing import from_tables


def day(n):
    return dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def landing(spark):
    """Keys grow from day to day; day 3 also updates, repeats and turns back a few old ones."""
    rows = [(1, f"k{i:04}", "1", i) for i in range(400)] + [(2, f"k{i:04}", "2", i) for i in range(400, 800)]
    rows += [(3, "k0007", "3", -7), (3, "k0008", "1", 8), (3, "k0009", "0", 9), (3, "a-first", "3", 0), (3, "k0800", "3", 1)]
    files = spark.createDataFrame([(f"{n}.json", day(n), day(n)) for n in (1, 2, 3)],
                                  "file_path string, modified_at timestamp, landed_at timestamp")
    lines = [(f"{d}.json", i, f'{{"orderid": "{k}", "ts": "{ts}", "order_value": "{v}"}}')
             for i, (d, k, ts, v) in enumerate(rows)]
    return from_tables(files, spark.createDataFrame(lines, "file_path string, line_no int, body string"))


def spec_of(tmp_dir, name, **options):
    return IngestSpec(table=f"ranges_{name}.orders", path=f"{tmp_dir}/t", progress=f"{tmp_dir}/p", **options)


def until(landing, n):
    return landing.visible_at(F.lit(day(n + 1)))


def contents(rows):
    return sorted((r["orderid"], r["ts"], r["order_value"]) for r in rows.collect())


@pytest.mark.parametrize("lows", [[], ["b"], ["b", "d", "f"], [f"{i:03}" for i in range(100)]])
def test_range_number_counts_the_bounds_at_or_below_a_key(spark, lows):
    keys = ["", "a", "b", "c", "d", "g", "000", "0505", "099", None]
    found = spark.createDataFrame([(k,) for k in keys], "k string").select("k", range_number(F.col("k"), lows).alias("n")).collect()
    assert {r["k"]: r["n"] for r in found} == {k: sum(low <= k for low in lows) if k is not None else 0 for k in keys}


def test_a_run_rewrites_only_the_ranges_of_its_keys(spark, landing, tmp_dir):
    spec, plain = spec_of(f"{tmp_dir}/a", "a", range_rows=50), spec_of(f"{tmp_dir}/b", "b")
    seen = []
    for n in (1, 2, 3):
        for each in (spec, plain):
            run_ingest(spark, until(landing, n), each)
        assert contents(read_current(spark, spec)) == contents(read_current(spark, plain))
        assert contents(spark.table(spec.table)) == contents(spark.table(plain.table))
        seen.append(set(glob.glob(f"{spec.path}/key_range=*/*.parquet")))
    first, second, third = seen
    # Run 2 has only greater keys: it may add to the last range, and opens new ones.
    assert len(first - second) <= 1 and len(first) >= 7 and len(second) >= 14
    # Run 3 has keys of the first and the last range.
    assert {f.split("key_range=")[1].split("/")[0] for f in second - third} == {"0", str(len(second) - 1)}


def test_ranges_start_from_the_stored_rows(spark, landing, tmp_dir):
    initial = spark.createDataFrame([(f"j{i:04}", "0", "0") for i in range(200)], "orderid string, ts string, order_value string")
    spec = spec_of(tmp_dir, "initial", range_rows=50, initial=initial)
    run_ingest(spark, until(landing, 1), spec)
    assert spark.table(spec.table).count() == 600
    assert len(glob.glob(f"{spec.path}/key_range=*")) >= 10


def test_preview_tells_what_the_run_then_does(spark, landing, tmp_dir):
    spec = spec_of(tmp_dir, "preview", range_rows=50)
    run_ingest(spark, until(landing, 2), spec)
    before = sorted(glob.glob(f"{tmp_dir}/**", recursive=True))
    found = preview_batch(spark, landing, spec, ["ts", "order_value"])
    rows = {r["orderid"]: tuple(r)[1:] for r in found.collect()}
    assert rows == {
        "k0007": ("update", False, "1", "3", "7", "-7"), "k0008": ("same", False, "1", "1", "8", "8"),
        "k0009": ("update", True, "1", "0", "9", "9"), "a-first": ("insert", False, None, "3", None, "0"),
        "k0800": ("insert", False, None, "3", None, "1")}
    assert sorted(glob.glob(f"{tmp_dir}/**", recursive=True)) == before
    plan = found._jdf.queryExecution().toString()
    assert "key_range" in plan.split("PartitionFilters: [")[1].split("]")[0] or "key_range" in plan.split("PartitionFilters: [")[2].split("]")[0]


def test_an_empty_first_batch_and_layouts_that_exclude_each_other(spark, landing, tmp_dir):
    spec = spec_of(tmp_dir, "none", range_rows=50)
    assert preview_batch(spark, until(landing, 1), spec, ["ts"]).count() == 400
    assert run_ingest(spark, landing.visible_at(F.lit(dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc))), spec).status == "idle"
    with pytest.raises(ValueError):
        spec_of(tmp_dir, "both", range_rows=5, key_buckets=3)
