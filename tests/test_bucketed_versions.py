"""Versioned tables in key buckets: the stored rows are never shuffled (all rows are made up for the tests)."""

import glob
import re

import pytest
from pyspark.sql import functions as F

from tidemark.sinks.versions import VersionedTable


def numbers(spark, first, last, value):
    return spark.range(first, last).select(F.concat(F.lit("k"), "id").alias("k"), F.lit(value).alias("v"))


def contents(rows):
    return {r["k"]: r["v"] for r in rows.collect()}


def shuffled_scans(rows):
    """Tables whose scan lies below an exchange in the plan of ``rows``."""
    above, found = [], set()
    for line in rows._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(re.match(r"[\s:+\-]*", line)[0])
        above = [(d, node) for d, node in above if d < depth]
        above.append((depth, line))
        scan = re.search(r"FileScan parquet \S*?(base|changes)_(\d+)", line)
        if scan and any("Exchange" in node for _, node in above):
            found.add(scan[1])
    return found


@pytest.fixture
def no_broadcast(spark):
    """Small tables would be broadcast, which large ones are not."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("whole", [False, True])
def test_changes_are_resolved_and_folded_without_shuffling_the_base(spark, tmp_dir, no_broadcast, whole):
    table = VersionedTable(spark, f"bucketed_{whole}.t".lower(), f"{tmp_dir}/t", ["k"], buckets=8)
    table.start(numbers(spark, 0, 1000, 0))
    expected = {f"k{i}": 0 for i in range(1000)}
    for run, (first, last) in enumerate([(10, 20), (15, 30), (990, 1010)], 1):
        batch = numbers(spark, first, last, run)
        table.publish(table.add(batch, F.col("k") == f"k{first}", f"run-{run}", whole))
        expected |= {f"k{i}": run for i in range(first, last)}
        del expected[f"k{first}"]
        assert contents(spark.table(table.name)) == expected
    if not whole:
        assert shuffled_scans(table.read()) == {"changes"}
        assert shuffled_scans(spark.sql(table._fold_query(table.current()))) == {"changes"}
        table.compact()
    assert contents(spark.table(table.name)) == expected
    # One file for each bucket: no task wrote to several.
    assert len(glob.glob(f"{table.folder('base', table.current().base)}/*.parquet")) == 8


def test_a_lost_catalog_entry_is_declared_again_and_old_versions_go(spark, tmp_dir):
    table = VersionedTable(spark, "bucketed_lost.t", f"{tmp_dir}/t", ["k"], buckets=4)
    for run in (1, 2, 3):
        table.publish(table.add(numbers(spark, run, run + 5, run), None, f"run-{run}", True))
    spark.sql("DROP VIEW bucketed_lost.t")
    spark.sql(f"DROP TABLE bucketed_lost.t_base_{table.current().base}")
    assert contents(table.read()) == {"k1": 1, "k2": 2} | {f"k{i}": 3 for i in range(3, 8)}
    assert table.keep_newest(1) == []
    left = {r["tableName"] for r in spark.sql("SHOW TABLES IN bucketed_lost").collect()}
    assert left == {"t", "t_base_3"}


def test_null_keys_are_refused(spark, tmp_dir):
    table = VersionedTable(spark, "bucketed_null.t", f"{tmp_dir}/t", ["k"], buckets=4)
    with pytest.raises(Exception, match="must not be null"):
        table.start(spark.createDataFrame([(None, 1)], "k string, v int"))
