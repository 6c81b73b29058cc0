"""Costly inputs are read, parsed and shuffled once."""

import os

from pyspark.sql import functions as F

from tests.helpers import final_plan
from tidemark.operators import merge, scan
from tidemark.sources.landing import from_directory, from_tables


def _write(root, files):
    for name, text in files.items():
        with open(os.path.join(root, name), "w", encoding="utf-8") as file:
            file.write(text)


def test_files_of_a_directory_are_opened_once(spark, tmp_dir):
    _write(tmp_dir, {"a.json": "1\n2\n\n4", "b.json": "5\n", "c d+.json": "6"})
    landing = from_directory(spark, tmp_dir)
    files = spark.createDataFrame(landing.data_files().collect(), landing.files.schema)
    lines = landing.data_lines(files).select("file_path", "line_no", "body")
    assert sorted(map(tuple, lines.collect())) == [
        ("a.json", 1, "1"), ("a.json", 2, "2"), ("a.json", 3, ""), ("a.json", 4, "4"), ("b.json", 1, "5"), ("c d+.json", 1, "6")]
    assert final_plan(lines).count("FileScan text") == 1


def test_lines_are_joined_to_a_long_inventory_without_a_sort(spark):
    files = spark.range(50).selectExpr("'f' || id AS file_path", "timestamp_seconds(id) AS modified_at", "timestamp_seconds(id) AS landed_at")
    lines = spark.range(500).selectExpr("'f' || id % 60 AS file_path", "CAST(id AS int) AS line_no", "'{}' AS body")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = from_tables(files, lines).data_lines()
        assert len(found.collect()) == 420
        plan = final_plan(found)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan and "RoundRobin" not in plan


def _counted(rows, seen):
    """``rows``, with each computed row added to ``seen``."""
    def note(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch
    return rows.mapInArrow(note, rows.schema)


def test_rows_are_worked_out_once_to_be_numbered(spark):
    seen = spark.sparkContext.accumulator(0)
    rows = _counted(spark.range(300).selectExpr("id % 7 AS k", "id AS t"), seen)
    found = scan.number_within(rows, ["k"], ["t"], "version", count_name="n", partitions=4)
    assert {(r["k"], r["t"], r["version"], r["n"]) for r in found.collect()} == {
        (i % 7, i, i // 7 + 1, 43 if i % 7 < 6 else 42) for i in range(300)}
    assert seen.value == 300


def test_an_upsert_of_unstored_rows_works_them_out_once(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), (None, 1), ("c", 1), ("c", 3)], "k string, v int")
    batch = spark.createDataFrame([("b", 9), ("d", 9), (None, 9)], "k string, v int")
    seen = spark.sparkContext.accumulator(0)
    found = merge.upsert_reading_once(stored, _counted(batch, seen), ["k"]).collect()
    assert seen.value == 3
    assert sorted(map(repr, found)) == sorted(map(repr, merge.upsert(stored, batch, ["k"]).collect()))


def test_current_orders_are_parsed_once(spark, small_dir):
    from tidemark.plans.order_tables import current_table
    found = current_table(spark, small_dir).groupBy("customer_id").agg(F.count(F.lit(1)))
    found.collect()
    assert final_plan(found).count("Generate inline") == 1


def test_lines_of_other_files_are_not_shuffled(spark):
    files = spark.range(50).selectExpr("'f' || id AS file_path", "timestamp_seconds(id) AS modified_at", "timestamp_seconds(id) AS landed_at")
    lines = spark.range(500).selectExpr("'f' || id % 60 AS file_path", "CAST(id AS int) AS line_no", "'{}' AS body")
    found = from_tables(files, lines).data_lines(files.where("file_path IN ('f3', 'f4')"))
    assert {r["file_path"] for r in found.collect()} == {"f3", "f4"} and found.count() == 18
    join, semi = (final_plan(found).find(name) for name in ("ShuffledHashJoin", "LeftSemi"))
    assert 0 <= join < semi
