"""Shards against what they promise: every row once, equal sizes, places without gaps."""

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tidemark.llm import queries
from tidemark.llm.sharding import shard_evenly


def check_places(found):
    places = defaultdict(list)
    for row in found:
        places[row["shard"]].append(row["slot"])
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())


def test_documents_in_even_shards(spark, tmp_dir):
    texts = [None, "", *["copy é" * 20] * 700, *(f"text {i} " * (i % 40) for i in range(2000))]
    rows = [(i * 3, text, "x") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(6).write.parquet(f"{tmp_dir}/documents.parquet")
    found = queries.even_shards(spark, tmp_dir).collect()
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == [
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows]
    check_places(found)
    sizes = Counter()
    for r in found:
        sizes[r["shard"]] += r["size"]
    mean = sum(sizes.values()) / 8
    assert sorted(sizes) == list(range(8)) and all(abs(s - mean) < 400 for s in sizes.values())


def test_groups_stay_together_and_ranges_join_up(spark):
    rows = spark.range(20_000).select("id", (F.col("id") % 5000).alias("g"), F.lit(1).alias("key"), F.lit("r").alias("row"))
    found = shard_evenly(rows, F.col("g"), F.col("id"), F.lit(10), shards=3, tolerance=0.01, range_size=3000)
    assert found.columns == ["id", "g", "key", "row", "shard", "slot"]
    found = found.collect()
    check_places(found)
    assert len(found) == 20_000 and len({(r["g"], r["shard"]) for r in found}) == 5000
    assert all(abs(n - 20_000 / 3) <= 100 for n in Counter(r["shard"] for r in found).values())


def test_few_rows_repeated_rows_and_none(spark):
    rows = spark.createDataFrame([(None, None)] * 5 + [(1, "a")] * 3 + [(2, "a")], "id long, t string")
    found = shard_evenly(rows, F.col("t"), F.col("id"), F.lit(1)).collect()
    assert len(found) == 9
    check_places(found)
    assert shard_evenly(rows.limit(0), F.col("t"), F.col("id"), F.lit(1)).isEmpty()
