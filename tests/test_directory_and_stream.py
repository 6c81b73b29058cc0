"""Real landing directories: listing, line numbers across splits, streaming ingest."""

import os

from pyspark.sql import functions as F

from tidemark.sources.landing import from_directory


def write(root, rel, lines, mtime):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines))
    os.utime(path, (mtime, mtime))


def test_listing_and_line_numbers_across_splits(spark, tmp_dir):
    big = [f'{{"orderid":"k{i}","ts":"{i:06d}","pad":"{"x" * 50}"}}' for i in range(3000)]
    write(tmp_dir, "2024-01-01/big.json", big, 1_700_000_000)
    write(tmp_dir, "top.json", ['{"orderid":"t"}', "", '{"orderid":"u"}'], 1_700_000_100)
    write(tmp_dir, "manual_backfill/x.json", ['{"orderid":"m"}'], 1_700_000_200)
    write(tmp_dir, "_tmp/partial.json", ['{"orderid":'], 1_700_000_300)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        land = from_directory(spark, tmp_dir)
        files = {r["file_path"] for r in land.files.collect()}
        assert files == {"2024-01-01/big.json", "top.json", "manual_backfill/x.json"}
        lines = land.lines.where(F.col("file_path") == "2024-01-01/big.json")
        assert lines.rdd.getNumPartitions() > 1
        got = {r["line_no"]: r["body"] for r in lines.collect()}
        assert got == {i + 1: b for i, b in enumerate(big)}
        top = sorted((r["line_no"], r["body"]) for r in
                     land.lines.where(F.col("file_path") == "top.json").collect())
        assert top == [(1, '{"orderid":"t"}'), (2, ""), (3, '{"orderid":"u"}')]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_ingest_command_line_on_a_directory(spark, tmp_dir):
    from tidemark.jobs import ingest
    root = os.path.join(tmp_dir, "raw")
    # Made-up order lines.
    write(root, "2024-01-01/a.json", ['{"orderid":"o1","ts":"1","priority":"LOW"}',
                                      '{"orderid":"o2","ts":"1"}'], 1_700_000_000)
    write(root, "2024-01-02/b.json", ['{"orderid":"o1","ts":"2","priority":"HIGH"}', "{bad"],
          1_700_000_100)
    target, progress = os.path.join(tmp_dir, "orders"), os.path.join(tmp_dir, "progress")
    args = ["--source", root, "--target", target, "--progress", progress,
            "--table", "cli_tests.orders"]
    ingest.main(args)
    rows = {r["orderid"]: r["ts"] for r in spark.table("cli_tests.orders").collect()}
    assert rows == {"o1": "2", "o2": "1"}
    ingest.main(args)  # nothing new: idle
    assert spark.read.parquet(target + "_audit").count() == 1
    assert spark.read.parquet(target + "_quarantine").count() == 1
