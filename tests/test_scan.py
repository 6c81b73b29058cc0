"""Running totals over a global order equal a plain loop."""

from pyspark.sql import functions as F

from tidemark.operators.scan import position, running


def test_running_max_and_position(spark):
    data = [(i, (i * 7919) % 101, f"p{i % 13}") for i in range(500)]
    df = spark.createDataFrame(data, "t int, m int, path string")
    got = {r["t"]: (r["prior_max"], r["position"]) for r in
           position(running(df, ["t"], F.col("m"), "max", "prior_max", inclusive=False,
                            partitions=7), ["t"], partitions=5).collect()}
    best = None
    for i, (t, m, _) in enumerate(sorted(data)):
        assert got[t] == (best, i + 1)
        best = m if best is None else max(best, m)


def test_number_within_spreads_a_hot_key_and_matches_a_window(spark):
    from pyspark.sql.window import Window

    from tidemark.operators.scan import number_within
    # One key holds most rows; others are small.
    data = [("hot" if i % 10 else f"k{i % 7}", i, f"v{i % 5}") for i in range(2000)]
    df = spark.createDataFrame(data, "k string, t int, v string")
    got = number_within(df, ["k"], ["t"], "version", ["v"], partitions=6)
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", "v", F.row_number().over(w).cast("int").alias("version"),
                     F.lag("v").over(w).alias("prev_v"))
    cols = ["k", "t", "v", "version", "prev_v"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(
        map(tuple, want.select(cols).collect()))
    from tidemark.operators import scan
    ranged = scan._ranged(df, 6, ["k", "t"])
    assert ranged.where("k = 'hot'").select("_pid").distinct().count() > 1
