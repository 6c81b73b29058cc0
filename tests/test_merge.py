"""Keyed merges against a plain dictionary model, with generated batches."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import merge

SCHEMA = "k string, p string, ts string, v int, seq int"

keys = st.sampled_from(["a", "b", "c", "d", None])
parts = st.sampled_from(["x", "y", None])
stamps = st.sampled_from(["1", "2", "3", None])
rows = st.lists(st.tuples(keys, parts, stamps, st.integers(0, 9)), max_size=12)


def frame(spark, data):
    return spark.createDataFrame([(k, p, t, v, i) for i, (k, p, t, v) in enumerate(data)],
                                 SCHEMA)


def model_latest(data):
    best = {}
    for i, (k, p, t, v) in enumerate(data):
        rank = (t is not None, t or "", i)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, (k, p, t, v, i))
    return {k: r for k, (_, r) in best.items()}


def latest(df):
    return merge.latest_per_key(df, ["k"], [merge.text_rank("ts"), F.col("seq")])


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_latest_per_key_matches_model(spark, data):
    got = {r["k"]: tuple(r) for r in latest(frame(spark, data)).collect()}
    assert got == model_latest(data)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows, rows)
def test_upsert_matches_model_and_is_idempotent(spark, base, inc):
    b = latest(frame(spark, base))
    i = latest(frame(spark, [(k, p, t, v) for k, p, t, v in inc]).withColumn(
        "seq", F.col("seq") + 100))
    once = merge.upsert(b, i, ["k"])
    twice = merge.upsert(once, i, ["k"])
    model = dict(model_latest(base))
    model.update({k: (r[0], r[1], r[2], r[3], r[4] + 100)
                  for k, r in model_latest(inc).items()})
    got = sorted(map(tuple, once.collect()), key=repr)
    assert got == sorted(model.values(), key=repr)
    assert sorted(map(tuple, twice.collect()), key=repr) == got
    assert once.groupBy("k").count().where("count > 1").count() == 0


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows, rows)
def test_upsert_by_ordering_matches_model(spark, base, inc):
    b = latest(frame(spark, base)).drop("seq")
    i = latest(frame(spark, inc)).drop("seq")
    got = {r["k"]: tuple(r) for r in merge.upsert_by_ordering(
        b, i, ["k"], [merge.text_rank("ts")]).collect()}
    expect = {}
    for side, df in ((0, b), (1, i)):
        for r in df.collect():
            rank = (r["ts"] is not None, r["ts"] or "", side)
            if r["k"] not in expect or rank > expect[r["k"]][0]:
                expect[r["k"]] = (rank, tuple(r))
    assert got == {k: v for k, (_, v) in expect.items()}


def test_partition_scoped_keys_are_null_safe(spark):
    base = spark.createDataFrame([("a", None, "1", 1, 0), ("a", "x", "1", 2, 1)], SCHEMA)
    inc = spark.createDataFrame([("a", None, "2", 3, 2)], SCHEMA)
    out = sorted(map(tuple, merge.upsert(base, inc, ["k", "p"]).collect()), key=repr)
    assert out == sorted([("a", None, "2", 3, 2), ("a", "x", "1", 2, 1)], key=repr)


def test_moved_rows_and_replace_partitions(spark):
    base = spark.createDataFrame([("a", "x", "1", 1, 0), ("b", "y", "1", 2, 1)], SCHEMA)
    inc = spark.createDataFrame([("a", "y", "2", 3, 2)], SCHEMA)
    moved = merge.moved_rows(base, inc, ["k"], ["p"]).collect()
    assert [tuple(r) for r in moved] == [("a", "x", "y")]
    replaced = merge.replace_partitions(base, inc, ["p"]).collect()
    assert sorted(map(tuple, replaced)) == [("a", "x", "1", 1, 0), ("a", "y", "2", 3, 2)]


def test_schema_evolution_and_conflict(spark):
    base = spark.createDataFrame([("a", 1)], "k string, v int")
    inc = spark.createDataFrame([("b", 2, "n")], "k string, v int, extra string")
    out = merge.upsert(base, inc, ["k"])
    assert out.columns == ["k", "v", "extra"]
    assert sorted(map(tuple, out.collect())) == [("a", 1, None), ("b", 2, "n")]
    bad = spark.createDataFrame([("c", "x")], "k string, v string")
    try:
        merge.upsert(base, bad, ["k"])
    except merge.SchemaConflict:
        pass
    else:
        raise AssertionError("type conflict was not detected")


def test_only_rows_that_are_not_outranked_prevail(spark):
    stored = spark.createDataFrame([("a", "2", 1), ("b", None, 1), (None, "5", 1), ("d", "3", 2)], "k string, ts string, n int")
    batch = spark.createDataFrame([("a", "1", 9), ("b", "0", 0), (None, "5", 1), ("d", "3", 1), ("new", None, None)], stored.schema)
    kept = merge.prevailing(stored, batch, ["k"], [merge.text_rank("ts"), F.col("n")])
    assert kept.columns == ["k", "ts", "n"] and {r["k"] for r in kept.collect()} == {"b", None, "new"}
