"""Incremental ingest scenarios on a hand-made landing area (all content made up)."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.jobs.ingest import IngestSpec, read_audit, read_current, read_quarantine, run_ingest
from tidemark.operators.merge import SchemaConflict
from tidemark.sources.landing import Landing, from_contents, from_tables

UTC = dt.timezone.utc


def t(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


def rec(oid, ts, value="1", priority="LOW", **extra):
    fields = [f'"orderid":"{oid}"', f'"ts":"{ts}"', f'"order_value":"{value}"',
              f'"priority":"{priority}"'] + [f'"{k}":{v}' for k, v in extra.items()]
    return "{" + ",".join(fields) + "}"


FILES = [
    ("a.json", t(1), t(1)),
    ("day1/b.json", t(2), t(2)),
    ("day1/retry/c.json", t(1), t(3)),      # landed late with an older time
    ("_tmp/d.json", t(3), t(3)),            # unfinished upload, not data
    ("day2/empty.json", t(4), t(4)),        # no lines
    ("day2/bad.json", t(5), t(5)),          # nothing valid
]
LINES = [
    ("a.json", 1, rec("o1", "2024-01-01T10:00:00")),
    ("a.json", 2, rec("o2", "2024-01-01T11:00:00", priority="HIGH")),
    ("a.json", 3, '{"orderid": "o3", "ts": '),
    ("day1/b.json", 1, rec("o1", "2024-01-02T10:00:00", value="5")),
    ("day1/b.json", 2, "   "),
    ("day1/b.json", 3, rec("o2", "2024-01-02T09:00:00", priority="LOW")),
    ("day1/retry/c.json", 1, rec("o4", "2024-01-01T00:00:00")),
    ("day1/retry/c.json", 2, rec("o1", "2023-12-31T00:00:00", value="9")),
    ("_tmp/d.json", 1, rec("o9", "2024-01-01T00:00:00")),
    ("day2/bad.json", 1, "not json"),
    ("day2/bad.json", 2, '{"orderid": 7}'),
]


@pytest.fixture
def landing(spark):
    files = spark.createDataFrame(FILES, "file_path string, modified_at timestamp, "
                                         "landed_at timestamp")
    lines = spark.createDataFrame(LINES, "file_path string, line_no int, body string")
    return from_tables(files, lines)


def spec_for(tmp_dir, name, **kw):
    return IngestSpec(table=f"tests_{name}.orders", path=f"{tmp_dir}/orders",
                      progress=f"{tmp_dir}/progress", **kw)


def table(spark, spec):
    return {r["orderid"]: r for r in spark.read.parquet(spec.path).collect()}


def until(landing, day):
    return landing.visible_at(F.lit(t(day)))


def test_two_runs_then_idle(spark, landing, tmp_dir):
    spec = spec_for(tmp_dir, "two_runs")
    r1 = run_ingest(spark, until(landing, 3), spec)
    assert r1.status == "written" and r1.audit["files"] == 2
    # Run 2 sees the late file with an old modification time and the rest.
    r2 = run_ingest(spark, landing, spec)
    assert r2.audit["files"] == 3
    rows = table(spark, spec)
    # Run 2's winner replaces run 1's row although its ts is older.
    assert rows["o1"]["order_value"] == "9"
    assert rows["o2"]["priority"] == "LOW" and set(rows) == {"o1", "o2", "o4"}
    files_before = sorted(glob.glob(f"{spec.path}/*.parquet"))
    mtimes = [os.path.getmtime(f) for f in files_before]
    r3 = run_ingest(spark, landing, spec)
    assert r3.status == "idle"
    assert sorted(glob.glob(f"{spec.path}/*.parquet")) == files_before
    assert [os.path.getmtime(f) for f in files_before] == mtimes
    audit = read_audit(spark, spec).orderBy("run").collect()
    assert [(a["run"], a["files"], a["records"], a["bad_lines"]) for a in audit] == [
        (1, 2, 4, 1), (2, 3, 3, 1)]
    assert audit[1]["newest_file"] == "day2/bad.json"
    q = read_quarantine(spark, spec).select("file_path", "line_no", "status").collect()
    assert sorted(map(tuple, q)) == [("a.json", 3, "malformed"), ("day2/bad.json", 1, "malformed"),
                                     ("day2/bad.json", 2, "no_key")]
    # Every data file of the table is gzip-compressed.
    for f in files_before:
        meta = pq.ParquetFile(f).metadata
        assert all(meta.row_group(0).column(i).compression == "GZIP"
                   for i in range(meta.num_columns))
    assert spark.table(spec.table).count() == 3


@pytest.mark.parametrize("point", ["staged", "published_table", "published", "registered"])
def test_crash_and_restart_equals_clean_run(spark, landing, tmp_dir, point):
    clean = spec_for(tmp_dir + "/clean", f"clean_{point}")
    run_ingest(spark, until(landing, 3), clean)
    run_ingest(spark, landing, clean)
    spec = spec_for(tmp_dir + "/crash", f"crash_{point}")
    run_ingest(spark, until(landing, 3), spec)
    with pytest.raises(RuntimeError):
        run_ingest(spark, landing, spec, fail_at=point)
    if point == "published_table":
        # Leave the table half written: drop one of its data files.
        os.remove(sorted(glob.glob(f"{spec.path}/*.parquet"))[0])
    run_ingest(spark, landing, spec)
    assert table(spark, spec) == table(spark, clean)
    assert read_audit(spark, spec).count() == 2
    q = read_quarantine(spark, spec)
    assert q.count() == q.select("file_path", "line_no").distinct().count() == 3


def test_replay_keeps_table_and_quarantine(spark, landing, tmp_dir):
    spec = spec_for(tmp_dir, "replay")
    run_ingest(spark, landing, spec)
    first = table(spark, spec)
    spec.progress = spec.progress + "-again"
    r = run_ingest(spark, landing, spec)
    assert r.audit["files"] == 5
    assert table(spark, spec) == first
    assert read_quarantine(spark, spec).count() == 3
    assert read_audit(spark, spec).count() == 2


def test_empty_batch_moves_progress_only(spark, landing, tmp_dir):
    spec = spec_for(tmp_dir, "empty")
    run_ingest(spark, until(landing, 4), spec)
    before = sorted(glob.glob(f"{spec.path}/*.parquet"))
    only_bad = Landing(landing.files.where(F.col("file_path").startswith("day2/")),
                       landing.lines)
    r = run_ingest(spark, only_bad, spec)
    assert r.status == "empty"
    assert sorted(glob.glob(f"{spec.path}/*.parquet")) == before
    assert run_ingest(spark, only_bad, spec).status == "idle"


def test_type_conflict_fails_and_leaves_everything(spark, tmp_dir):
    files = spark.createDataFrame([("a.json", t(1), t(1)), ("b.json", t(2), t(2))],
                                  "file_path string, modified_at timestamp, landed_at timestamp")
    lines = spark.createDataFrame(
        [("a.json", 1, '{"orderid":"x","ts":"1","gift":true}'),
         ("b.json", 1, '{"orderid":"y","ts":"2","gift":[1]}')],
        "file_path string, line_no int, body string")
    land = from_tables(files, lines)
    spec = spec_for(tmp_dir, "conflict", schema="infer")
    run_ingest(spark, land.visible_at(F.lit(t(2))), spec)
    before = table(spark, spec)
    with pytest.raises(SchemaConflict):
        run_ingest(spark, land, spec)
    assert table(spark, spec) == before
    assert read_audit(spark, spec).count() == 1


def test_schema_grows_with_new_fields(spark, tmp_dir):
    files = spark.createDataFrame([("a.json", t(1), t(1)), ("b.json", t(2), t(2))],
                                  "file_path string, modified_at timestamp, landed_at timestamp")
    lines = spark.createDataFrame(
        [("a.json", 1, '{"orderid":"x","ts":"1"}'),
         ("b.json", 1, '{"orderid":"y","ts":"2","gift":true,"items":[{"sku":"s","qty":1}]}')],
        "file_path string, line_no int, body string")
    land = from_tables(files, lines)
    spec = spec_for(tmp_dir, "grow", schema="infer")
    run_ingest(spark, land.visible_at(F.lit(t(2))), spec)
    run_ingest(spark, land, spec)
    t_ = spark.table(spec.table)
    assert {"gift", "items"} <= set(t_.columns)
    rows = {r["orderid"]: r for r in t_.collect()}
    assert rows["x"]["gift"] is None and rows["y"]["gift"] is True


def test_global_keys_move_rows_and_drop_empty_partitions(spark, tmp_dir):
    files = spark.createDataFrame([("a.json", t(1), t(1)), ("b.json", t(2), t(2))],
                                  "file_path string, modified_at timestamp, landed_at timestamp")
    lines = spark.createDataFrame(
        [("a.json", 1, rec("o1", "1", priority="LOW")),
         ("a.json", 2, rec("o2", "1", priority="HIGH")),
         ("b.json", 1, rec("o1", "2", priority="HIGH"))],
        "file_path string, line_no int, body string")
    land = from_tables(files, lines)
    spec = spec_for(tmp_dir, "global", partition_by=("priority",), key_scope="global")
    run_ingest(spark, land.visible_at(F.lit(t(2))), spec)
    run_ingest(spark, land, spec)
    rows = spark.table(spec.table).select("orderid", "priority").collect()
    assert sorted(map(tuple, rows)) == [("o1", "HIGH"), ("o2", "HIGH")]
    assert [r[0] for r in spark.sql(f"SHOW PARTITIONS {spec.table}").collect()] == [
        "priority_part=HIGH"]
    assert spark.read.parquet(spec.path).where("priority = 'LOW'").count() == 0


@pytest.mark.parametrize("scope", ["partition", "global"])
def test_empty_and_missing_partition_values_are_kept_apart(spark, tmp_dir, scope):
    files = spark.createDataFrame([(f"{n}.json", t(n), t(n)) for n in (1, 2, 3)],
                                  "file_path string, modified_at timestamp, landed_at timestamp")
    lines = spark.createDataFrame(
        [("1.json", 1, '{"orderid": "o1"}'), ("1.json", 2, '{"orderid": "o2"}'), ("1.json", 3, rec("o3", "1", priority="_null")),
         ("2.json", 1, rec("o4", "1", priority="")), ("3.json", 1, rec("o5", "1", priority=""))],
        "file_path string, line_no int, body string")
    land = from_tables(files, lines)
    spec = spec_for(tmp_dir, f"empty_{scope}", partition_by=("priority",), key_scope=scope)
    for day in (2, 3):
        run_ingest(spark, land.visible_at(F.lit(t(day))), spec)
    kept = [("o1", None), ("o2", None), ("o3", "_null")]
    rows = spark.table(spec.table).select("orderid", "priority").collect()
    assert sorted(map(tuple, rows)) == [*kept, ("o4", "")]
    spec.method = "replace_partitions"
    run_ingest(spark, land, spec)
    rows = spark.table(spec.table).select("orderid", "priority").collect()
    assert sorted(map(tuple, rows)) == [*kept, ("o5", "")]


def test_partition_scoped_keeps_a_row_per_priority(spark, tmp_dir):
    files = spark.createDataFrame([("a.json", t(1), t(1)), ("b.json", t(2), t(2))],
                                  "file_path string, modified_at timestamp, landed_at timestamp")
    lines = spark.createDataFrame(
        [("a.json", 1, rec("o1", "1", priority="LOW")),
         ("b.json", 1, rec("o1", "2", priority=" HIGH"))],
        "file_path string, line_no int, body string")
    land = from_tables(files, lines)
    spec = spec_for(tmp_dir, "scoped", partition_by=("priority",), key_scope="partition")
    run_ingest(spark, land.visible_at(F.lit(t(2))), spec)
    low_files = sorted(glob.glob(f"{spec.path}/priority_part=LOW/*.parquet"))
    run_ingest(spark, land, spec)
    assert sorted(glob.glob(f"{spec.path}/priority_part=LOW/*.parquet")) == low_files
    rows = spark.table(spec.table).select("orderid", "priority").collect()
    assert sorted(map(tuple, rows)) == [("o1", " HIGH"), ("o1", "LOW")]


@pytest.mark.parametrize("method,expected", [
    ("insert", [("o1", "HIGH", "2"), ("o1", "LOW", "1"), ("o2", "HIGH", "1")]),
    ("delete", [("o2", "HIGH", "1")]),
    ("replace_partitions", [("o1", "HIGH", "2"), ("o1", "LOW", "1")]),
])
def test_write_methods_on_partitioned_table(spark, tmp_dir, method, expected):
    files = spark.createDataFrame([("a.json", t(1), t(1)), ("b.json", t(2), t(2))],
                                  "file_path string, modified_at timestamp, landed_at timestamp")
    lines = spark.createDataFrame(
        [("a.json", 1, rec("o1", "1", priority="LOW")),
         ("a.json", 2, rec("o2", "1", priority="HIGH")),
         ("b.json", 1, rec("o1", "2", priority="HIGH"))],
        "file_path string, line_no int, body string")
    land = from_tables(files, lines)
    first = spec_for(tmp_dir, f"m_{method}", partition_by=("priority",), key_scope="global")
    run_ingest(spark, land.visible_at(F.lit(t(2))), first)
    first.method = method
    run_ingest(spark, land, first)
    rows = spark.table(first.table).select("orderid", "priority", "ts").collect()
    assert sorted(map(tuple, rows)) == expected
    held = {r[0] for r in spark.table(first.table).select("priority").distinct().collect()}
    listed = {r[0].split("=", 1)[1] for r in
              spark.sql(f"SHOW PARTITIONS {first.table}").collect()}
    assert held == listed


def test_key_buckets_rewrite_only_touched_buckets(spark, landing, tmp_dir):
    plain = spec_for(tmp_dir + "/plain", "plain_b")
    run_ingest(spark, until(landing, 3), plain)
    run_ingest(spark, landing, plain)
    spec = spec_for(tmp_dir + "/buckets", "buckets", key_buckets=4)
    run_ingest(spark, until(landing, 3), spec)
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{spec.path}/key_bucket=*/*.parquet")}
    run_ingest(spark, landing, spec)
    after = {f: os.path.getmtime(f) for f in glob.glob(f"{spec.path}/key_bucket=*/*.parquet")}
    got = {r["orderid"]: r.asDict() for r in spark.table(spec.table).drop("key_bucket").collect()}
    want = {k: r.asDict() for k, r in table(spark, plain).items()}
    assert got == want
    # Run 2 touches o1 and o4 only; buckets holding neither keep their files.
    touched = {r[0] for r in spark.createDataFrame([("o1",), ("o4",)], "orderid string")
               .select(spec.bucket()).collect()}
    kept = 0
    for f, mtime in before.items():
        if f.split("key_bucket=")[1].split("/")[0] not in touched:
            assert after.get(f) == mtime
            kept += 1
    assert kept >= 1


def test_unreadable_source_or_progress_fails_without_moving_progress(spark, landing, tmp_dir):
    from tidemark.jobs.progress import ProgressStore
    from tidemark.sources.landing import from_directory
    spec = spec_for(tmp_dir, "unreadable")
    run_ingest(spark, until(landing, 3), spec)
    with pytest.raises(Exception):
        run_ingest(spark, from_directory(spark, f"{tmp_dir}/no-such-landing"), spec)
    assert ProgressStore(spark, spec.progress).last_run() == 1
    # A damaged commit record is an error, not "no progress".
    with open(glob.glob(f"{spec.progress}/commits/run=1/*.parquet")[0], "wb") as fh:
        fh.write(b"not parquet")  # deliberately corrupted for the test
    with pytest.raises(Exception):
        run_ingest(spark, landing, spec)
    assert len(glob.glob(f"{spec.progress}/commits/run=*")) == 1


def test_two_targets_on_one_source_each_get_every_row(spark, landing, tmp_dir):
    a = spec_for(tmp_dir + "/a", "target_a")
    b = spec_for(tmp_dir + "/b", "target_b")
    # Interleaved runs: each target keeps its own progress.
    run_ingest(spark, until(landing, 3), a)
    run_ingest(spark, until(landing, 3), b)
    run_ingest(spark, landing, a)
    run_ingest(spark, landing, b)
    assert table(spark, a) == table(spark, b)
    assert read_audit(spark, a).count() == read_audit(spark, b).count() == 2


def test_a_feed_with_its_own_key_and_ordering_fields(spark, tmp_dir):
    # Counts made up for the test: the greater number wins, whichever run brings it.
    early = '{"bin":1,"n":5,"q":"old"}\n{"bin":2,"n":null,"q":"x"}\n\n{"bin":"3","n":1}\n{"bin":4.5}\n{"bin"'
    late = '{"bin":1,"n":4,"q":"late"}\n{"bin":2,"n":10,"q":"y"}\n{"bin":2,"n":9,"q":"z"}'
    files = spark.createDataFrame([("a", 1, early), ("b", 2, late), ("_c", 3, late)], "file_path string, t long, content string")
    landing = from_contents(files.withColumn("modified_at", F.timestamp_seconds("t")))
    schema = StructType().add("bin", "long").add("n", "long").add("q", "string")
    spec = IngestSpec(table="bins", path=f"{tmp_dir}/t", progress=f"{tmp_dir}/p", keys=("bin",), key_type="bigint",
                      ordering="n", resolve="ordering", schema=schema)
    run_ingest(spark, landing.visible_at(F.timestamp_seconds(F.lit(2))), spec)
    run_ingest(spark, landing, spec)
    rows = read_current(spark, spec).select("bin", "n", "q").collect()
    assert sorted(map(tuple, rows)) == [(1, 5, "old"), (2, 10, "y")]
    bad = read_quarantine(spark, spec).select("line_no", "status").collect()
    assert sorted(map(tuple, bad)) == [(4, "no_key"), (5, "no_key"), (6, "malformed")]


def test_a_run_works_out_its_inventory_once(spark, tmp_dir):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(path):
        seen.add(1)
        return path

    files = spark.range(8, numPartitions=1).select(F.concat("id", F.lit(".json")).alias("name"), F.timestamp_seconds("id").alias("at"))
    files = files.where(counted("name") != "").select(F.col("name").alias("file_path"), F.col("at").alias("modified_at"),
                                                      F.col("at").alias("landed_at")).repartition(2, "file_path")
    lines = spark.createDataFrame([("3.json", 1, rec("o1", "2024-01-01T01:00:00"))], "file_path string, line_no int, body string")
    assert run_ingest(spark, from_tables(files, lines), spec_for(tmp_dir, "counted")).audit["files"] == 8
    assert seen.value == 8


def test_changes_are_stored_once_and_show_when_their_run_is_published(spark, landing, tmp_dir):
    from tidemark.jobs.ingest import read_changes
    spec = spec_for(tmp_dir, "changes_once")
    run_ingest(spark, until(landing, 2), spec)
    first = read_changes(spark, spec).count()
    assert first > 0 and not os.path.exists(f"{spec.progress}/staging/run=1/changes")
    with pytest.raises(RuntimeError):
        run_ingest(spark, landing, spec, fail_at="staged")
    assert read_changes(spark, spec).count() == first
    run_ingest(spark, landing, spec)
    assert read_changes(spark, spec).count() > first
