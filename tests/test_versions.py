"""Versioned tables of the ingest on a small landing area made up for the tests."""

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tidemark.jobs.ingest import IngestSpec, read_audit, read_quarantine, run_ingest, undo_last_run
from tidemark.jobs.rewrites import ingest_rewritten
from tidemark.jobs.rewrites import read_quarantine as bad_lines_now
from tidemark.sinks.versions import VersionedTable
from tidemark.sources.landing import Landing, from_tables
from tests.helpers import final_plan

COLUMNS = ["orderid", "ts", "order_value"]


def day(n):
    return dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)


@pytest.fixture
def landing(spark):
    """One file a day; a value below 0 marks a deleted order."""
    days = {1: [("a", "1", 1), ("b", "1", 1), ("c", "1", 1)], 2: [("a", "2", 2), ("b", "2", -1)], 3: [],
            4: [("b", "0", 4), ("c", "4", 4), ("d", "4", -1)], 5: [("a", "5", -1), ("e", "5", 5)]}
    files = spark.createDataFrame([(f"{n}.json", day(n), day(n)) for n in days],
                                  "file_path string, modified_at timestamp, landed_at timestamp")
    lines = [(f"{n}.json", i, f'{{"orderid": "{o}", "ts": "{ts}", "order_value": "{v}"}}')
             for n, rows in days.items() for i, (o, ts, v) in enumerate(rows)]
    lines += [(f"{n}.json", 9, "bad line") for n in days]
    return from_tables(files, spark.createDataFrame(lines, "file_path string, line_no int, body string"))


def spec_of(tmp_dir, name, **options):
    return IngestSpec(table=f"versions_{name}.orders", path=f"{tmp_dir}/t", progress=f"{tmp_dir}/p", **options)


def until(landing, n):
    return landing.visible_at(F.lit(day(n + 1)))


def rows(table):
    return sorted((r["orderid"], int(r["order_value"])) for r in table.select(*COLUMNS).collect())


LATEST = {1: [("a", 1), ("b", 1), ("c", 1)], 2: [("a", 2), ("c", 1)], 4: [("a", 2), ("b", 4), ("c", 4)],
          5: [("b", 4), ("c", 4), ("e", 5)]}


@pytest.mark.parametrize("kind", ["merge_on_read", "versions"])
def test_runs_deletes_versions_and_clean_up(spark, landing, tmp_dir, kind):
    spec = spec_of(tmp_dir, kind, table_type=kind, deletes="int(order_value) < 0", keep_versions=2, compact_after=3)
    seen = {}
    for n in range(1, 6):
        result = run_ingest(spark, until(landing, n), spec)
        assert result.status == ("empty" if n == 3 else "written")
        if n in LATEST:
            seen[n] = spark.table(spec.table)
            assert rows(seen[n]) == LATEST[n]
    assert run_ingest(spark, landing, spec).status == "idle"
    # A reader keeps what it opened, as long as that version is kept.
    assert rows(seen[4]) == LATEST[4]
    table = spec.store(spark)
    assert {v: rows(table.read(state)) for v, state in table.versions().items()} == {3: LATEST[4], 4: LATEST[5]}
    assert table.unneeded() == [] and not os.path.exists(spec.progress + "/staging/run=1/files")
    held = {f"{kind}/{name}" for kind in ("base", "changes") if os.path.isdir(f"{spec.path}/{kind}")
            for name in os.listdir(f"{spec.path}/{kind}")}
    needed = {s.replace(spec.path + "/", "") for state in table.versions().values() for s in
              [*([table.folder("base", state.base)] if state.base is not None else []),
               *(table.folder("changes", n) for n in state.changes)]}
    assert held == needed
    assert read_quarantine(spark, spec).count() == 5 and read_audit(spark, spec).count() == 5


@pytest.mark.parametrize("point", ["staged", "published"])
def test_a_run_that_stops_shows_the_old_or_the_new_state(spark, landing, tmp_dir, point):
    spec = spec_of(tmp_dir, f"stop_{point}", table_type="merge_on_read", deletes="int(order_value) < 0",
                   initial=spark.createDataFrame([("a", "0", "0"), ("z", "0", "0")], "orderid string, ts string, order_value string"))
    run_ingest(spark, until(landing, 1), spec)
    with pytest.raises(RuntimeError):
        run_ingest(spark, until(landing, 2), spec, fail_at=point)
    new = point == "published"
    assert rows(spark.table(spec.table)) == [*(LATEST[2] if new else LATEST[1]), ("z", 0)]
    assert read_quarantine(spark, spec).count() == read_audit(spark, spec).count() == (2 if new else 1)
    assert run_ingest(spark, until(landing, 2), spec).status == "recovered"
    run_ingest(spark, landing, spec)
    assert rows(spark.table(spec.table)) == [("b", 4), ("c", 4), ("e", 5), ("z", 0)]
    assert read_quarantine(spark, spec).count() == 5


def test_an_undone_run_leaves_nothing(spark, landing, tmp_dir):
    spec = spec_of(tmp_dir, "undo", table_type="merge_on_read", deletes="int(order_value) < 0")
    run_ingest(spark, until(landing, 2), spec)
    bad = spec_of(tmp_dir, "undo", table_type="merge_on_read",
                  transform_sql="SELECT 'X-' || orderid AS orderid, ts, order_value, _arrival FROM temp")
    run_ingest(spark, landing, bad)
    assert spark.table(spec.table).where("orderid LIKE 'X-%'").count() == 5
    undo_last_run(spark, spec)
    assert rows(spark.table(spec.table)) == LATEST[2]
    assert read_quarantine(spark, spec).count() == 2 and read_audit(spark, spec).count() == 1
    run_ingest(spark, landing, spec)
    assert rows(spark.table(spec.table)) == LATEST[5] and read_quarantine(spark, spec).count() == 5


def test_a_stage_is_redone_if_another_job_published_first(spark, landing, tmp_dir):
    spec = spec_of(tmp_dir, "two", table_type="merge_on_read")
    run_ingest(spark, until(landing, 1), spec)
    with pytest.raises(RuntimeError):
        run_ingest(spark, until(landing, 2), spec, fail_at="staged")
    other = spec_of(tmp_dir, "two", table_type="merge_on_read")
    other.progress += "-other"
    run_ingest(spark, landing.landed_from(F.lit(day(5))), other)
    run_ingest(spark, until(landing, 2), spec)
    assert rows(spark.table(spec.table)) == [("a", 2), ("b", -1), ("c", 1), ("e", 5)]


@pytest.mark.parametrize("first", ["older", "newer"])
def test_jobs_that_overlap_keep_the_best_row_of_each_order(spark, landing, tmp_dir, first):
    start = spark.createDataFrame([("a", "9", "9"), ("c", "4", "0"), ("z", None, "0")], "orderid string, ts string, order_value string")
    spec = spec_of(tmp_dir, f"overlap_{first}", table_type="merge_on_read", resolve="ordering", initial=start)
    jobs = {"older": (until(landing, 3), spec), "newer": (landing.landed_from(F.lit(day(4))), replace(spec, progress=f"{tmp_dir}/q"))}
    second = jobs.pop("newer" if first == "older" else "older")
    # The second job has read its files when the first one starts, and adds its rows after it.
    run_ingest(spark, *second, lambda point: run_ingest(spark, *jobs[first]) if point == "prepared" else None)
    assert rows(spark.table(spec.table)) == [("a", 9), ("b", -1), ("c", 4), ("d", -1), ("e", 5), ("z", 0)]
    assert read_quarantine(spark, spec).count() == 5 and read_audit(spark, spec).count() == 2
    assert all(run_ingest(spark, *job).status == "idle" for job in (second, jobs[first]))


def test_a_turn_keeps_others_out_but_not_a_writer_that_starts_again(spark, tmp_dir):
    table = spec_of(tmp_dir, "turns", table_type="versions").store(spark)
    with table.turn("one"):
        with pytest.raises(TimeoutError), table.turn("two", patience=0):
            pass
        with table.turn("one", patience=0):
            pass
    with table.turn("two", patience=0):
        pass


def test_settings_that_do_not_go_together(tmp_dir):
    for options in ({"deletes": "true"}, {"table_type": "other"}, {"table_type": "versions", "partition_by": ("x",)},
                    {"table_type": "versions", "resolve": "ordering", "deletes": "true"}):
        with pytest.raises(ValueError):
            spec_of(tmp_dir, "wrong", **options)


def test_rewritten_files_withdraw_their_rows(spark, landing, tmp_dir):
    spec = spec_of(tmp_dir, "rewritten", table_type="merge_on_read")
    assert ingest_rewritten(spark, landing, spec)
    best = [("a", -1), ("b", -1), ("c", 4), ("d", -1), ("e", 5)]
    assert rows(spark.table(spec.table)) == best and bad_lines_now(spark, spec).count() == 5
    # Days 2 and 5 lose all lines but their first.
    again = F.col("file_path").isin("2.json", "5.json")
    files = landing.files.withColumn("modified_at", F.when(again, F.lit(day(9))).otherwise(F.col("modified_at")))
    rewritten = Landing(files, landing.lines.where(~again | (F.col("line_no") == 0)))
    assert ingest_rewritten(spark, rewritten, spec)
    fresh = spec_of(tmp_dir + "/fresh", "fresh", table_type="merge_on_read")
    ingest_rewritten(spark, rewritten, fresh)
    assert rows(spark.table(spec.table)) == rows(spark.table(fresh.table)) == [("a", -1), ("b", 1), ("c", 4), ("d", -1)]
    assert bad_lines_now(spark, spec).count() == 3
    assert not ingest_rewritten(spark, rewritten, spec)


def test_the_changes_of_one_run_are_not_grouped_again(spark, tmp_dir):
    table = VersionedTable(spark, "versions_single.t", f"{tmp_dir}/t", ["k"])
    table.start(spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "k string, v int"))
    batch = spark.createDataFrame([("b", 2), ("c", -1), (None, 2)], "k string, v int")
    table.publish(table.add(batch, F.col("v") < 0, "run-1", False))
    found = table.read()
    assert {tuple(row) for row in found.collect()} == {("a", 1), ("b", 2), (None, 2)}
    assert "Aggregate" not in final_plan(found)
