"""Incremental ingest of landing files into a keyed, catalog-registered order table.

One run:

1. lists the data files not read by any committed run (progress is kept per
   path, so late files with old times are still read once);
2. fixes that list in the stage, then parses and classifies the lines;
3. skips transform and write when the batch has no valid record (files
   still count as read);
4. applies the caller's SQL transform, then keeps one winner per key
   (greatest ordering value, by default ``ts`` as text, ties to the later arrival);
5. merges the winners into the stored table (upsert, ordering-aware upsert,
   partition-scoped or global keys) and stages the new rows, the bad lines
   not yet quarantined and the audit row;
6. publishes the stage (table files, quarantine, audit), registers the table
   in the catalog and only then commits progress.

A run that fails anywhere can be started again with the same progress
store: a complete stage is published again without recomputation, an
incomplete one is recomputed.  Every publish step overwrites a location
named after the run, so repeating it adds nothing.

A table is of one of three types.  ``in_place``: a run replaces the table's files, or
those of the partitions it touches.  ``merge_on_read``: a run only appends its
changes, and the catalog's view resolves them.  ``versions``: a run writes the
whole table anew.  With the last two, one replaced view publishes table, quarantine
and audit together, earlier versions can be read or brought back, and a change can be a
delete (``tidemark.sinks.versions``).

Several jobs, each with its own progress store, can write to one table of these two types
at the same time.  Each works out its batch on its own, and they take turns to add it.

Limits: one writer per ``in_place`` table; an unpartitioned ``in_place`` table is rewritten whole on
every run that changes it, and readers of its folder (not the catalog) can
observe a publish in progress.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from typing import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.jobs.progress import ProgressStore
from tidemark.operators import merge
from tidemark.operators.transform import apply_sql
from tidemark.sinks import key_ranges, tables
from tidemark.sinks.versions import VersionedTable
from tidemark.sources import orders as order_src
from tidemark.sources.landing import Landing, from_directory
from tidemark.sources.records import ORDER_COLUMNS, ORDER_SCHEMA, parse_lines, quarantine_rows
from tidemark.sources.schema import infer_schema
from tidemark.workspace import remember, remove_own

# Partition column of a table stored in key-hash buckets.
BUCKET_COLUMN = "key_bucket"
# Partition column of a table stored by ranges of the key.
RANGE_COLUMN = "key_range"


@dataclass
class IngestSpec:
    """Where and how one keyed table is ingested.

    ``resolve``: ``"arrival"`` - the batch winner replaces the stored row
    whatever its ``ts``; ``"ordering"`` - the greater ordering value wins, incoming
    on a tie.  ``key_scope``: ``"partition"`` - the key is unique within its
    partition; ``"global"`` - unique across partitions, rows move when their
    partition value changes.  ``keys``: its first field must be in every record, as
    ``key_type``.  ``ordering``: the field whose greater value wins.  ``method``: ``"upsert"``, ``"insert"`` (append
    without key matching), ``"delete"`` (remove stored rows whose key is in the
    batch) or ``"replace_partitions"`` (the batch replaces whole partitions).  ``schema``: ``"fixed"`` parses the order
    schema, a schema of the caller's that one; ``"infer"`` infers each batch's schema from its own records.

    ``key_buckets``: store the table in so many folders by a hash of the key.  ``range_rows``: store it by
    ranges of the first key field, of about so many rows each.  With either, a run reads and rewrites
    only the folders that can hold its keys; ranges suit keys that grow with time.  Tables of the
    other types use ``key_buckets`` for bucketed catalog tables, whose base is never shuffled.

    ``table_type``: see the module documentation.  The other types than ``"in_place"`` take upserts
    without partitions.  Resolved by ordering, they keep each row's arrival in the column ``_arrival``, so that the
    result doesn't depend on which job writes first.  For them, ``deletes`` is a SQL condition on the batch's winners
    that remove their key (only if resolved by arrival); changes are folded into the base once there are those of
    ``compact_after`` runs; ``keep_versions`` is how many versions stay readable (none: all).
    """

    table: str
    path: str
    progress: str
    keys: Sequence[str] = ("orderid",)
    partition_by: Sequence[str] = ()
    key_scope: str = "partition"
    resolve: str = "arrival"
    method: str = "upsert"
    compression: str = "gzip"
    transform_sql: str | None = None
    schema: str | StructType = "fixed"
    key_type: str = "string"
    ordering: str = "ts"
    quarantine: str | None = None
    audit: str | None = None
    initial: DataFrame | None = field(default=None, repr=False)
    key_buckets: int | None = None
    range_rows: int | None = None
    table_type: str = "in_place"
    deletes: str | None = None
    compact_after: int = 20
    keep_versions: int | None = None

    def __post_init__(self):
        if self.table_type not in ("in_place", "merge_on_read", "versions"):
            raise ValueError(f"unknown table type {self.table_type!r}")
        if self.versioned and (self.partition_by or self.range_rows or self.method != "upsert"):
            raise ValueError(f"a table of type {self.table_type} takes upserts, without partitions")
        if self.deletes and not (self.versioned and self.resolve == "arrival"):
            raise ValueError("deletes need a table of type merge_on_read or versions, resolved by arrival")
        if self.by_key:
            if self.partition_by or (self.key_buckets and self.range_rows):
                raise ValueError("key_buckets, range_rows and partition_by exclude each other")
            # The folder is a function of the key, so uniqueness per folder is
            # uniqueness across the table.
            self.key_scope = "partition"

    @property
    def versioned(self) -> bool:
        return self.table_type != "in_place"

    @property
    def by_key(self) -> bool:
        """Whether a row's key tells its folder."""
        return not self.versioned and bool(self.key_buckets or self.range_rows)

    def store(self, spark: SparkSession) -> VersionedTable:
        """The stored versions of a table that is not ``in_place``."""
        return VersionedTable(spark, self.table, self.path, self.keys, self.compression, self.key_buckets)

    @property
    def folders(self) -> list[str]:
        """Columns whose values name the table's folders; the partition values themselves are ordinary columns."""
        if self.by_key:
            return [BUCKET_COLUMN if self.key_buckets else RANGE_COLUMN]
        return [f"{c}_part" for c in self.partition_by]

    def bucket(self) -> Column:
        """Hash bucket of the key, stored as the ``key_bucket`` partition value."""
        h = F.xxhash64(*[F.col(k) for k in self.keys])
        return F.pmod(h, F.lit(self.key_buckets)).cast("string")

    def with_folders(self, df: DataFrame) -> DataFrame:
        """``df`` with the columns in ``folders``."""
        if not self.folders:
            return df
        if self.key_buckets:
            values = [self.bucket()]
        elif self.range_rows:
            lows = key_ranges.read_lows(df.sparkSession, self.ranges_path)
            values = [key_ranges.range_number(F.col(self.keys[0]), lows).cast("string")]
        else:
            values = [tables.folder_value(F.col(c)) for c in self.partition_by]
        return df.withColumns(dict(zip(self.folders, values, strict=True)))

    def that_can_hold(self, stored: DataFrame, batch: DataFrame) -> DataFrame:
        """The part of ``stored`` in whose folders the keys of ``batch`` belong; all of it if keys don't tell.

        The folders' numbers pass through Spark's driver, which lists the folders anyway.
        """
        if not self.by_key:
            return stored
        folder = self.folders[0]
        return stored.where(F.col(folder).isin([row[0] for row in batch.select(folder).distinct().collect()]))

    def in_order(self, df: DataFrame) -> DataFrame:
        """``df`` as it is written: a folder's rows together, and those of a key range in key order."""
        if not self.folders:
            return df
        df = df.hint("rebalance", *self.folders)
        return df.sortWithinPartitions(*self.folders, *self.keys) if self.range_rows else df

    @property
    def quarantine_path(self) -> str:
        return self.quarantine or self.path.rstrip("/") + "_quarantine"

    @property
    def ranges_path(self) -> str:
        """The lowest keys of a table's ranges."""
        return self.path.rstrip("/") + "_ranges"

    @property
    def erased_path(self) -> str:
        """Digests of the keys erased for good from a versioned table."""
        return self.path.rstrip("/") + "_erased"

    def digest(self) -> Column:
        """A digest of the key that doesn't give it away."""
        return F.sha2(F.to_json(F.struct(*self.keys)), 256)

    @property
    def audit_path(self) -> str:
        return self.audit or self.path.rstrip("/") + "_audit"

    @property
    def changes_path(self) -> str:
        """Per committed run, the stored rows it replaced and the rows it wrote."""
        return self.path.rstrip("/") + "_changes"


@dataclass
class RunResult:
    run: int | None
    status: str  # "idle", "empty", "written", "recovered"
    audit: dict | None = None


class _Failure(RuntimeError):
    pass


def _maybe_fail(fail_at: str | Callable[[str], None] | None, point: str) -> None:
    if fail_at is None:
        return
    if callable(fail_at):
        fail_at(point)
    elif fail_at == point:
        raise _Failure(f"run stopped at {point}")


def read_current(spark: SparkSession, spec: IngestSpec) -> DataFrame | None:
    """The stored table, read by path with partition values kept as text."""
    if spec.versioned:
        return spec.store(spark).read()
    return tables.read_partitioned(spark, spec.path, spec.folders)


def read_quarantine(spark: SparkSession, spec: IngestSpec) -> DataFrame | None:
    """Lines that could not be ingested, one folder per committed run."""
    return _published(spark, spec, spec.quarantine_path)


def read_audit(spark: SparkSession, spec: IngestSpec) -> DataFrame | None:
    return _published(spark, spec, spec.audit_path)


def _published(spark: SparkSession, spec: IngestSpec, path: str) -> DataFrame | None:
    rows = tables.try_read_parquet(spark, path)
    if rows is None or not spec.versioned:
        return rows
    # Of a versioned table only the runs behind its current state count.
    return rows.where(F.col("state").isin(spec.store(spark).current().runs)).drop("state")


def read_changes(spark: SparkSession, spec: IngestSpec, run_commit: str | None = None
                 ) -> DataFrame | None:
    """Change capture: rows replaced (``side='before'``) and written (``'after'``) by published runs."""
    ch, audit = tables.try_read_parquet(spark, spec.changes_path), read_audit(spark, spec)
    if ch is None or audit is None:
        return None
    # A run stores its changes before it publishes its table, and its audit row after that.
    ch = ch.join(F.broadcast(audit.select("commit").distinct()), "commit", "left_semi").select(*ch.columns)
    if run_commit is not None:
        ch = ch.where(F.col("commit") == run_commit)
    return ch


def _ordered(df: DataFrame, spec: IngestSpec) -> DataFrame:
    """Order columns: the order schema first, then any other columns by name."""
    first = [c for c in ORDER_COLUMNS if c in df.columns]
    rest = sorted(c for c in df.columns if c not in first)
    parts = [c for c in spec.folders if c in rest]
    return df.select(*first, *[c for c in rest if c not in parts], *parts)


@contextmanager
def parsed_batch(spark: SparkSession, landing: Landing, files: DataFrame, spec: IngestSpec,
                 place: str) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parsed lines of the run's files, and the valid records among them.

    The lines are parsed once and stored in a new folder below ``place`` until the block ends.  A line's
    own text is only kept if it is no valid record.
    """
    lines = landing.data_lines(files)
    schema = spec.schema if isinstance(spec.schema, StructType) else ORDER_SCHEMA
    key = (spec.keys[0], spec.key_type)
    if spec.schema == "infer":
        probe = parse_lines(lines, StructType([]), *key)
        valid_bodies = probe.where(F.col("status") == "valid").select("body")
        stored = read_current(spark, spec)
        schema = infer_schema(valid_bodies, known=stored.schema if stored is not None else None)
    text = F.when(F.col("status") != "valid", F.col("body"))
    folder = remember(f"{place}/{uuid.uuid4().hex}")
    try:
        # Read by the guard, quarantine, audit and merge, each of which needs only some columns.
        parse_lines(lines.drop("modified_at"), schema, *key).withColumn("body", text).write.options(**tables.PASSING).parquet(folder)
        parsed = spark.read.parquet(folder)
        yield parsed, parsed.where(F.col("status") == "valid").drop("status").withColumn("_arrival", order_src.arrival(1))
    finally:
        remove_own(spark, folder)


def _transformed(records: DataFrame, spec: IngestSpec) -> DataFrame:
    """The batch's rows after the caller's transform, with ``_arrival``."""
    data_cols = [c for c in records.columns
                 if c not in ("file_path", "line_no", "body", "landed_at", "_arrival")]
    batch = records.select(*data_cols, "_arrival")
    if spec.transform_sql:
        batch = apply_sql(batch, spec.transform_sql)
    if "_arrival" not in batch.columns:
        # The transform dropped the arrival order: fall back to a hash of the row.
        batch = batch.withColumn("_arrival", F.xxhash64(*[F.col(c) for c in batch.columns]))
    return batch


def _without_erased(rows: DataFrame, spec: IngestSpec) -> DataFrame:
    """``rows`` without the keys erased for good, which don't come back with a replay."""
    erased = tables.try_read_parquet(rows.sparkSession, spec.erased_path) if spec.versioned else None
    return rows if erased is None else rows.withColumn("digest", spec.digest()).join(erased, "digest", "left_anti").drop("digest")


def _rank(spec: IngestSpec) -> list[Column]:
    """What the best row of a key has most of."""
    return [merge.text_rank(spec.ordering), F.col("_arrival")]


def winners(records: DataFrame, spec: IngestSpec) -> DataFrame:
    """One row for each key of the batch, with the columns that tell its folder."""
    keys = list(spec.keys) + (spec.folders if spec.key_scope == "partition" else [])
    batch = _without_erased(spec.with_folders(_transformed(records, spec)), spec)
    unused = () if spec.versioned and spec.resolve == "ordering" else ("_arrival",)
    return merge.latest_per_key(batch, keys, _rank(spec), unused)


def _open_ranges(batch: DataFrame, spec: IngestSpec) -> None:
    """Give keys of the batch that lie above all stored ones ranges of their own."""
    spark, key = batch.sparkSession, spec.keys[0]
    stored, highest = read_current(spark, spec), None
    lows = key_ranges.read_lows(spark, spec.ranges_path)
    if stored is None:
        if lows:
            # A first run that stopped before it stored rows has opened them.
            return
        if spec.initial is not None:
            batch = batch.select(key).unionByName(spec.initial.select(key))
    else:
        highest = stored.where(F.col(RANGE_COLUMN) == str(len(lows))).agg(F.max(key)).first()[0]
        highest = max([v for v in (highest, *lows[-1:]) if v is not None], default=None)
    key_ranges.add_ranges(batch, key, spec.ranges_path, spec.range_rows, highest)


def _audit_row(run: int, parsed: DataFrame, files: DataFrame) -> dict:
    counts = parsed.agg(
        F.count(F.when(F.col("status").isin("valid", "no_key"), True)).alias("records"),
        F.count(F.when(F.col("status") == "malformed", True)).alias("bad_lines")).first()
    best = files.agg(F.count(F.lit(1)).alias("files"), F.max_by(
        F.struct("file_path", "modified_at"), F.struct("modified_at", "file_path")
    ).alias("b")).first()
    return {"run": run, "files": int(best["files"]), "records": int(counts["records"]),
            "bad_lines": int(counts["bad_lines"]),
            "newest_file": best["b"]["file_path"] if best["b"] else None,
            "newest_modified_at": best["b"]["modified_at"] if best["b"] else None}


def _audit_df(spark: SparkSession, audit: dict) -> DataFrame:
    return spark.createDataFrame(
        [(audit["run"], audit["files"], audit["records"], audit["bad_lines"],
          audit["newest_file"], audit["newest_modified_at"])],
        "run int, files bigint, records bigint, bad_lines bigint, newest_file string, "
        "newest_modified_at timestamp")


def _merge(spark: SparkSession, spec: IngestSpec, winners: DataFrame):
    """New rows to publish and the partitions they replace.

    Unpartitioned: the whole new table.  Partitioned: the new content of every
    touched partition only (a partition missing from the new rows is emptied).
    """
    current = read_current(spark, spec)
    first_write = current is None
    if first_write and spec.initial is not None:
        current = spec.with_folders(spec.initial)
    if current is None:
        return (winners.limit(0) if spec.method == "delete" else winners), []
    keys = list(spec.keys)
    parts = spec.folders
    merge.check_compatible(current, winners)
    if not parts:
        return _apply_method(spec, current, winners, keys), []
    if first_write:
        # Nothing is stored yet, so the starting rows of all partitions are written.
        scoped = keys + (parts if spec.key_scope == "partition" else [])
        every = current.select(*parts).unionByName(winners.select(*parts)).distinct()
        return _apply_method(spec, current, winners, scoped), every
    touched = winners.select(*parts).distinct()
    if spec.method == "delete":
        k = winners.select(*keys)
        touched = current.join(k, merge.keys_match(current, k, keys), "left_semi").select(
            *parts).distinct()
    elif spec.key_scope == "global" and spec.method == "upsert":
        moved = merge.moved_rows(current, winners, keys, parts)
        left = moved.select(*[F.col(f"old_{p}").alias(p) for p in parts])
        touched = touched.unionByName(left).distinct()
    scoped = keys + (parts if spec.key_scope == "partition" else [])
    if spec.by_key:
        in_touched = spec.that_can_hold(current, touched)
    else:
        in_touched = current.join(touched, merge.keys_match(current, touched, parts), "left_semi")
    return _apply_method(spec, in_touched, winners, scoped), touched


def _apply_method(spec: IngestSpec, current: DataFrame, winners: DataFrame, keys) -> DataFrame:
    """The write method: upsert (by arrival or ordering), insert, delete or replace."""
    if spec.method == "insert":
        return merge.union_evolving(current, winners)
    if spec.method == "delete":
        return merge.delete_keys(current, winners, keys)
    if spec.method == "replace_partitions":
        if spec.folders:
            return merge.replace_partitions(current, winners, spec.folders)
        return winners
    if spec.resolve == "ordering":
        return merge.upsert_by_ordering(current, winners, keys, [merge.text_rank(spec.ordering)])
    return merge.upsert(current, winners, keys)


def _replaced(spark: SparkSession, spec: IngestSpec, winners: DataFrame) -> DataFrame | None:
    """Stored rows whose key the batch touches (the versions a run replaces or moves)."""
    current = read_current(spark, spec)
    if current is None:
        current = spec.initial
    else:
        current = spec.that_can_hold(current, winners)
    if current is None:
        return None
    keys = list(spec.keys)
    k = winners.select(*keys)
    return current.join(k, merge.keys_match(current, k, keys), "left_semi")


def _new_bad_lines(spark, spec, store, run, parsed) -> DataFrame:
    """Bad lines of the batch that no other run has put into quarantine."""
    bad = quarantine_rows(parsed)
    known = read_quarantine(spark, spec)
    if known is None:
        return bad
    if spec.versioned:
        return bad.join(known.select("file_path", "line_no"), ["file_path", "line_no"], "left_anti")
    others = known.where(F.col("commit") != f"{store.store_id()}-{run}")
    return bad.join(others.select("file_path", "line_no"), ["file_path", "line_no"], "left_anti")


def _stage(spark, spec, store, run, files, parsed, winners) -> dict:
    replaced = _replaced(spark, spec, winners)
    changes = winners.withColumn("side", F.lit("after"))
    if replaced is not None:
        changes = merge.union_evolving(replaced.withColumn("side", F.lit("before")), changes)
    # Where they stay: they only count once the run's audit row is published.
    changes.write.mode("overwrite").option("compression", "zstd").parquet(f"{spec.changes_path}/commit={store.store_id()}-{run}")
    new_rows, touched = _merge(spark, spec, winners)
    new_rows = _ordered(new_rows, spec)
    # The table's own codec is only used when it is published.
    spec.in_order(new_rows).write.mode("overwrite").options(**tables.PASSING).partitionBy(*spec.folders).parquet(store.stage_path(run, "table"))
    if spec.folders and not isinstance(touched, list):
        staged = read_stage_partitioned(spark, store.stage_path(run, "table"), spec)
        if staged is None:
            emptied = touched
        else:
            staged = staged.select(*spec.folders).distinct()
            emptied = touched.join(staged, merge.keys_match(touched, staged,
                                                            spec.folders), "left_anti")
        emptied.write.mode("overwrite").parquet(store.stage_path(run, "emptied"))
    _new_bad_lines(spark, spec, store, run, parsed).write.mode("overwrite").parquet(store.stage_path(run, "quarantine"))
    audit = _audit_row(run, parsed, files)
    _audit_df(spark, audit).coalesce(1).write.mode("overwrite").parquet(
        store.stage_path(run, "audit"))
    store.mark_staged(run, {"run": run, "kind": "table"})
    return audit


def _stage_version(spark, spec, store, run, files, parsed, winners) -> None:
    """Write a versioned table's next state, its bad lines and audit row, where no reader sees them yet."""
    table, commit = spec.store(spark), f"{store.store_id()}-{run}"
    if winners is None:
        state = table.unchanged(commit)
    else:
        if spec.initial is not None and not table.states():
            table.start(spec.initial)
        # Another job may have erased or stored keys since the batch was worked out.
        winners = _without_erased(winners, spec)
        stored = table.read() if spec.resolve == "ordering" else None
        if stored is not None:
            if "_arrival" not in stored.columns:
                stored = stored.withColumn("_arrival", F.lit(None).cast(winners.schema["_arrival"].dataType))
            winners = merge.prevailing(stored, winners, spec.keys, _rank(spec))
        state = table.add(winners, F.expr(spec.deletes) if spec.deletes else None, commit, spec.table_type == "versions")
    for path, rows in ((spec.quarantine_path, _new_bad_lines(spark, spec, store, run, parsed)),
                       (spec.audit_path, _audit_df(spark, _audit_row(run, parsed, files)).coalesce(1))):
        rows.write.mode("overwrite").parquet(f"{path}/state={state.number}")
    table.record(state)
    store.mark_staged(run, {"run": run, "kind": "version", "state": state.number})


def _publish_version(spark, spec, store, run, fail_at) -> dict | None:
    """Show a staged state to readers; None if the table has moved on since it was staged."""
    table, commit, number = spec.store(spark), f"{store.store_id()}-{run}", int(store.manifest(run)["state"])
    now = table.current()
    if commit not in now.commits or now.number == number:
        state = next((s for s in table.states() if s.number == number), None)
        if state is None or state.commits[-1:] != [commit] or now.number not in (number - 1, number):
            return None
        table.show(state)
    _maybe_fail(fail_at, "published")
    return spark.read.parquet(f"{spec.audit_path}/state={number}").first().asDict()


def _tidy(spark, spec, store, run) -> None:
    """Fold changes and give up old versions and the finished run's stage, as the table's settings say."""
    table = spec.store(spark)
    if spec.keep_versions or len(table.current().changes) >= spec.compact_after:
        with table.turn(store.store_id()):
            if len(table.current().changes) >= spec.compact_after:
                table.compact()
            if spec.keep_versions:
                table.keep_newest(spec.keep_versions)
    if spec.keep_versions:
        remove_own(spark, store.stage_path(run, "files"))


def undo_last_run(spark: SparkSession, spec: IngestSpec) -> None:
    """Take back the last run of a versioned table: its rows, quarantine, audit and progress.

    The next run reads the same files again.  An undo that stops half-way can be
    repeated.
    """
    store, table = ProgressStore(spark, spec.progress), spec.store(spark)
    run = store.last_run()
    commit = f"{store.store_id()}-{run}"
    with table.turn(store.store_id()):
        if commit in table.current().commits:
            table.undo(commit)
    if run:
        store.retract(run)


def _publish(spark, spec, store, run, fail_at) -> dict | None:
    if spec.versioned:
        return _publish_version(spark, spec, store, run, fail_at)
    commit_id = f"{store.store_id()}-{run}"
    kind = store.manifest(run).get("kind")
    if kind == "table":
        if spec.folders:
            staged = read_stage_partitioned(spark, store.stage_path(run, "table"), spec)
            if staged is not None:
                # The staged files are parted by folder already; only the order of keys would be lost.
                ready = spec.in_order(staged) if spec.range_rows else staged
                tables.write_parquet(ready, spec.path, spec.folders, spec.compression,
                                     mode="overwrite", dynamic=True)
            emptied = _emptied(spark, store, run)
            for values in emptied:
                if spark.catalog.tableExists(spec.table):
                    tables.empty_partition(spark, spec.table, values)
        else:
            staged = spark.read.parquet(store.stage_path(run, "table"))
            tables.write_parquet(staged, spec.path, (), spec.compression, mode="overwrite")
    _maybe_fail(fail_at, "published_table")
    q = spark.read.parquet(store.stage_path(run, "quarantine"))
    q.write.mode("overwrite").parquet(f"{spec.quarantine_path}/commit={commit_id}")
    a = spark.read.parquet(store.stage_path(run, "audit"))
    a.coalesce(1).write.mode("overwrite").parquet(f"{spec.audit_path}/commit={commit_id}")
    _maybe_fail(fail_at, "published")
    current = read_current(spark, spec)
    if current is not None:
        tables.register_table(spark, spec.table, spec.path, current.schema, spec.folders)
        for values in _emptied(spark, store, run) if spec.folders else []:
            spark.sql(f"ALTER TABLE {spec.table} DROP IF EXISTS PARTITION "
                      f"({tables.partition_spec(values)})")
        spark.catalog.refreshTable(spec.table)
    _maybe_fail(fail_at, "registered")
    return a.first().asDict()


def _emptied(spark: SparkSession, store: ProgressStore, run: int) -> list[dict]:
    """Partitions the run left without rows (few: bounded by the partition count)."""
    emptied = tables.try_read_parquet(spark, store.stage_path(run, "emptied"))
    return [] if emptied is None else [r.asDict() for r in emptied.collect()]


def read_stage_partitioned(spark: SparkSession, path: str, spec: IngestSpec
                           ) -> DataFrame | None:
    """Staged partition folders with partition values read as text (None when empty)."""
    return tables.read_partitioned(spark, path, spec.folders)


def new_files(landing: Landing, store: ProgressStore) -> DataFrame:
    """Data files that no committed run has read."""
    files = landing.data_files().select("file_path", "modified_at", "landed_at")
    done = store.read_files()
    return files if done is None else files.join(done, "file_path", "left_anti")


def run_ingest(spark: SparkSession, landing: Landing, spec: IngestSpec,
               fail_at: str | Callable[[str], None] | None = None) -> RunResult:
    """Run the ingest once; see the module documentation for the steps."""
    store = ProgressStore(spark, spec.progress)
    store.store_id()
    last = store.last_run()
    run = last + 1
    if store.stage_complete(run):
        with spec.store(spark).turn(store.store_id()) if spec.versioned else nullcontext():
            audit = _publish(spark, spec, store, run, fail_at)
        if audit is None:
            store.discard_stage(run)
            return run_ingest(spark, landing, spec, fail_at)
        files = spark.read.parquet(store.stage_path(run, "files"))
        store.commit(run, files, audit)
        _maybe_fail(fail_at, "committed")
        following = run_ingest(spark, landing, spec, fail_at)
        return following if following.status != "idle" else RunResult(run, "recovered", audit)

    # The inventory may be costly to work out, so the check and the stored list share it.
    candidates = new_files(landing, store).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if candidates.isEmpty():
            return RunResult(None, "idle")
        candidates.write.mode("overwrite").parquet(remember(store.stage_path(run, "files")))
    finally:
        candidates.unpersist()
    files = spark.read.parquet(store.stage_path(run, "files"))
    with parsed_batch(spark, landing, files, spec, store.stage_path(run, "lines")) as (parsed, records):
        return _run_batch(spark, spec, store, run, files, parsed, records, fail_at)


def _run_batch(spark, spec, store, run, files, parsed, records, fail_at) -> RunResult:
    if spec.versioned:
        empty = records.isEmpty()
        best = None if empty else winners(records, spec).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if best is not None:
                # Worked out now, so that other jobs don't wait for it.
                best.count()
            _maybe_fail(fail_at, "prepared")
            with spec.store(spark).turn(store.store_id()):
                _stage_version(spark, spec, store, run, files, parsed, best)
                _maybe_fail(fail_at, "staged")
                audit = _publish(spark, spec, store, run, fail_at)
        finally:
            if best is not None:
                best.unpersist()
        store.commit(run, files, audit)
        _tidy(spark, spec, store, run)
        return RunResult(run, "empty" if empty else "written", audit)
    if records.isEmpty():
        # Empty-batch guard: nothing to transform or write; the files still count as read.
        _new_bad_lines(spark, spec, store, run, parsed).write.mode("overwrite").parquet(store.stage_path(run, "quarantine"))
        audit = _audit_row(run, parsed, files)
        _audit_df(spark, audit).coalesce(1).write.mode("overwrite").parquet(
            store.stage_path(run, "audit"))
        store.mark_staged(run, {"run": run, "kind": "empty"})
        _maybe_fail(fail_at, "staged")
        audit = _publish(spark, spec, store, run, fail_at)
        store.commit(run, files, audit)
        return RunResult(run, "empty", audit)

    # Every later step uses the winners, so they are worked out once.
    if spec.range_rows:
        _open_ranges(_transformed(records, spec), spec)
    place = store.stage_path(run, "winners")
    winners(records, spec).write.mode("overwrite").options(**tables.PASSING).parquet(place)
    audit = _stage(spark, spec, store, run, files, parsed, spark.read.parquet(place))
    _maybe_fail(fail_at, "staged")
    audit = _publish(spark, spec, store, run, fail_at)
    store.commit(run, files, audit)
    return RunResult(run, "written", audit)


def main(argv: list[str] | None = None) -> None:
    """Command line: ingest a landing directory into a table.

    ``python -m tidemark.jobs.ingest --source DIR --target DIR --progress DIR
    --table db.orders [--partition-by priority] [--transform-sql FILE]``
    """
    p = argparse.ArgumentParser(description="Incremental JSON Lines ingest into a keyed table")
    p.add_argument("--source", required=True, help="landing directory of JSON Lines files")
    p.add_argument("--target", required=True, help="table folder")
    p.add_argument("--progress", required=True, help="progress store folder")
    p.add_argument("--table", default="default.orders", help="catalog name of the table")
    p.add_argument("--key", action="append", default=None,
                   help="key field (default orderid); repeat it for further ones")
    p.add_argument("--key-type", choices=["string", "bigint"], default="string")
    p.add_argument("--ordering", default="ts", help="field whose greater value wins")
    p.add_argument("--partition-by", action="append", default=[])
    p.add_argument("--key-scope", choices=["partition", "global"], default="partition")
    p.add_argument("--resolve", choices=["arrival", "ordering"], default="arrival")
    p.add_argument("--method", choices=["upsert", "insert", "delete", "replace_partitions"],
                   default="upsert")
    p.add_argument("--compression", default="gzip")
    p.add_argument("--transform-sql", help="file holding a SQL query over view temp")
    p.add_argument("--infer-schema", action="store_true")
    p.add_argument("--key-buckets", type=int, help="store an unpartitioned table in N key-hash "
                   "buckets so a run rewrites only the buckets it touches")
    p.add_argument("--range-rows", type=int, help="store an unpartitioned table by ranges of the first key, of about "
                   "N rows each, so a run rewrites only the ranges it touches")
    p.add_argument("--table-type", choices=["in_place", "merge_on_read", "versions"], default="in_place",
                   help="merge_on_read: runs append changes, which a view resolves; versions: every run stores "
                   "the whole table anew")
    p.add_argument("--deletes", help="SQL condition of records that delete their key")
    p.add_argument("--keep-versions", type=int, help="how many versions stay readable (default all)")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName("tidemark-ingest").getOrCreate()
    sql = open(args.transform_sql).read() if args.transform_sql else None
    spec = IngestSpec(table=args.table, path=args.target, progress=args.progress,
                      keys=tuple(args.key or ["orderid"]), partition_by=tuple(args.partition_by),
                      key_scope=args.key_scope, resolve=args.resolve, method=args.method,
                      compression=args.compression, transform_sql=sql,
                      key_type=args.key_type, ordering=args.ordering,
                      schema="infer" if args.infer_schema else "fixed",
                      key_buckets=args.key_buckets, range_rows=args.range_rows, table_type=args.table_type, deletes=args.deletes,
                      keep_versions=args.keep_versions)
    result = run_ingest(spark, from_directory(spark, args.source), spec)
    print(result)


if __name__ == "__main__":
    main()
