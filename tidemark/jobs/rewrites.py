"""Ingest of a landing area whose files may be rewritten after they were read.

A file counts as rewritten when its modification time has changed.  Its old records
are then withdrawn, and each order gets the best record of all files as they now
stand, so the table equals that of a fresh ingest.

All valid records are kept, one folder for each run, and never changed.  A record is in
force as long as no later run has read its file.  A run works out anew only the keys
that its files hold or held, and appends them to the table as changes
(``tidemark.sinks.versions``).  A run that stopped anywhere can be repeated: it reads the
same files and appends the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.ingest import IngestSpec, parsed_batch
from tidemark.jobs.progress import ProgressStore
from tidemark.operators import merge
from tidemark.sinks import tables
from tidemark.sources.landing import Landing
from tidemark.sources.records import quarantine_rows

_BOOKKEEPING = ("file_path", "run", "_arrival")


def _in_force(rows: DataFrame | None, store: ProgressStore) -> DataFrame | None:
    """The stored ``rows`` (``file_path``, ``run``) of each file's last committed reading."""
    commits = store.commits()
    if rows is None or commits is None:
        return None
    last = commits.groupBy("file_path").agg(F.max("run").alias("run"))
    return rows.join(last, ["file_path", "run"], "left_semi")


def read_quarantine(spark: SparkSession, spec: IngestSpec) -> DataFrame | None:
    """Bad lines of the files as they now stand."""
    return _in_force(tables.try_read_parquet(spark, spec.quarantine_path), ProgressStore(spark, spec.progress))


def ingest_rewritten(spark: SparkSession, landing: Landing, spec: IngestSpec) -> bool:
    """Take in new and rewritten files; False if there are none, and then nothing is written.

    ``spec`` must be of type ``merge_on_read``.  Among all records of a key the greatest
    ordering value wins, and ties go to the later arrival.
    """
    if spec.table_type != "merge_on_read" or spec.resolve != "arrival" or spec.transform_sql or spec.deletes or spec.initial is not None:
        raise ValueError("rewritten files need a merge_on_read table that starts empty, without a transform or deletes")
    store, table, keys = ProgressStore(spark, spec.progress), spec.store(spark), list(spec.keys)
    run = store.last_run() + 1
    files = landing.data_files()
    commits = store.commits()
    if commits is not None:
        known = commits.groupBy("file_path").agg(F.max_by("modified_at", "run").alias("modified_at"))
        files = files.join(known, ["file_path", "modified_at"], "left_anti")
    if files.isEmpty():
        return False
    stage = store.stage_path(run, "files")
    files.write.mode("overwrite").parquet(stage)
    files = spark.read.parquet(stage)

    kept = spec.path.rstrip("/") + "_records"
    before = _in_force(tables.try_read_parquet(spark, kept), store)
    with parsed_batch(spark, landing, files, spec, store.stage_path(run, "lines")) as (parsed, records):
        columns = [c for c in records.columns if c not in ("line_no", "body", "landed_at")]
        records.select(*columns).write.mode("overwrite").parquet(f"{kept}/run={run}")
        quarantine_rows(parsed).write.mode("overwrite").parquet(f"{spec.quarantine_path}/run={run}")
    pool = spark.read.parquet(f"{kept}/run={run}")
    touched = pool.select(*keys).distinct()
    if before is not None:
        names = files.select("file_path")
        gone = before.join(names, "file_path", "left_semi").select(*keys)
        touched = touched.unionByName(gone).distinct()
        rest = before.join(names, "file_path", "left_anti")
        pool = pool.unionByName(rest.join(touched, keys, "left_semi").drop("run"), allowMissingColumns=True)
    order = [merge.text_rank(spec.ordering), F.col("_arrival")]
    best = merge.latest_per_key(pool, keys, order).drop(*_BOOKKEEPING)
    # Keys without a record left are deleted.
    changes = touched.join(best.withColumn("_held", F.lit(True)), keys, "left")
    with table.turn(store.store_id()):
        state = table.add(changes, F.col("_held").isNull(), f"{store.store_id()}-{run}", whole=False, drop=["_held"])
        table.publish(state)
    store.commit(run, files, {"run": run})
    return True
