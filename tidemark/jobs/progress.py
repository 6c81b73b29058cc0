"""Progress store of the incremental ingest: which files each committed run read.

Layout under the progress folder (all Parquet, written by Spark):

* ``meta``                 - one row: the store id (a fresh id per store, so
  a replay with a new store never collides with an old one);
* ``commits/run=<n>``      - one row per file read by committed run ``n``,
  with that run's audit figures; a run is committed once this folder
  exists, which is the last write of a run;
* ``staging/run=<n>/...``  - the run's fixed file list, staged table rows,
  quarantine and audit rows, and finally a ``manifest`` saying the stage is
  complete and can be published again without recomputation.

Progress is tracked by path, not by a modification-time cursor, so a file
that lands late with an old time is still read exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sinks.tables import try_read_parquet


class ProgressStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._id: str | None = None

    # ---- identity -------------------------------------------------------
    def store_id(self) -> str:
        """The store's id, created with the store and read once per instance."""
        if self._id is None:
            meta = try_read_parquet(self.spark, f"{self.path}/meta")
            row = meta.first() if meta is not None else None
            if row is not None:
                self._id = row["store_id"]
            else:
                sid = uuid.uuid4().hex[:16]
                self.spark.createDataFrame([(sid,)], "store_id string").coalesce(1).write.mode(
                    "overwrite").parquet(f"{self.path}/meta")
                self._id = sid
        return self._id

    # ---- commits --------------------------------------------------------
    def commits(self) -> DataFrame | None:
        return try_read_parquet(self.spark, f"{self.path}/commits")

    def last_run(self) -> int:
        c = self.commits()
        if c is None:
            return 0
        row = c.agg(F.max("run").alias("m")).first()
        return int(row["m"]) if row and row["m"] is not None else 0

    def read_files(self) -> DataFrame | None:
        """Paths of all files read by committed runs."""
        c = self.commits()
        return None if c is None else c.select("file_path")

    def commit(self, run: int, files: DataFrame, audit: dict) -> None:
        """Record run ``run`` as done: its files, each tagged with the run's audit figures."""
        rows = files.select("file_path", "modified_at", *[F.lit(v).alias(k) for k, v in audit.items()
                                           if k != "run"])
        rows.write.mode("overwrite").parquet(f"{self.path}/commits/run={run}")

    def audit(self) -> DataFrame | None:
        c = self.commits()
        if c is None:
            return None
        return c.drop("file_path", "modified_at").distinct()

    # ---- staging --------------------------------------------------------
    def stage_path(self, run: int, part: str) -> str:
        return f"{self.path}/staging/run={run}/{part}"

    def stage_complete(self, run: int) -> bool:
        m = try_read_parquet(self.spark, self.stage_path(run, "manifest"))
        return m is not None and m.first() is not None

    def mark_staged(self, run: int, info: dict) -> None:
        cols = ", ".join(f"{k} string" for k in info)
        self.spark.createDataFrame([tuple(str(v) for v in info.values())], cols).coalesce(
            1).write.mode("overwrite").parquet(self.stage_path(run, "manifest"))

    def discard_stage(self, run: int) -> None:
        """Make the next attempt at ``run`` start afresh."""
        self.spark.createDataFrame([], "run string").write.mode("overwrite").parquet(self.stage_path(run, "manifest"))

    def retract(self, run: int) -> None:
        """Forget committed run ``run``, the last one, so that its files are read again."""
        self.discard_stage(run)
        place = f"{self.path}/commits/run={run}"
        self.spark.read.parquet(place).limit(0).write.mode("overwrite").parquet(place)

    def manifest(self, run: int) -> dict:
        row = self.spark.read.parquet(self.stage_path(run, "manifest")).first()
        return row.asDict()
