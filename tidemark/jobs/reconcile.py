"""Accounts for every landed line after an ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.ingest import IngestSpec, parsed_batch, read_current, read_quarantine
from tidemark.operators.merge import anti_join, latest_per_key, text_rank
from tidemark.sinks import tables
from tidemark.sources.landing import Landing
from tidemark.workspace import new_folder


class Unaccounted(RuntimeError):
    """The stored table or the quarantine lacks lines that landed."""


def account_for_lines(spark: SparkSession, landing: Landing, spec: IngestSpec, report: str) -> DataFrame:
    """Store and return, for each data file, what became of its lines in a table filled by one upsert run.

    A line is ``current`` if the table holds its record, ``superseded`` if another
    record of its key won, ``bad`` if it is in quarantine, or ``blank``.  ``report`` names the
    table to store.  Raises ``Unaccounted`` if a landed key is missing from the
    table or the quarantine holds another number of lines than the files.
    """
    files = landing.data_files().select("file_path", "modified_at", "landed_at")
    place, keys = new_folder(spark, "lines"), list(spec.keys)
    with parsed_batch(spark, landing, files, spec, place + "_parsed") as (parsed, _):
        parsed.select("file_path", "line_no", "landed_at", "status", *dict.fromkeys([*keys, spec.ordering])).write.parquet(place)
    lines = spark.read.parquet(place)
    order = [text_rank(spec.ordering), F.col("landed_at"), F.col("file_path"), F.col("line_no")]
    current = latest_per_key(lines.where("status = 'valid'"), keys, order)
    stored = read_current(spark, spec)
    missing = current if stored is None else anti_join(current, stored, keys)
    lost = missing.select(*keys).take(1)
    if lost:
        raise Unaccounted(f"{spec.table} lacks landed keys such as {lost[0].asDict()}")

    def count(status: str):
        return F.count(F.when(F.col("status").isin(*status.split()), True))

    by_file = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"), count("blank").alias("blank_lines"),
                                             count("malformed no_key").alias("bad_lines"), count("valid").alias("valid"))
    kept = current.groupBy("file_path").agg(F.count(F.lit(1)).alias("current_lines"))
    counts = files.select("file_path").join(by_file, "file_path", "left").join(kept, "file_path", "left").na.fill(0)
    found = counts.select("file_path", "lines", "blank_lines", "bad_lines",
                          (F.col("valid") - F.col("current_lines")).alias("superseded_lines"), "current_lines")
    tables.ensure_database(spark, report)
    tables.create_table_as(found, report)
    bad, quarantine = spark.table(report).agg(F.sum("bad_lines")).first()[0] or 0, read_quarantine(spark, spec)
    held = 0 if quarantine is None else quarantine.count()
    if bad != held:
        raise Unaccounted(f"{bad} bad lines landed, but the quarantine holds {held}")
    return spark.table(report)
