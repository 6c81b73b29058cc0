"""Reports over the landing area's inventory: what arrived, when and where."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import day_of_instant, first_folder, utc_instant
from tidemark.operators.scan import position, running
from tidemark.sources import landing as landing_src
from tidemark.sources.records import is_blank, is_one_object

# Cutoff an incremental reader without saved progress starts after.
DEFAULT_CUTOFF = "2024-04-01 00:00:00"


def _landing(spark: SparkSession, data_dir: str) -> landing_src.Landing:
    return landing_src.read_tables(spark, data_dir)


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data file, at any folder depth, with its modification time."""
    return _landing(spark, data_dir).data_files().select("file_path", "modified_at")


def folder_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct first-level folders holding data files (exact text)."""
    files = _landing(spark, data_dir).data_files()
    return (files.select(first_folder(F.col("file_path")).alias("folder"))
            .where(F.col("folder").isNotNull()).distinct())


def files_modified_after(files: DataFrame, cutoff) -> DataFrame:
    """Files modified strictly after ``cutoff``; all files when it is None."""
    if cutoff is None:
        return files
    return files.where(F.col("modified_at") > cutoff)


def files_after(spark: SparkSession, data_dir: str, cutoff: str | None = DEFAULT_CUTOFF
                ) -> DataFrame:
    """Data files an incremental reader with a modification-time cutoff picks."""
    files = _landing(spark, data_dir).data_files()
    c = utc_instant(cutoff) if cutoff is not None else None
    return files_modified_after(files, c).select("file_path", "modified_at")


def files_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing order of all data files: modification time, then path."""
    files = _landing(spark, data_dir).data_files().select("file_path", "modified_at")
    out = position(files, ["modified_at", "file_path"])
    return out.select("position", "file_path", "modified_at")


def newest_file(files: DataFrame) -> DataFrame:
    """The file with the greatest modification time, ties to the greatest path."""
    best = F.max_by(F.struct("file_path", "modified_at"), F.struct("modified_at", "file_path"))
    return (files.agg(best.alias("b")).where(F.col("b").isNotNull())
            .select("b.file_path", "b.modified_at"))


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path, modification time and folder of the newest data file."""
    newest = newest_file(_landing(spark, data_dir).data_files())
    return newest.withColumn("folder", first_folder(F.col("file_path")))


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files a modification-time cursor would skip.

    ``cursor_before`` is the greatest ``modified_at`` among files landed
    strictly earlier.  It is a running maximum over distinct landing times,
    computed range by range rather than in one task.
    """
    files = _landing(spark, data_dir).data_files()
    per_time = files.groupBy("landed_at").agg(F.max("modified_at").alias("m"))
    cursor = running(per_time, ["landed_at"], F.col("m"), "max", "cursor_before",
                     inclusive=False)
    return (files.join(cursor.select("landed_at", "cursor_before"), "landed_at")
            .where(F.col("modified_at") <= F.col("cursor_before"))
            .select("file_path", "modified_at", "landed_at", "cursor_before"))


def arrival_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, lines and unparsable lines per landing day (UTC) and first-level folder."""
    landing = _landing(spark, data_dir)
    files = landing.data_files()
    body = F.col("body")
    per_file = (landing.lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~is_blank(body) & ~is_one_object(body), True)).alias("n_bad")))
    joined = files.join(per_file, "file_path", "left")
    return (joined.groupBy(day_of_instant(F.col("landed_at")).alias("day"),
                           first_folder(F.col("file_path")).alias("folder"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("lines"),
                 F.coalesce(F.sum("n_bad"), F.lit(0)).cast("bigint").alias("bad_lines")))
