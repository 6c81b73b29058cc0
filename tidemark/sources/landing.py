"""The landing area: an inventory of arrived files and the lines they hold.

A landing area is described by two DataFrames:

* files: ``file_path`` (relative to the landing root), ``modified_at`` and
  ``landed_at`` (when the object became visible), one row per object;
* lines: ``file_path``, ``line_no`` (1-based) and ``body`` (the raw line).

They come either from listing tables kept by the store (``from_tables``) or
from a real directory of JSON Lines files (``from_directory``), where the
listing is Spark's own parallel file listing and line numbers are derived
from split offsets without funnelling a file through one task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions.columns import has_hidden_segment

#: Files whose names are sent to every executor, some 100 bytes each.
FEW_FILES = 200_000


@dataclass(frozen=True)
class Landing:
    """A landing area as two DataFrames: the file inventory and the raw lines."""

    files: DataFrame
    lines: DataFrame
    #: Reads the lines of some files only, where the store can open files one by one.
    read_files: Callable[[DataFrame], DataFrame] | None = None

    def visible_at(self, cutoff: Column | None) -> "Landing":
        """The landing area as a run at ``cutoff`` saw it: files landed strictly before."""
        if cutoff is None:
            return self
        return replace(self, files=self.files.where(F.col("landed_at") < cutoff))

    def landed_from(self, cutoff: Column) -> "Landing":
        """Only the files landed at or after ``cutoff``."""
        return replace(self, files=self.files.where(F.col("landed_at") >= cutoff))

    def data_files(self) -> DataFrame:
        """Data files only: objects with no path segment starting with '_' or '.'."""
        return self.files.where(~has_hidden_segment(F.col("file_path")))

    def data_lines(self, files: DataFrame | None = None) -> DataFrame:
        """Lines of data files with their file's ``landed_at`` and ``modified_at``.

        The lines are shuffled once, by file, which also gives parsing one task per core when
        they come from a single file.  The inventory's share of each task is held in a hash table, so
        the lines are never sorted, however long the inventory grows.  Lines of other files than ``files``
        are left out before the shuffle: by name, or above ``FEW_FILES`` as ``filter_before_shuffles`` tells.
        """
        lines = self.lines
        if files is None:
            files = self.data_files()
        elif self.read_files is not None:
            lines = self.read_files(files)
        else:
            filter_before_shuffles(lines.sparkSession)
            # Always true; Spark filters by the keys of a table only if that has a condition.
            files = files.where(F.col("file_path") >= "")
            if files.count() <= FEW_FILES:
                lines = lines.join(F.broadcast(files.select("file_path")), "file_path", "left_semi")
        meta = files.select("file_path", "landed_at", "modified_at")
        return lines.select("file_path", "line_no", "body").join(meta.hint("shuffle_hash"), "file_path")


def from_tables(files: DataFrame, lines: DataFrame) -> Landing:
    """A landing area described by an inventory table and a raw-lines table."""
    return Landing(files.select("file_path", "modified_at", "landed_at"),
                   lines.select("file_path", "line_no", "body"))


def from_contents(files: DataFrame) -> Landing:
    """A landing area whose inventory holds each object's whole ``content``.

    Objects land when they are modified.  Lines end at line feeds; the empty text
    after a last line feed counts as a blank line.
    """
    lines = files.select("file_path", F.posexplode(F.split("content", "\n", -1)).alias("at", "body"))
    return from_tables(files.withColumn("landed_at", F.col("modified_at")),
                       lines.withColumn("line_no", F.col("at") + 1))


def read_tables(spark: SparkSession, data_dir: str) -> Landing:
    """Read ``landing_files`` and ``order_lines`` Parquet tables from ``data_dir``."""
    return from_tables(spark.read.parquet(f"{data_dir}/landing_files.parquet"),
                       spark.read.parquet(f"{data_dir}/order_lines.parquet"))


def qualified_root(root: str) -> str:
    if "://" in root or root.startswith("file:"):
        return root.rstrip("/")
    return "file:" + os.path.abspath(root).rstrip("/")


def relative_path(address: Column, root: str) -> Column:
    """The path below ``root`` of a file address as Spark's ``_metadata`` gives it, decoded once."""
    # Only %xx is encoded in addresses; a plus sign stands for itself.
    path = F.url_decode(F.replace(address, F.lit("+"), F.lit("%2B")))
    prefix = re.sub("^file:/+", "file:/", qualified_root(root) + "/")
    plain = F.regexp_replace(path, "^file:/+", "file:/")
    return F.when(plain.startswith(prefix), F.substring(plain, len(prefix) + 1, 1 << 30)).otherwise(path)


def look_up_in_few_tasks(spark: SparkSession) -> None:
    """Let a task look up many of the files to read; with Spark's default each file or folder gets a task."""
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism))


def filter_before_shuffles(spark: SparkSession) -> None:
    """Let Spark filter the larger side of a join by a Bloom filter of the other side's keys before it is shuffled.

    By default it does so only above 10 GB, and for keys from less than 10 MB.
    """
    spark.conf.set("spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", "32m")
    spark.conf.set("spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold", "256m")


def list_directory(spark: SparkSession, root: str) -> DataFrame:
    """File inventory of a directory tree, listed by Spark in parallel.

    Only path, size and modification time are read; file contents are never
    loaded.  A file system gives no separate landing time, so ``landed_at``
    is the modification time.  Spark's listing leaves out hidden names and
    empty files.
    """
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .load(root).select(F.col("_metadata.file_path").alias("path"), "modificationTime", "length"))
    return listed.select(relative_path(F.col("path"), root).alias("file_path"),
                         F.col("modificationTime").alias("modified_at"),
                         F.col("modificationTime").alias("landed_at"),
                         F.col("length").alias("size"))


def object_sizes(landing: Landing) -> DataFrame:
    """``file_path``, ``modified_at`` and size in ``bytes`` of every object, hidden ones included."""
    sizes = landing.lines.groupBy("file_path").agg(
        (F.sum(F.octet_length("body")) + F.count(F.lit(1)) - 1).cast("long").alias("bytes"))
    return landing.files.join(sizes, "file_path", "left").select(
        "file_path", "modified_at", F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"))


def listing_gaps(inventory: DataFrame, listed: DataFrame) -> DataFrame:
    """Objects of ``inventory`` (``file_path``, ``bytes``) that are not in ``listed``, each with the ``reason``.

    A listing leaves out ``hidden`` objects, which have a path segment that starts with
    ``_`` or ``.``, and ``empty`` ones.  Any other is ``missing``: it is gone from the
    store, or the listing is older than the inventory.
    """
    reason = (F.when(has_hidden_segment(F.col("file_path")), "hidden").when(F.col("bytes") == 0, "empty")
              .otherwise("missing"))
    return inventory.join(listed.select("file_path").distinct(), "file_path", "left_anti").withColumn("reason", reason)


def read_directory_lines(spark: SparkSession, root: str, files: DataFrame | None = None) -> DataFrame:
    """Every line of every file under ``root`` with its 1-based line number.

    With ``files`` only those listed there are opened.  Their names pass through the
    driver, which lists the files of any read.

    Files are read as splittable text.  Each split's lines carry consecutive
    row ids, so a line's number is the count of lines in earlier splits of
    the same file (a small per-split aggregate) plus its position in its own
    split.  No file is gathered into one task, and each is opened only once: the aggregate and
    the numbering use the same shuffled lines.
    """
    places: str | list[str] = root
    if files is not None:
        # Characters that have a meaning in path patterns stand for themselves here.
        places = [re.sub(r"([\\\[\]{}*?])", r"\\\1", f"{root.rstrip('/')}/{row[0]}")
                  for row in files.select("file_path").collect()]
    raw = (spark.read.option("recursiveFileLookup", "true").text(places)
           .select(F.col("value").alias("body"),
                   relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.monotonically_increasing_id().alias("rid"))
           .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file_path", "block_start"))
    # No body is null.  Counting them keeps the column, without which Spark would read the files again.
    splits = raw.groupBy("file_path", "block_start").agg(F.count("body").alias("n"),
                                                     F.min("rid").alias("first_rid"))
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    lines = raw.join(splits.select("file_path", "block_start", "offset", "first_rid"),
                     ["file_path", "block_start"])
    return lines.select("file_path",
                        (F.col("offset") + F.col("rid") - F.col("first_rid") + 1)
                        .cast("int").alias("line_no"),
                        "body")


def from_directory(spark: SparkSession, root: str) -> Landing:
    """A landing area that is a real directory tree of JSON Lines files."""
    look_up_in_few_tasks(spark)
    return Landing(list_directory(spark, root).drop("size"), read_directory_lines(spark, root),
                   lambda files: read_directory_lines(spark, root, files))
