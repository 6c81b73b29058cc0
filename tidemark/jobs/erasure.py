"""Erases orders for good: from the table, its stored versions and all later replays."""

from __future__ import annotations

import string
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import iso_day
from tidemark.jobs.ingest import IngestSpec
from tidemark.jobs.progress import ProgressStore


def orders_of_inactive(orders: DataFrame, cutoff: date) -> DataFrame:
    """The rows of ``orders`` whose customer has ordered nothing since ``cutoff``.

    Customers are told apart without surrounding white space and regardless of the case
    of A-Z; rows without a customer stay out.  A customer with an order of
    unknown date counts as active.
    """
    trimmed = F.regexp_replace("customer_id", r"^\s+|\s+$", "")
    customer = F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    named = orders.withColumn("_customer", customer).where("_customer <> ''")
    before = F.coalesce(iso_day(F.col("ts")) < F.lit(cutoff), F.lit(False))
    inactive = named.groupBy("_customer").agg(F.bool_and(before).alias("gone")).where("gone").select("_customer")
    return named.join(inactive, "_customer", "left_semi").drop("_customer")


def erase(spark: SparkSession, spec: IngestSpec, rows: DataFrame) -> list[str]:
    """Erase the keys of ``rows`` from a versioned table; nothing happens if it holds none of them.

    Digests of the keys are kept, by which later runs leave them out, replays included.  They are
    written first, so an erasure that stops half-way can be repeated.  Undoing a run from
    before is no longer possible.  Returns folders that other processes wrote and that
    still hold erased rows.
    """
    if not spec.versioned:
        raise ValueError("only tables of type merge_on_read or versions can erase rows for good")
    keys = rows.select(*spec.keys).distinct()
    if keys.isEmpty():
        return []
    table = spec.store(spark)
    with table.turn(ProgressStore(spark, spec.progress).store_id()):
        keys.select(spec.digest().alias("digest")).write.mode("append").parquet(spec.erased_path)
        return table.erase(keys)
