"""Reconciliation of an ingest and stock cover, on records made up for the tests."""

import datetime as dt

import pytest

from tests.test_versions import landing, spec_of
from tidemark.jobs.ingest import read_current, run_ingest
from tidemark.jobs.reconcile import Unaccounted, account_for_lines


def test_every_line_is_accounted_for(spark, landing, tmp_dir):
    spec = spec_of(tmp_dir, "accounts")
    run_ingest(spark, landing, spec)
    found = {r["file_path"]: tuple(r)[1:] for r in account_for_lines(spark, landing, spec, "versions_accounts.report").collect()}
    # Lines, blank, bad, superseded, current; the greatest ts wins, so b's "0" of day 4 doesn't.
    assert found == {"1.json": (4, 0, 1, 3, 0), "2.json": (3, 0, 1, 1, 1), "3.json": (1, 0, 1, 0, 0),
                     "4.json": (4, 0, 1, 1, 2), "5.json": (3, 0, 1, 0, 2)}
    kept = read_current(spark, spec).where("orderid <> 'c'").collect()
    spark.createDataFrame(kept, read_current(spark, spec).schema).write.mode("overwrite").parquet(spec.path)
    with pytest.raises(Unaccounted, match="'c'"):
        account_for_lines(spark, landing, spec, "versions_accounts.again")
