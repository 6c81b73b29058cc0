"""The caller's SQL hook: run a query over a batch exposed as a temporary view."""

from __future__ import annotations

from pyspark.sql import DataFrame

VIEW_NAME = "temp"


def apply_sql(batch: DataFrame, query: str, view: str = VIEW_NAME) -> DataFrame:
    """Expose ``batch`` as ``view`` in the batch's own session and run ``query``.

    The batch's session is used (not a captured outer one) so the hook works
    inside streaming micro-batch callbacks too.
    """
    session = batch.sparkSession
    batch.createOrReplaceTempView(view)
    try:
        return session.sql(query)
    finally:
        # The result is resolved by now and doesn't need the name any more.
        session.catalog.dropTempView(view)
