"""Grouped summaries: counts, exact decimal sums, approximate quantiles and distincts.

Aggregations are plain ``groupBy().agg()`` plans, so Spark aggregates
partially inside each map task before the shuffle: a group that holds a
large share of the rows is reduced before it reaches its reducer.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_sum_as_double(col: Column, precision: int = 38, scale: int = 10) -> Column:
    """Sum as an exact decimal, cast to double: order-independent, unlike a double sum."""
    return F.sum(col.cast(f"decimal({precision},{scale})")).cast("double")


def count_rows() -> Column:
    return F.count(F.lit(1))


def approx_quantiles(df: DataFrame, by: Sequence[str], value: str,
                     probabilities: Sequence[float], names: Sequence[str],
                     accuracy: int = 10_000, count_name: str = "n") -> DataFrame:
    """Per group: exact count of non-null values and approximate quantiles.

    ``percentile_approx`` keeps a bounded-size sketch per group and merges
    sketches across tasks; with ``accuracy`` A the rank error is at most
    1/A of the group size.  Quantiles are values of the group.
    """
    vals = df.where(F.col(value).isNotNull())
    q = F.percentile_approx(F.col(value), list(probabilities), accuracy)
    out = vals.groupBy(*by).agg(F.count(F.lit(1)).alias(count_name), q.alias("_q"))
    return out.select(*by, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
