"""What a trip should have cost, learned from the other trips."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import wall_clock_micros

MEASURES = ["trip_distance", "fare_amount"]
#: Rows beyond this many medians of distance, duration or fare teach nothing.
FAR = 20
#: Distances above this many miles count as this many, so that no fare becomes infinite.
MOST_MILES = 1_000_000


def expected_fares(trips: DataFrame, rounds: int = 6) -> DataFrame:
    """``trips`` with ``expected_fare``: a start price, and a price for each mile and minute.

    Rows with an unknown time, distance or fare, or a drop-off before the pickup, are
    left out.  Trips are dealt to two halves by everything but what was charged, and
    each half's prices come from the other one.  So no trip's own fare plays a part, nor that
    of its repeats.  Prices are fitted by least squares again and again, with less
    weight for fares that lie far off, so wrong meter readings hardly move them.  Without any
    trip in the other half the expected fare is 0.

    Each round is one pass that sums nine products for each half.
    """
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in MEASURES]
    rows = trips.where(known[0] & known[1] & (F.col("dropoff_datetime") >= F.col("pickup_datetime")))
    told = [c for c in trips.columns if c not in ("fare_amount", "total_amount")]
    minutes = (wall_clock_micros(F.col("dropoff_datetime")) - wall_clock_micros(F.col("pickup_datetime"))) / 60e6
    rows = rows.withColumns({"_half": F.pmod(F.xxhash64(*told), F.lit(2)).cast("int"), "_minutes": minutes,
                             "_miles": F.least("trip_distance", F.lit(float(MOST_MILES)))})
    inputs = [F.lit(1.0), F.col("_miles"), F.col("_minutes")]
    fare = F.col("fare_amount")

    def of_half(values: list[float]) -> Column:
        return F.when(F.col("_half") == 0, float(values[0])).otherwise(float(values[1]))

    medians = np.ones((2, 3))
    for row in rows.groupBy("_half").agg(F.array(*[F.percentile_approx(c, 0.5, 10_000).cast("double")
                                                   for c in ("_miles", "_minutes", "fare_amount")]).alias("m")).collect():
        medians[row["_half"]] = np.maximum(np.abs(row["m"]), 0.01)
    usual = rows
    for column, values in zip(("_miles", "_minutes", "fare_amount"), medians.T, strict=True):
        usual = usual.where(F.abs(column) <= FAR * of_half(values))
    prices = np.zeros((2, 3))
    weight = F.lit(1.0)
    pairs = [(i, j) for i in range(3) for j in range(i, 3)]
    for _ in range(rounds):
        sums = [F.sum(weight * inputs[i] * inputs[j]).alias(f"x{i}{j}") for i, j in pairs]
        sums += [F.sum(weight * inputs[i] * fare).alias(f"y{i}") for i in range(3)]
        for row in usual.groupBy("_half").agg(*sums).collect():
            products = np.array([[row[f"x{min(i, j)}{max(i, j)}"] for j in range(3)] for i in range(3)])
            prices[row["_half"]] = np.linalg.lstsq(products, np.array([row[f"y{i}"] for i in range(3)]), rcond=None)[0]
        off = F.abs(fare - sum(of_half(prices[:, i]) * inputs[i] for i in range(3)))
        near = of_half(medians[:, 2] / FAR)
        weight = near / F.greatest(off, near)
    others = prices[::-1]
    expected = sum(of_half(others[:, i]) * inputs[i] for i in range(3))
    return rows.withColumn("expected_fare", expected).drop("_half", "_minutes", "_miles")
