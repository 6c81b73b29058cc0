"""Expected fares, on trips made up for the tests."""

import datetime as dt
import random
import statistics

import pytest

from tidemark.operators.fares import expected_fares

SCHEMA = ("vendorid string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, trip_distance double, "
          "fare_amount double, total_amount double")
START = dt.datetime(2024, 3, 10, 1)


def trip(number, miles, minutes, fare):
    begin = START + dt.timedelta(seconds=number)
    end = None if minutes is None else begin + dt.timedelta(minutes=minutes)
    return str(number), begin, end, miles, fare, None


def fares(spark, rows):
    found = expected_fares(spark.createDataFrame(rows, SCHEMA)).collect()
    return {r["vendorid"]: r["expected_fare"] for r in found}


@pytest.fixture(scope="module")
def usual():
    draw = random.Random(5)
    pairs = [(draw.uniform(0, 12), draw.randint(1, 60)) for _ in range(600)]
    return [trip(i, miles, minutes, 3 + 2.5 * miles + 0.5 * minutes) for i, (miles, minutes) in enumerate(pairs)]


def test_prices_are_found_in_spite_of_wild_rows(spark, usual):
    wild = [trip(1000, 250_000.0, 9, 12.0), trip(1001, 2.0, 5, 1e9), trip(1002, float("inf"), 5, 10.0), trip(1003, 2.0, 5, -20.0)]
    wild += [trip(2000 + i, 4.0, 10, 90.0) for i in range(20)]
    found = fares(spark, usual + wild)
    assert len(found) == len(usual) + len(wild) and all(v == v and abs(v) < 1e8 for v in found.values())
    assert statistics.median(abs(found[r[0]] - r[4]) for r in usual) < 0.3
    assert found["2000"] == pytest.approx(18, abs=0.5)


def test_a_trips_own_fare_plays_no_part(spark, usual):
    before = fares(spark, usual + [usual[7]])
    changed = [(*r[:4], 777.0, 800.0) if r[0] == "7" else r for r in usual + [usual[7]]]
    assert fares(spark, changed)["7"] == before["7"]


def test_unusable_rows_are_left_out_and_small_tables_get_a_fare(spark, usual):
    odd = [trip(1, None, 5, 1.0), trip(2, 1.0, None, 1.0), trip(3, 1.0, -5, 1.0), trip(4, float("nan"), 5, 1.0), trip(5, 1.0, 5, None)]
    assert fares(spark, odd) == {}
    assert fares(spark, [*odd, usual[0]]) == {"0": 0.0}
