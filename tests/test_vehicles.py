"""Empty vehicle moves on trips drawn at random for the test, against the largest matching found by augmenting paths."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tripmart.operators.vehicles import empty_vehicle_moves

DDL = "taxi_type string, trip_id string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id long, dropoff_location_id long"
START = dt.datetime(2024, 3, 9, 20)


def largest_matching(ends: list, starts: list, wait: dt.timedelta) -> int:
    taken: dict[int, int] = {}

    def place(end: int, seen: set) -> bool:
        for i, at in enumerate(starts):
            if ends[end] <= at <= ends[end] + wait and i not in seen:
                seen.add(i)
                if i not in taken or place(taken[i], seen):
                    taken[i] = end
                    return True
        return False

    return sum(place(i, set()) for i in range(len(ends)))


def expected(trips: set, wait: dt.timedelta) -> set:
    found = set()
    for service in {t[0] for t in trips}:
        own = [t for t in trips if t[0] == service]
        for zone in {z for t in own for z in t[4:]} - {None}:
            ends, starts = [t[3] for t in own if t[5] == zone], [t[2] for t in own if t[4] == zone]
            reused = largest_matching(ends, starts, wait)
            found.add((service, zone, len(ends), len(starts), reused, len(ends) - reused, len(starts) - reused))
    return found


@pytest.mark.parametrize("wait", [dt.timedelta(minutes=30), dt.timedelta(0), dt.timedelta(hours=3)])
def test_as_many_trips_as_possible_get_a_waiting_vehicle(spark, wait):
    draw = random.Random(5)
    trips = set()
    for i in range(500):
        # Whole five minutes make many events fall together, also on the borders of hours and days.
        start = START + dt.timedelta(minutes=5 * draw.randrange(100))
        end = start + dt.timedelta(minutes=5 * draw.randint(1, 12), microseconds=draw.choice([0, 0, 1]))
        trips.add((draw.choice(["yellow", "yellow", "green"]), str(i), start, end, draw.choice([1, 1, 2, 3, None]), draw.choice([1, 2, 2, 4, None])))
    rows = list(trips) + list(trips)[:50]  # repeated rows change nothing
    found = empty_vehicle_moves(spark.createDataFrame(rows, DDL), wait)
    assert {tuple(r) for r in found.collect()} == expected(trips, wait)


def test_no_trips(spark):
    assert empty_vehicle_moves(spark.createDataFrame([], DDL)).count() == 0
