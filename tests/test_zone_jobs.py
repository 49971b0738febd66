"""Vehicle placement and the public release of trip starts, on made-up trips and against SQL."""

from __future__ import annotations

import datetime as dt
import random

from tests.conftest import compare_with_sql
from tierlake.plans import placement, privacy

DAY = dt.datetime(2023, 3, 1)


def test_placement_matches_sql(spark, sf_dir, duck):
    compare_with_sql(placement.morning_vehicle_placement(spark, sf_dir), duck, placement.MORNING_VEHICLE_PLACEMENT_SQL)


def test_release_matches_sql(spark, sf_dir, duck):
    compare_with_sql(privacy.public_trip_release(spark, sf_dir), duck, privacy.PUBLIC_TRIP_RELEASE_SQL)


def test_placement_serves_all_trips(spark):
    # Made-up trips between three zones; a plain simulation adds a vehicle whenever none stands in the zone.
    rng = random.Random(3)
    trips = []
    for _ in range(400):
        start = DAY + dt.timedelta(minutes=rng.randrange(1440))
        trips.append((start, start + dt.timedelta(minutes=rng.randrange(1, 90)), rng.randrange(3), rng.choice([0, 0, 1, 2])))
    needed, free = {}, []
    for start, end, here, there in sorted(trips):
        waiting = next((v for v in free if v[0] <= start and v[1] == here), None)
        if waiting:
            free.remove(waiting)
        else:
            needed[here] = needed.get(here, 0) + 1
        free.append((end, there))
    odd = [(DAY, None, 0, 1), (DAY, DAY, 0, 1), (DAY, DAY + dt.timedelta(hours=1), None, 1), (None, DAY, 0, 1)]
    schema = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, pu_location_id long, do_location_id long"
    found = placement.vehicles_needed(spark.createDataFrame(trips + odd, schema)).collect()
    assert {r.pu_location_id: r.vehicles_needed for r in found} == {z: needed.get(z, 0) for z in range(3)}
    assert sum(r.trips for r in found) == len(trips)


def test_release_falls_back_to_coarser_groups(spark):
    at = lambda zone, day, hour, n: [(zone, DAY + dt.timedelta(days=day, hours=hour, minutes=m)) for m in range(n)]
    trips = (at(1, 0, 8, 3) + at(1, 0, 9, 4)  # with zone 2, enough for the borough's day
             + at(2, 0, 8, 3) + at(2, 1, 8, 3) + at(1, 2, 8, 2)  # together enough for the borough's month
             + at(3, 0, 8, 3) + at(None, 0, 7, 2) + at(None, 0, 8, 1) + at(9, 0, 23, 1))
    schema = "pu_location_id long, tpep_pickup_datetime timestamp_ntz"
    zones = spark.createDataFrame([(1, "East"), (2, "East"), (3, None)], "location_id long, borough string")
    found = privacy.release_groups(spark.createDataFrame(trips, schema), zones, smallest=4).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (1, DAY + dt.timedelta(hours=9), 1, "East", 4),
        (3, DAY, None, "East", 6),
        (3, DAY, None, None, 7),
        (4, DAY, None, "East", 5),
    ], key=str)
