"""Monthly demand, nearest stations and daily city weather on small made-up rows."""

import datetime as dt
import json
import math
import random

from innsight.operators import demand, nearest
from innsight.plans import queries
from innsight.sources.tables import read_table

BOOKING = "id long, date_time timestamp, srch_ci string, srch_co string, hotel_id long, user_id long"


def test_a_stay_counts_in_each_month_with_a_night(spark):
    at = lambda day: dt.datetime(2017, 1, day, tzinfo=dt.timezone.utc)
    rows = [(1, None, "2017-01-01", "2017-01-05", 7, 1), (1, at(2), "2017-01-30", "2017-02-03", 7, 1),
            (1, at(2), "2017-01-30", "2017-02-03", 7, 1),  # an equal row
            (2, at(1), "2017-01-31", "2017-02-01", 7, 1), (2, at(1), "2017-01-31", "2017-02-01", 7, 2),  # a tie
            (3, None, "2017-03-01", "2017-03-30", 8, 1), (4, at(1), "2017-03-01", "2017-03-31", 8, 1),
            (5, at(1), "2017-03-02", "2017-03-02", 8, 1), (6, at(1), "junk", "2017-03-02", 8, 1),
            (7, at(1), "2017-03-01", "2017-03-02", None, 1)]
    hotels = spark.createDataFrame([(7, "u33db"), (7, "u33dc"), (9, "u33db"), (8, None)], "id long, geohash string")
    readings = spark.createDataFrame(
        [("u33zz", "2017-01-09", 1.0, 1), ("u33zz", "2017-01-09", 1.0, 1), ("u33aa", "2017-1-10", 4.0, 1),
         ("u33aa", "junk", 9.0, 1), ("u33aa", "2017-01-11", None, 1), (None, "2017-01-11", 9.0, 1)],
        "geohash_weather string, wthr_date string, avg_tmpr_c double, year int")
    got = demand.demand_by_month(spark.createDataFrame(rows, BOOKING), hotels, readings).collect()
    month = lambda m: dt.date(2017, m, 1)
    assert {tuple(r) for r in got} == {(7, month(1), 3, 4, 2.5), (7, month(2), 1, 2, None), (8, month(3), 1, 29, None),
                                       (9, month(1), 0, 0, 2.5)}


def distance(a, b):
    """Great-circle distance in kilometres by the haversine formula."""
    la, lo, lb, lp = map(math.radians, (*a, *b))
    h = math.sin((lb - la) / 2)**2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2)**2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_no_station_is_nearer(spark):
    rng = random.Random(21)
    anywhere = lambda: (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180))
    city = lambda: (50 + rng.gauss(0, 0.05), 8 + rng.gauss(0, 0.05))
    border = [(89.99, 10.0), (89.9, -170.0), (-90.0, 0.0), (0.0, 180.0), (0.001, -179.999), (10.0, 179.99), (10.0, -179.98)]
    schema = "lat double, lng double"
    for stations in ([city() for _ in range(60)], [anywhere() for _ in range(60)] + border[1::2], [(1.0, 2.0)]):
        points = [city() for _ in range(60)] + [anywhere() for _ in range(60)] + border
        bad = [(None, 1.0), (91.0, 1.0), (float("nan"), 1.0), (1.0, 181.0)]
        hotels = spark.createDataFrame([(i, *p) for i, p in enumerate(points + bad)] + [(0, *points[0]), (0, *points[1])],
                                       "id long, latitude double, longitude double")
        got = nearest.nearest_stations(hotels, spark.createDataFrame(stations + stations[:3] + bad, schema)).collect()
        assert len(got) == len(points) + 1
        for r in got:
            here = (r.latitude, r.longitude)
            assert abs(r.distance_km - min(distance(here, s) for s in stations)) < 1e-3
            assert abs(r.distance_km - distance(here, (r.station_lat, r.station_lng))) < 1e-3
    assert nearest.nearest_stations(hotels, spark.createDataFrame([], schema)).count() == 0
