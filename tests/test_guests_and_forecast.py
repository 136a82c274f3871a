"""Shared guests and expected nights against plain loops."""

import datetime as dt
import random
from itertools import combinations

import pytest

from innsight.operators import forecast, guests


def test_shared_guests_equal_those_of_all_pairs(spark):
    rng = random.Random(6)
    visits = [(rng.randint(1, 40), rng.randint(1, 12)) for _ in range(150)]
    visits += [(99, hotel) for hotel in range(1, 60)]  # one guest with most of the pairs
    time = dt.datetime(2017, 1, 1)
    rows = [(i, time, user, hotel) for i, (user, hotel) in enumerate(visits)]
    moved = [(0, time - dt.timedelta(1), 1, 70), (1, None, 2, 71)]  # older versions don't count
    table = spark.createDataFrame(rows + rows[:9] + moved + [(900, time, None, 1), (901, time, 1, None)],
                                  "id long, date_time timestamp, user_id long, hotel_id long")
    known = {hotel: {u for u, h in visits if h == hotel} for _, hotel in visits}
    want = {(a, b): (len(known[a] & known[b]), len(known[a] & known[b]) / len(known[a] | known[b]))
            for a, b in combinations(sorted(known), 2) if known[a] & known[b]}
    got = guests.booked_together(table).collect()
    assert len(got) == len(want)
    assert {(r.hotel_id, r.other_hotel_id): (r.shared_guests, pytest.approx(r.similarity)) for r in got} == want


def test_expected_nights_equal_those_of_plain_loops(spark):
    rng, today = random.Random(7), dt.date(2017, 6, 1)
    rows = []
    for i in range(200):
        check_in = today + dt.timedelta(rng.randint(-420, 100))
        booked = min(today, check_in + dt.timedelta(rng.randint(-120, 3)))  # some are entered after the stay began
        rows.append((i, dt.datetime.combine(booked, dt.time(23, 59)), rng.randint(1, 3), str(check_in), str(check_in + dt.timedelta(rng.randint(0, 31)))))
    rows.append((900, dt.datetime.combine(today, dt.time(1)), None, "x", None))
    table = spark.createDataFrame(rows + rows[:5], "id long, date_time timestamp, hotel_id long, srch_ci string, srch_co string")
    nights = []  # hotel, days from today, days booked ahead
    for _, time, hotel, first, last in rows[:-1]:
        first, last = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
        if 1 <= (last - first).days <= 29:
            days = [first + dt.timedelta(d) for d in range((last - first).days)]
            nights += [(hotel, (d - today).days, (d - time.date()).days) for d in days]
    got = forecast.forecast_nights(table).collect()
    assert len(got) == 3 * 90
    for r in got:
        k = (r.stay_date - today).days
        assert r.booked == sum(h == r.hotel_id and away == k for h, away, _ in nights)
        assert r.pickup * 365 == pytest.approx(sum(h == r.hotel_id and -364 <= away <= 0 and ahead < k for h, away, ahead in nights))
        assert r.forecast_nights == pytest.approx(r.booked + r.pickup)
