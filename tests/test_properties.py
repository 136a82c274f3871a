"""Laws checked on generated inputs against brute-force versions."""

import datetime as dt
import struct

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from innsight.functions.geohash import BASE32, geohash
from innsight.operators import bookings as B
from innsight.operators import incremental as I

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def to_float32(v):
    return struct.unpack("f", struct.pack("f", v))[0]


def bisect_geohash(lat, lng, precision):
    """The textbook encoder: halve each range, longitude first."""
    lat, lng = to_float32(lat), to_float32(lng)
    lat_lo, lat_hi, lng_lo, lng_hi = -90.0, 90.0, -180.0, 180.0
    bits = []
    for i in range(5 * precision):
        if i % 2 == 0:
            mid = (lng_lo + lng_hi) / 2
            bits.append(lng >= mid)
            lng_lo, lng_hi = (mid, lng_hi) if lng >= mid else (lng_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bits.append(lat >= mid)
            lat_lo, lat_hi = (mid, lat_hi) if lat >= mid else (lat_lo, mid)
    return "".join(BASE32[int("".join("1" if b else "0" for b in bits[i:i + 5]), 2)]
                   for i in range(0, len(bits), 5))


points = st.lists(st.tuples(st.floats(-90, 90), st.floats(-180, 180)), min_size=1, max_size=40)


@SETTINGS
@given(points)
def test_geohash_matches_bisection_and_nests(spark, pts):
    df = spark.createDataFrame(pts, "lat double, lng double")
    rows = df.select("lat", "lng", *[geohash(F.col("lat"), F.col("lng"), p).alias(f"g{p}")
                                     for p in (3, 5, 7)]).collect()
    for r in rows:
        assert r.g5 == bisect_geohash(r.lat, r.lng, 5)
        assert r.g5.startswith(r.g3) and r.g7.startswith(r.g5)


def brute_idle_days(rows):
    """Per hotel, sort and take the previous row's check-in."""
    def key(r):
        ci = r[2]
        return (ci is not None, ci or dt.date.min, r[0], r[3] is not None, r[3] or dt.datetime.min)
    out = []
    for hotel in {r[1] for r in rows}:
        group = sorted([r for r in rows if r[1] == hotel], key=key)
        prev = None
        for i, r in enumerate(group):
            gap = (r[2] - prev).days if i and r[2] is not None and prev is not None else 0
            out.append((r[0], r[1], r[2], gap))
            prev = r[2]
    return sorted(out, key=repr)


bookings = st.lists(st.tuples(st.integers(1, 8), st.one_of(st.none(), st.integers(1, 3)),
                              st.one_of(st.none(), st.integers(0, 60))), min_size=1, max_size=60)


@SETTINGS
@given(bookings)
def test_idle_days_equal_a_sorted_lag(spark, rows):
    base = dt.date(2017, 1, 1)
    # Distinct ids per hotel keep the ordering total, so the answer is unique.
    seen, data = set(), []
    for bid, hotel, day in rows:
        if (bid, hotel) in seen:
            continue
        seen.add((bid, hotel))
        data.append((bid, hotel, None if day is None else base + dt.timedelta(days=day), None))
    df = spark.createDataFrame(
        [(b, h, None if d is None else d.isoformat(), t) for b, h, d, t in data],
        "id bigint, hotel_id bigint, srch_ci string, date_time timestamp")
    got = sorted(((r.id, r.hotel_id, None if r.srch_ci is None else dt.date.fromisoformat(r.srch_ci),
                   r.idle_days) for r in B.idle_days(df).collect()), key=repr)
    assert got == brute_idle_days(data)
    valid = B.valid_bookings(B.idle_days(df))
    invalid = B.invalid_bookings(B.idle_days(df))
    assert valid.join(invalid, valid.columns, "inner").count() == 0


changes = st.lists(st.tuples(st.integers(1, 6), st.one_of(st.none(), st.integers(1, 3)),
                             st.integers(0, 9)), max_size=30)


@SETTINGS
@given(changes, changes)
def test_upsert_is_idempotent(spark, target_rows, change_rows):
    schema = "id bigint, hotel_id bigint, v int"
    target = spark.createDataFrame(target_rows, schema)
    ch = spark.createDataFrame(change_rows, schema)
    once = I.upsert(target, ch)
    twice = I.upsert(once, ch)
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)
    keys = {(i, h) for i, h, _ in change_rows if h is not None}
    survivors = I.unchanged_rows(target, ch).collect()
    assert not any((r.id, r.hotel_id) in keys for r in survivors)


readings = st.lists(st.tuples(
    st.one_of(st.none(), st.floats(-180, 180)), st.one_of(st.none(), st.floats(-90, 90)),
    st.one_of(st.none(), st.floats(-1e6, 1e6)), st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False)),
    st.one_of(st.none(), st.text(max_size=12)), st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
    st.one_of(st.none(), st.integers(1, 12)), st.one_of(st.none(), st.integers(1, 31))), min_size=1, max_size=30)
