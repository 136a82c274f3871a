"""Small hand-made inputs that pin each rule of the operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from innsight.functions.geohash import geohash
from innsight.functions.stays import AS_WRITTEN, TIERED, stay_class
from innsight.operators import bookings as B
from innsight.operators import hotels as H
from innsight.operators import incremental as I

BOOKING_SCHEMA = ("id bigint, hotel_id bigint, date_time timestamp, srch_ci string, "
                  "srch_co string, srch_children_cnt int")
HOTEL_SCHEMA = ("id bigint, name string, country string, city string, address string, "
                "latitude string, longitude string")
UTC = dt.timezone.utc


def ts(day):
    return dt.datetime(2017, 1, day, tzinfo=UTC)


def test_upsert_replaces_whole_rows_by_key(spark):
    target = spark.createDataFrame(
        [(1, 10, ts(1), "old", None, 0), (2, 10, ts(1), "old", None, 0)], BOOKING_SCHEMA)
    changes = spark.createDataFrame(
        [(1, 10, ts(2), "new", None, 0), (2, 11, ts(2), "new", None, 0)], BOOKING_SCHEMA)
    got = sorted((r.id, r.hotel_id, r.srch_ci) for r in I.upsert(target, changes).collect())
    assert got == [(1, 10, "new"), (2, 10, "old"), (2, 11, "new")]


def test_upsert_keeps_repeated_changes_and_null_key_targets(spark):
    target = spark.createDataFrame(
        [(1, None, ts(1), "t", None, 0), (3, 30, ts(1), "t", None, 0)], BOOKING_SCHEMA)
    changes = spark.createDataFrame(
        [(3, 30, ts(2), "a", None, 0), (3, 30, ts(2), "a", None, 0),
         (4, None, ts(2), "n", None, 0)], BOOKING_SCHEMA)
    got = sorted((r.id, r.hotel_id, r.srch_ci) for r in I.upsert(target, changes).collect())
    assert got == [(1, None, "t"), (3, 30, "a"), (3, 30, "a")]


def test_cursor_takes_rows_at_and_after_the_checkpoint(spark):
    df = spark.createDataFrame(
        [(1, 1, dt.datetime(2017, 1, 1, 23, 59, 59, tzinfo=UTC), None, None, 0),
         (2, 1, ts(2), None, None, 0), (3, 1, ts(3), None, None, 0),
         (4, 1, None, None, None, 0)], BOOKING_SCHEMA)
    since = int((ts(2) - dt.datetime(1970, 1, 1, tzinfo=UTC)) / dt.timedelta(microseconds=1))
    assert sorted(r.id for r in I.changed_since(df, since).collect()) == [2, 3]


@pytest.mark.parametrize("lat,lng,lenient,strict", [
    (None, "1.0", True, True), ("NA", "1.0", True, True), ("1.0", "xNAx", True, True),
    ("N/A", "1.0", False, True), ("NaN", "1.0", False, True), ("999", "1.0", False, True),
    (" 45.1", "10", False, False), ("na", "1.0", False, True),
])
def test_coordinate_rules(spark, lat, lng, lenient, strict):
    df = spark.createDataFrame([(1, "n", "c", "x", "a", lat, lng)], HOTEL_SCHEMA)
    assert H.invalid_coordinates(df).count() == int(lenient)
    assert H.invalid_coordinates(df, strict=True).count() == int(strict)


def test_geocoding_takes_best_rank_and_keeps_unresolved(spark):
    hotels = spark.createDataFrame(
        [(1, "A", "US", "X", "1 St", "NA", "10.0"), (2, "B", None, "Y", "2 St", None, None),
         (3, "C", "US", "Z", "3 St", "1.0", "2.0")], HOTEL_SCHEMA)
    answers = spark.createDataFrame(
        [("A,1 St,X,US", 2, 5.0, 6.0), ("A,1 St,X,US", 1, 7.0, 8.0),
         ("A,1 St,X,US", 1, 3.0, 9.0)], "query string, result_rank int, lat double, lng double")
    fixed = {r.id: (r.latitude, r.longitude) for r in H.repair(hotels, answers).collect()}
    assert fixed == {1: (3.0, 9.0), 2: (None, None), 3: (1.0, 2.0)}
    # A NULL address part is sent as empty text.
    assert [r.query for r in H.unresolved(H.invalid_coordinates(hotels), answers).collect()] == ["B,2 St,Y,"]


def test_repair_unions_by_name_whatever_the_column_order(spark):
    hotels = spark.createDataFrame(
        [("1.5", "2.5", 1, "A", "US", "X", "1 St")],
        "latitude string, longitude string, id bigint, name string, country string, "
        "city string, address string")
    answers = spark.createDataFrame([], "query string, result_rank int, lat double, lng double")
    row = H.repair(hotels, answers).first()
    assert (row.id, row.latitude, row.longitude) == (1, 1.5, 2.5)


@pytest.mark.parametrize("lat,lng,expected", [
    (42.6, -5.6, "ezs42"), (57.64911, 10.40744, "u4pru"), (0.0, 0.0, "s0000"),
    (90.0, 180.0, "zzzzz"), (-90.0, -180.0, "00000"), (44.9999999, 10.0, "u0p05"),
    (None, 10.0, None), (float("nan"), 1.0, None), (91.0, 1.0, None), (1.0, -180.5, None),
])
def test_geohash_examples(spark, lat, lng, expected):
    df = spark.createDataFrame([(lat, lng)], "lat double, lng double")
    assert df.select(geohash(F.col("lat"), F.col("lng"))).first()[0] == expected


def test_geohash_without_float_narrowing_and_origin_rule(spark):
    df = spark.createDataFrame([(44.9999999, 10.0), (None, 10.0)], "lat double, lng double")
    exact = [r[0] for r in df.select(geohash(F.col("lat"), F.col("lng"), narrow_to_float=False)).collect()]
    origin = [r[0] for r in df.select(geohash(F.col("lat"), F.col("lng"), on_null="origin")).collect()]
    assert exact == ["spzpg", None]
    assert origin == ["u0p05", "s0000"]


def test_idle_days_follow_check_ins(spark):
    days = [None, 0, 1, 3, 3, 33, 64]
    base = dt.date(2017, 1, 1)
    rows = [(i, 7, ts(1), None if d is None else str(base + dt.timedelta(days=d)), None, 0)
            for i, d in enumerate(days)]
    df = spark.createDataFrame(rows, BOOKING_SCHEMA)
    got = [r.idle_days for r in B.idle_days(df).orderBy("id").collect()]
    assert got == [0, 0, 1, 2, 0, 30, 31]
    assert sorted(r.id for r in B.valid_bookings(B.idle_days(df)).collect()) == [3, 5]


def test_identical_bookings_give_one_invalid_row(spark):
    df = spark.createDataFrame([(1, 5, ts(1), "2017-01-05", None, 0)] * 2, BOOKING_SCHEMA)
    idle = B.idle_days(df)
    assert B.valid_bookings(idle).count() == 0
    assert B.invalid_bookings(idle).count() == 1


def test_unreadable_check_in_is_null(spark):
    df = spark.createDataFrame(
        [(1, 5, ts(1), "junk", None, 0), (2, 5, ts(1), "2017-01-05", None, 0),
         (3, 5, ts(1), "2017-02-30", None, 0), (4, 5, ts(1), " 2017-01-20", None, 0)],
        BOOKING_SCHEMA)
    got = {r.id: r.idle_days for r in B.idle_days(df).collect()}
    assert got == {1: 0, 2: 0, 3: 0, 4: 15}


@pytest.mark.parametrize("nights,as_written,tiered", [
    (None, "Erroneous data", "Erroneous data"), (-1, "Erroneous data", "Erroneous data"),
    (0, "Erroneous data", "Erroneous data"), (30, "Erroneous data", "Erroneous data"),
    (1, "Short Stay", "Short Stay"), (2, "Standard Stay", "Standard Stay"),
    (7, "Standard Stay", "Standard Stay"), (8, "Standard Stay", "Standard Extended Stay"),
    (14, "Standard Stay", "Standard Extended Stay"), (15, "Standard Stay", "Long Stay"),
    (29, "Standard Stay", "Long Stay"),
])
def test_stay_classes(spark, nights, as_written, tiered):
    df = spark.createDataFrame([(nights,)], "n int")
    row = df.select(stay_class(F.col("n"), AS_WRITTEN), stay_class(F.col("n"), TIERED)).first()
    assert (row[0], row[1]) == (as_written, tiered)


def test_grouping_merges_city_names_and_keeps_null(spark):
    rows = spark.createDataFrame([("Paris", "FR"), ("Paris", "US"), (None, None)],
                                 "city string, country string")
    got = {r.city: r["count"] for r in B.bookings_by(rows, "city").collect()}
    assert got == {"Paris": 2, None: 1}


def test_children_flag(spark):
    df = spark.createDataFrame([(None,), (0,), (1,)], "srch_children_cnt int")
    assert [r.with_children for r in B.flag_children(df).collect()] == ["No", "No", "Yes"]


def test_sql_over_named_frames_and_stage_counts(spark):
    from innsight.sources.views import sql
    b = spark.createDataFrame([(1, 5), (2, 5), (3, None)], "id bigint, hotel_id bigint")
    got = sql(spark, "SELECT hotel_id, count(*) AS n FROM b GROUP BY hotel_id", b=b).collect()
    assert sorted((r.hotel_id or 0, r.n) for r in got) == [(0, 1), (5, 2)]
    counts = {r.stage: r.rows for r in I.row_counts(all=b, keyed=b.where("hotel_id IS NOT NULL")).collect()}
    assert counts == {"all": 3, "keyed": 2}


def test_rebuild_keeps_the_rows_of_each_keys_latest_load(spark):
    import datetime as dt
    at = lambda day, hour=0: dt.datetime(2017, 1, day, hour, tzinfo=dt.timezone.utc)
    old = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame(
        [("bookings", old), ("bookings", at(3, 6)), ("bookings", at(3, 18)), ("bookings", at(3, 18)),
         ("bookings", None), ("hotels", at(9))], "tablename string, start_time timestamp")
    rows = [(1, 1, at(1)), (1, 1, at(2)),  # one load: both stay
            (2, 1, at(3, 5)), (2, 1, at(3, 7)),  # the later load replaces the earlier
            (3, 1, at(3, 17)), (3, 1, at(3, 18)), (3, 1, at(20)), (3, 1, at(20)),
            (4, 1, None), (None, 1, at(1)), (5, 1, dt.datetime(1899, 12, 31, tzinfo=dt.timezone.utc))]
    source = spark.createDataFrame(rows, "id long, hotel_id long, date_time timestamp")
    kept = I.rebuild_from_history(source, log).selectExpr("id", "cast(date_time as string) t").collect()
    assert sorted(tuple(r) for r in kept) == [
        (1, "2017-01-01 00:00:00"), (1, "2017-01-02 00:00:00"), (2, "2017-01-03 07:00:00"),
        (3, "2017-01-03 18:00:00"), (3, "2017-01-20 00:00:00"), (3, "2017-01-20 00:00:00")]
    assert I.rebuild_from_history(source, log.where("tablename = 'hotels'")).count() == 0
