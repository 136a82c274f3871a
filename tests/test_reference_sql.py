"""Every named query against its reference SQL, run by DuckDB on the same
tables."""

import pytest

from innsight.plans import queries
from innsight.plans.reference import reference_names, reference_sql
from tests.support import assert_same_rows, data_dir

NAMES = [n for n in reference_names() if hasattr(queries, n)]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name):
    folder = data_dir("sf0.001")
    assert_same_rows(getattr(queries, name)(spark, folder), reference_sql(name), folder)


@pytest.mark.parametrize("name", ["changed_bookings", "rebuild_target_from_history",
                                  ])
def test_time_cursors_do_not_depend_on_the_session_time_zone(spark, name):
    folder = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_rows(getattr(queries, name)(spark, folder), reference_sql(name), folder)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", ["booking_idle_days",
                                  "strict_invalid_hotel_coordinates", "bad_booking_dates"])
def test_text_parsing_does_not_depend_on_ansi_mode(spark, odd, name):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        folder = data_dir("sf0.001") if name == "booking_idle_days" else odd
        assert_same_rows(getattr(queries, name)(spark, folder), reference_sql(name), folder)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
