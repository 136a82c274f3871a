"""The physical plans the jobs rely on for scale."""

import pytest

from innsight.plans import queries
from tests.support import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "booking_idle_days", "bookings_by_country", "hotel_weather_pairs",
     "repeated_change_keys",
    "booking_upsert",
    "rebuild_target_from_history",
    "hotel_demand_by_month", "hotel_nearest_station",
])
def test_no_python_or_nested_loop_operators(spark, name):
    plan = plan_of(getattr(queries, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_cursor_filter_reaches_the_scan(spark):
    plan = plan_of(queries.changed_bookings(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(date_time), GreaterThanOrEqual(date_time," in plan


@pytest.mark.parametrize("name, part", [
    ("hotel_weather_pairs", "__salt"),
])
def test_joins_that_multiply_rows_are_split_within_a_key(spark, name, part):
    plan = plan_of(getattr(queries, name)(spark, data_dir("sf0.001")))
    assert any("Join" in line and line.count(part) >= 2 for line in plan.splitlines()), plan
