"""Days on which a hotel has no guest at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.operators.demand import current_stays


def idle_spans(bookings: DataFrame) -> DataFrame:
    """(hotel_id, first_day, last_day, days) for every unbroken run of days without a
    night between two nights of a hotel.

    Stays may overlap or hold one another, so a gap opens only behind the latest
    check-out so far.  A hotel's stays are first reduced to the latest check-out for
    each check-in date.  That spreads the stays of a busy hotel over tasks, and leaves
    no more rows to put in order than the calendar has days."""
    by_day = current_stays(bookings).groupBy("hotel_id", "check_in").agg(F.max("check_out").alias("check_out"))
    earlier = Window.partitionBy("hotel_id").orderBy("check_in").rowsBetween(Window.unboundedPreceding, -1)
    gaps = by_day.withColumn("first_day", F.max("check_out").over(earlier)).where(F.col("first_day") < F.col("check_in"))
    return gaps.select("hotel_id", "first_day", F.date_sub("check_in", 1).alias("last_day"), F.datediff("check_in", "first_day").alias("days"))
