"""Nights that hotels can expect, from bookings held and bookings usually still to come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.operators.demand import current_stays

#: Days to forecast, and past days from which late bookings are learnt.
AHEAD_DAYS = 90
LEARN_DAYS = 365


def utc_date(time: str) -> Column:
    """The date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def forecast_nights(bookings: DataFrame) -> DataFrame:
    """(hotel_id, stay_date, booked, pickup, forecast_nights) for the AHEAD_DAYS days after
    the last change of any booking, for every hotel with a night in the LEARN_DAYS before
    or later.

    ``booked`` counts the nights already sold.  ``pickup`` is what a day usually gains from
    now on: the yearly mean of nights that were booked fewer days ahead than the day is
    away.  Nights are counted by hotel and day, or by hotel and days ahead, before anything
    is put in order, so a hotel leaves at most 2 * AHEAD_DAYS + 1 rows."""
    first = (bookings.groupBy("id").agg(F.min("date_time").alias("first_time")).where("first_time is not null")
             .select("id", utc_date("first_time").alias("booked_on")))
    today = bookings.select(F.max("date_time").alias("last_time")).select(utc_date("last_time").alias("today"))
    night = F.explode(F.sequence("check_in", F.date_sub("check_out", 1)))
    nights = (current_stays(bookings).join(first, "id").join(F.broadcast(today))  # one row
              .select("hotel_id", "booked_on", "today", night.alias("night"))
              .withColumn("away", F.datediff("night", "today")).where(F.col("away") > -LEARN_DAYS))
    # Nights after today count on their day; earlier ones on all days farther away than they were booked ahead.
    past = F.col("away") <= 0
    ahead = F.greatest(F.datediff("night", "booked_on") + 1, F.lit(1))
    at = F.least(F.when(past, ahead).otherwise(F.col("away")), F.lit(AHEAD_DAYS + 1))
    counts = nights.groupBy("hotel_id", "today", past.alias("past"), at.alias("at")).agg(F.count(F.lit(1)).alias("n"))
    held = counts.groupBy("hotel_id", "today").agg(F.collect_list(F.struct("past", "at", "n")).alias("held"))
    days = held.select("*", F.explode(F.sequence(F.lit(1), F.lit(AHEAD_DAYS))).alias("k"))
    total = lambda keep: F.aggregate(F.filter("held", keep), F.lit(0).cast("long"), lambda sum_, x: sum_ + x.n)
    booked = total(lambda x: ~x.past & (x["at"] == F.col("k")))
    pickup = total(lambda x: x.past & (x["at"] <= F.col("k"))) / F.lit(float(LEARN_DAYS))
    return (days.select("hotel_id", F.date_add("today", F.col("k")).alias("stay_date"), booked.alias("booked"), pickup.alias("pickup"))
            .withColumn("forecast_nights", F.col("booked") + F.col("pickup")))
