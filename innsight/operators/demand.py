"""Monthly demand of each hotel beside the temperature near it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.dates import parse_ymd

#: Nights of the stays that count.
MIN_NIGHTS, MAX_NIGHTS = 1, 29


def latest_versions(bookings: DataFrame, key: str = "id", cursor: str = "date_time") -> DataFrame:
    """Per ``key`` the distinct rows with its largest cursor; NULL is the earliest."""
    newest = bookings.groupBy(F.col(key).alias("__id")).agg(F.max(cursor).alias("__newest"))
    return (bookings.join(newest, (F.col(key) == F.col("__id")) & F.col(cursor).eqNullSafe(F.col("__newest")))
            .select(bookings.columns).distinct())


def current_stays(bookings: DataFrame) -> DataFrame:
    """(id, hotel_id, check_in, check_out) of the latest versions of all bookings with a
    hotel and 1 to 29 nights."""
    check_in, check_out = parse_ymd(F.col("srch_ci")), parse_ymd(F.col("srch_co"))
    return (latest_versions(bookings).select("id", "hotel_id", check_in.alias("check_in"), check_out.alias("check_out"))
            .where(F.col("hotel_id").isNotNull() & F.datediff("check_out", "check_in").between(MIN_NIGHTS, MAX_NIGHTS)))


def nights_by_month(stays: DataFrame) -> DataFrame:
    """(hotel_id, month, stays, nights): a stay counts in every month in which it has a night."""
    months = F.sequence(F.trunc("check_in", "month"), F.trunc(F.date_sub("check_out", 1), "month"), F.expr("interval 1 month"))
    nights = F.datediff(F.least("check_out", F.add_months("month", 1)), F.greatest("check_in", "month"))
    return (stays.withColumn("month", F.explode(months)).groupBy("hotel_id", "month")
            .agg(F.count(F.lit(1)).alias("stays"), F.sum(nights).alias("nights")))


def temperature_by_month(hotels: DataFrame, readings: DataFrame, min_precision: int = 3) -> DataFrame:
    """(hotel_id, month, avg_tmpr_c) over the distinct readings in the hotel's cells.

    Readings are summed up per cell and month before they meet the hotels, so no
    hotel-reading pair is built."""
    cell = lambda column: F.substring(column, 1, min_precision).alias("__cell")
    monthly = (readings.where("avg_tmpr_c is not null and geohash_weather is not null").distinct()
               .groupBy(cell("geohash_weather"), F.trunc(parse_ymd(F.col("wthr_date")), "month").alias("month"))
               .agg(F.sum("avg_tmpr_c").alias("__sum"), F.count(F.lit(1)).alias("__n")).where("month is not null"))
    cells = hotels.select(F.col("id").alias("hotel_id"), cell("geohash")).distinct()
    return (cells.join(monthly, "__cell").groupBy("hotel_id", "month")
            .agg((F.sum("__sum") / F.sum("__n")).alias("avg_tmpr_c")))


def demand_by_month(bookings: DataFrame, hotels: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per hotel id and month with a booked night or a reading nearby.

    ``bookings`` may hold several versions of a booking, of which the latest
    counts; ``hotels`` are repaired and ``readings`` geohashed."""
    booked = nights_by_month(current_stays(bookings))
    both = booked.join(temperature_by_month(hotels, readings), ["hotel_id", "month"], "full")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return both.select("hotel_id", "month", number("stays"), number("nights"), "avg_tmpr_c")
