"""Hotels that share guests, as a basis for suggesting a guest's next hotel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.operators.demand import latest_versions
from innsight.operators.skew import LEFT, RIGHT, salted_join, side
from innsight.session import stored


def hotel_guests(bookings: DataFrame) -> DataFrame:
    """The distinct (user_id, hotel_id) of the latest versions of all bookings.

    A booking that moved counts for its newest hotel only; versions without a guest or
    a hotel are left out."""
    newest = latest_versions(bookings.select("id", "date_time", "user_id", "hotel_id"))
    return newest.where("user_id is not null and hotel_id is not null").select("user_id", "hotel_id").distinct()


def booked_together(bookings: DataFrame) -> DataFrame:
    """(hotel_id, other_hotel_id, shared_guests, similarity) for every two hotels with a
    guest in common, the smaller id first.

    ``similarity`` is the share of the guests of either hotel that know both.  A guest of
    h hotels adds h * (h - 1) / 2 pairs, so guests with a large share of all pairs are
    split over tasks, and each task sums up its pairs before they are shuffled.  The
    visits are stored first, since they are read for both sides and for the sizes."""
    visits = stored(hotel_guests(bookings), "hotel-guests")
    guests = visits.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("guests"))
    hotels = visits.groupBy(F.col("user_id").alias("key")).agg(F.count(F.lit(1)).alias("left_rows"))
    both = salted_join(visits, visits, "user_id", "user_id", extra=lambda a, b: side(a, "hotel_id") < side(b, "hotel_id"),
                       sizes=hotels.where("left_rows > 1").withColumn("right_rows", F.col("left_rows")))
    shared = (both.groupBy(side(LEFT, "hotel_id").alias("hotel_id"), side(RIGHT, "hotel_id").alias("other_hotel_id"))
              .agg(F.count(F.lit(1)).alias("shared_guests")))
    other = guests.select(F.col("hotel_id").alias("other_hotel_id"), F.col("guests").alias("other_guests"))
    either = F.col("guests") + F.col("other_guests") - F.col("shared_guests")
    return shared.join(guests, "hotel_id").join(other, "other_hotel_id").select(
        "hotel_id", "other_hotel_id", "shared_guests", (F.col("shared_guests") / either).alias("similarity"))
