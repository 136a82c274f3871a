"""Booking gaps, validity, hotel details and simple reports.

The gap rule: a booking is valid when the days since the same hotel's
previous check-in lie between 2 and 30.  The hotel's rows are ordered by
check-in (NULL first), then booking id, then ``date_time`` (NULL first); a row
with no previous row, or where either check-in is NULL, has a gap of 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.dates import parse_ymd
from innsight.functions.stays import AS_WRITTEN, stay_class

HOTEL_DETAIL_COLUMNS = ("name", "country", "city", "address", "latitude", "longitude")


def check_in(column: str = "srch_ci") -> Column:
    """The check-in date a booking's text names, or NULL."""
    return parse_ymd(F.col(column))


def stay_duration(check_in_col: str = "srch_ci", check_out_col: str = "srch_co") -> Column:
    """Nights from check-in to check-out; NULL when either date is unreadable."""
    return F.datediff(parse_ymd(F.col(check_out_col)), parse_ymd(F.col(check_in_col)))


def idle_days(bookings: DataFrame, hotel: str = "hotel_id", check_in_col: str = "srch_ci",
              booking_id: str = "id", cursor: str = "date_time",
              out: str = "idle_days") -> DataFrame:
    """``bookings`` plus ``out``: days since the same hotel's previous check-in.

    Equivalent to ``lag`` over a window per hotel, but without sorting a whole
    hotel in one task, which a hotel with a large share of all bookings would
    overwhelm.  Within a hotel the previous row of a check-in date's first row
    is the last row of the previous date, and every other row of the same date
    follows a row with that date, so its gap is 0.  The job therefore (1)
    reduces the bookings to one row per (hotel, check-in date) with the first
    row of that date, a partial aggregation; (2) runs ``lag`` over those
    rows, whose number per hotel is bounded by the calendar; and (3) joins
    the result back, where adaptive execution can split a hot hotel's rows.

    The input must be a deterministic relation (files or cached data): each
    row is tagged with ``monotonically_increasing_id`` on both sides of the
    join to pick exactly one first row among identical rows.
    """
    cols = bookings.columns
    tagged = (bookings
              .withColumn("__ci", check_in(check_in_col))
              .withColumn("__row", F.monotonically_increasing_id()))
    order_key = F.struct(
        F.col(booking_id), F.col(cursor).isNotNull(), F.col(cursor), F.col("__row"))
    firsts = (tagged.where(F.col("__ci").isNotNull())
              .groupBy(F.col(hotel).alias("__h"), F.col("__ci").alias("__d"))
              .agg(F.min(order_key).getField("__row").alias("__first")))
    by_hotel = Window.partitionBy("__h").orderBy("__d")
    gaps = firsts.withColumn(
        "__gap", F.coalesce(F.datediff("__d", F.lag("__d").over(by_hotel)), F.lit(0)))
    joined = tagged.join(
        gaps,
        (tagged[hotel].eqNullSafe(gaps["__h"])) & (tagged["__ci"] == gaps["__d"]),
        "left")
    idle = F.when(F.col("__row") == F.col("__first"), F.col("__gap")).otherwise(F.lit(0))
    return joined.select(*[F.col(c) for c in cols], idle.cast("int").alias(out))


def gap_is_valid(lo: int = 2, hi: int = 30, column: str = "idle_days") -> Column:
    return F.col(column).between(lo, hi)


def valid_bookings(with_idle: DataFrame, lo: int = 2, hi: int = 30) -> DataFrame:
    """Rows whose gap lies in [lo, hi]; repeats kept."""
    return with_idle.where(gap_is_valid(lo, hi))


def invalid_bookings(with_idle: DataFrame, lo: int = 2, hi: int = 30) -> DataFrame:
    """Rows whose gap lies outside [lo, hi], each distinct row once.

    Duplicates are merged as a set difference would merge them; the partial
    aggregation collapses copies before the shuffle.
    """
    return with_idle.where(~gap_is_valid(lo, hi)).distinct()


def distinct_hotels(hotels: DataFrame) -> DataFrame:
    return hotels.distinct()


def with_hotels(valid: DataFrame, hotels: DataFrame) -> DataFrame:
    """Valid bookings (``id`` renamed ``booking_id``) left-joined to every
    distinct hotel row with their ``hotel_id``; one row per match."""
    b = valid.withColumnRenamed("id", "booking_id")
    h = distinct_hotels(hotels).select(
        F.col("id").alias("__hid"), *[F.col(c) for c in HOTEL_DETAIL_COLUMNS])
    joined = b.join(h, b["hotel_id"] == h["__hid"], "left")
    return joined.select(*b.columns, *HOTEL_DETAIL_COLUMNS)


def bookings_by(df: DataFrame, column: str) -> DataFrame:
    """Row count per value of ``column``; NULL is one group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def bookings_per_hotel(valid: DataFrame) -> DataFrame:
    return valid.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("bookings"))


def bookings_by_detail(per_hotel: DataFrame, hotels: DataFrame, column: str) -> DataFrame:
    """Valid bookings per value of the hotel detail ``column``, from the counts
    per hotel: the same as counting the bookings joined to every distinct hotel
    row, without joining a single booking."""
    h = distinct_hotels(hotels).select(F.col("id").alias("__hid"), column)
    return (per_hotel.join(h, F.col("hotel_id") == F.col("__hid"), "left")
            .groupBy(column).agg(F.sum("bookings").alias("count")))


def stay_classes(valid: DataFrame, bands=AS_WRITTEN) -> DataFrame:
    """``booking_id``, ``hotel_id``, ``stay_duration`` and its class."""
    nights = stay_duration()
    return valid.select(
        F.col("id").alias("booking_id"), "hotel_id",
        nights.alias("stay_duration"),
        stay_class(nights, bands).alias("cust_preference"))


def stay_class_counts(classes: DataFrame) -> DataFrame:
    return classes.groupBy("cust_preference").agg(F.count(F.lit(1)).alias("bookings"))


def flag_children(df: DataFrame, column: str = "srch_children_cnt",
                  out: str = "with_children") -> DataFrame:
    """``Yes`` when the count is above 0, else ``No`` (NULL included)."""
    return df.withColumn(
        out, F.when(F.col(column) > 0, F.lit("Yes")).otherwise(F.lit("No")))


def bookings_by_check_in_year(valid: DataFrame) -> DataFrame:
    """Valid bookings per check-in year (``year_srch_ci``), the partitions of
    the published valid-bookings table; a partial aggregation."""
    year = F.year(check_in()).cast("int").alias("year_srch_ci")
    return valid.groupBy(year).agg(F.count(F.lit(1)).alias("bookings"))
