"""The named queries.  Each takes a session and the folder holding the input
tables (one Parquet file per table) and returns a DataFrame; jobs that write
tables do so under a fresh folder below the session's checkpoint folder and
return what they wrote, read back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions.stays import AS_WRITTEN, TIERED
from innsight.operators import bookings as B
from innsight.operators import addresses, demand, forecast, guests, nearest, vacancy
from innsight.operators import hotels as H
from innsight.operators import incremental as I
from innsight.operators import quality as Q
from innsight.plans import inputs
from innsight.session import new_workspace
from innsight.sources.tables import read_table, table_path
from innsight.streaming import city_weather
from innsight.streaming import weather_stream as WS

# Replays of the weather log in the named query start here.
LOG_REPLAY_START = dt.datetime(2017, 12, 1, tzinfo=dt.timezone.utc)
# How far behind the checkpoint the catch-up load reaches for late rows.
CATCH_UP_LOOKBACK = dt.timedelta(days=400)


# --- bookings: gaps, validity, reports ---------------------------------------

def booking_idle_days(spark: SparkSession, folder: str) -> DataFrame:
    """Every booking plus the days since its hotel's previous check-in."""
    return inputs.bookings_with_idle_days(spark, folder)


def valid_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings whose gap lies between 2 and 30 days."""
    return inputs.valid_bookings(spark, folder)


def invalid_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bookings whose gap lies outside 2 to 30 days."""
    return B.invalid_bookings(inputs.bookings_with_idle_days(spark, folder))


def bookings_with_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Valid bookings with their hotel's details."""
    return B.with_hotels(inputs.valid_bookings(spark, folder), read_table(spark, folder, "hotels"))


def bookings_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Valid bookings per hotel country."""
    return B.bookings_by_detail(B.bookings_per_hotel(inputs.valid_bookings(spark, folder)),
                                read_table(spark, folder, "hotels"), "country")


def bookings_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Valid bookings per hotel city."""
    return B.bookings_by_detail(B.bookings_per_hotel(inputs.valid_bookings(spark, folder)),
                                read_table(spark, folder, "hotels"), "city")


def bookings_by_check_in_year(spark: SparkSession, folder: str) -> DataFrame:
    """Valid bookings per check-in year."""
    return B.bookings_by_check_in_year(inputs.valid_bookings(spark, folder))


def stay_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid bookings' stay lengths with the as-written classes."""
    return B.stay_classes(inputs.valid_bookings(spark, folder), AS_WRITTEN)


def stay_classes_tiered(spark: SparkSession, folder: str) -> DataFrame:
    """Valid bookings' stay lengths with the tiered classes."""
    return B.stay_classes(inputs.valid_bookings(spark, folder), TIERED)


def stay_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid bookings per as-written stay class."""
    return B.stay_class_counts(stay_classes(spark, folder))


# --- hotels and weather --------------------------------------------------------

def invalid_hotel_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Hotels whose coordinates are NULL or contain NA."""
    return H.invalid_coordinates(read_table(spark, folder, "hotels"))


def strict_invalid_hotel_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Hotels whose coordinates are missing, unreadable or out of range."""
    return H.invalid_coordinates(read_table(spark, folder, "hotels"), strict=True)


def valid_hotel_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct hotels whose coordinates need no repair."""
    return H.valid_coordinates(read_table(spark, folder, "hotels"))


def geocoded_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Hotels needing repair with the geocoder's best coordinates."""
    bad = H.invalid_coordinates(read_table(spark, folder, "hotels"))
    return H.geocode(bad, read_table(spark, folder, "geocodes")).select(
        "id", "name", "country", "city", "address", "query", "lat", "lng")


def unresolved_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Hotels needing repair that the geocoder has no answer for."""
    bad = H.invalid_coordinates(read_table(spark, folder, "hotels"))
    return H.unresolved(bad, read_table(spark, folder, "geocodes"))


def conflicting_hotel_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct hotel rows sharing an id with another distinct row."""
    return H.conflicting_rows(read_table(spark, folder, "hotels"))


def weather_geohash(spark: SparkSession, folder: str) -> DataFrame:
    """Weather readings with a 5-character geohash."""
    return inputs.weather_with_geohash(spark, folder)


def weather_geohash_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Weather readings geohashed with NULL coordinates read as (0, 0)."""
    return inputs.weather_with_geohash(spark, folder, on_null="origin")


def hotel_weather_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired hotels paired with readings sharing a 3-character cell."""
    return inputs.hotel_weather_pairs(spark, folder)


def hotel_nearest_station(spark: SparkSession, folder: str) -> DataFrame:
    """The weather station nearest to each position of a repaired hotel."""
    return nearest.nearest_stations(inputs.repaired_hotels(spark, folder), read_table(spark, folder, "weather"))


def hotel_demand_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Stays, nights and the nearby temperature per hotel and month."""
    return demand.demand_by_month(read_table(spark, folder, "bookings"), inputs.repaired_hotels(spark, folder),
                                  inputs.weather_with_geohash(spark, folder))


def place_unlocated_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """The closest known address of each hotel that the repair leaves without a position."""
    return addresses.place_unlocated(inputs.repaired_hotels(spark, folder), read_table(spark, folder, "geocodes"))


def hotel_idle_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The spans of days on which each hotel has no guest."""
    return vacancy.idle_spans(read_table(spark, folder, "bookings"))


# --- bookings with warm weather -------------------------------------------------


def hotels_booked_together(spark: SparkSession, folder: str) -> DataFrame:
    """Every two hotels with guests in common, and how alike their guests are."""
    return guests.booked_together(read_table(spark, folder, "bookings"))


def forecast_hotel_nights(spark: SparkSession, folder: str) -> DataFrame:
    """The nights each hotel can expect on each of the next 90 days."""
    return forecast.forecast_nights(read_table(spark, folder, "bookings"))


# --- booking data quality -------------------------------------------------------

def bad_booking_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings whose check-in or check-out text is present but unreadable."""
    return Q.bad_dates(read_table(spark, folder, "bookings"))


def moved_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Booking ids held under more than one hotel."""
    return Q.moved_bookings(read_table(spark, folder, "bookings"))


def repeated_change_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Booking keys held by more than one row."""
    return Q.repeated_keys(read_table(spark, folder, "bookings"))


def booking_preview(spark: SparkSession, folder: str, rows: int = 20000) -> DataFrame:
    """An unordered sample of at most ``rows`` bookings for a quick look."""
    return read_table(spark, folder, "bookings").limit(rows)


def rejected_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings a load cannot take: NULL cursor or NULL key, with the reason."""
    return I.rejected(read_table(spark, folder, "bookings"))


# --- checkpoints and the incremental load ----------------------------------------

def _current_cursor(spark: SparkSession, folder: str) -> int:
    return I.checkpoint_micros(read_table(spark, folder, "load_checkpoints"), "bookings")


def checkpoint_current(spark: SparkSession, folder: str) -> DataFrame:
    """Each source's current checkpoint."""
    return I.current_checkpoints(read_table(spark, folder, "load_checkpoints"))


def changed_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings changed at or after the current bookings checkpoint."""
    return I.changed_since(read_table(spark, folder, "bookings"), _current_cursor(spark, folder))


def unchanged_target_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse rows whose key has no change since the checkpoint."""
    changes = I.changed_since(read_table(spark, folder, "bookings"), _current_cursor(spark, folder))
    return I.unchanged_rows(read_table(spark, folder, "booking_target"), changes)


def booking_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """All booking rows merged into the warehouse copy by (id, hotel_id)."""
    return I.upsert(read_table(spark, folder, "booking_target"), read_table(spark, folder, "bookings"))


def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each stage of the incremental booking load."""
    return I.load_row_counts(read_table(spark, folder, "bookings"),
                             read_table(spark, folder, "booking_target"),
                             _current_cursor(spark, folder))


def rebuild_target_from_history(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse table rebuilt by replaying every recorded load interval."""
    return I.rebuild_from_history(read_table(spark, folder, "bookings"),
                                  read_table(spark, folder, "load_checkpoints"))


# --- publishing ---------------------------------------------------------------------


# --- the weather message log --------------------------------------------------------


def weather_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse rows after the streaming ingest has consumed the log."""
    ws = new_workspace(spark, "weather_stream")
    return WS.run_to_end(spark, table_path(folder, "weather_messages"),
                         f"{ws}/warehouse/weather", f"{ws}/checkpoints/weather_stream")
