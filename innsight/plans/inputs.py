"""Derived inputs shared by several queries, each built from the tables in
one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innsight.operators import bookings as B
from innsight.operators import hotels as H
from innsight.operators import weather as W
from innsight.sources.tables import read_table


def bookings_with_idle_days(spark: SparkSession, folder: str) -> DataFrame:
    return B.idle_days(read_table(spark, folder, "bookings"))


def valid_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return B.valid_bookings(bookings_with_idle_days(spark, folder))


def repaired_hotels(spark: SparkSession, folder: str) -> DataFrame:
    return H.repair(read_table(spark, folder, "hotels"), read_table(spark, folder, "geocodes"))


def weather_with_geohash(spark: SparkSession, folder: str, on_null: str = "null") -> DataFrame:
    return W.with_geohash(read_table(spark, folder, "weather"), on_null=on_null)


def hotel_weather_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return W.proximity_join(repaired_hotels(spark, folder), weather_with_geohash(spark, folder))
