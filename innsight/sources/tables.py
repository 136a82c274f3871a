"""The named input tables, stored as one Parquet file or folder each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("bookings", "booking_target", "load_checkpoints", "hotels", "geocodes",
          "weather", "weather_messages")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` from ``folder``; its Parquet schema is used as stored."""
    return spark.read.parquet(table_path(folder, name))
