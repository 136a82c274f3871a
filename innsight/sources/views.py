"""SQL over DataFrames by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql(spark: SparkSession, text: str, **frames: DataFrame) -> DataFrame:
    """Run ``text`` with each keyword DataFrame visible as a temporary view
    of that name (for example ``sql(spark, "SELECT * FROM b", b=bookings)``).
    Catalyst plans the SQL exactly as it would the DataFrame calls."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
