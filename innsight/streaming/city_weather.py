"""Daily temperature statistics per hotel city, kept current from the message log.

The log is read as a stream.  Spark's keyed state remembers which readings have come
and the sums of every cell and day, so a batch is taken in without reading earlier ones
again.  A redelivery changes nothing, and a reading may arrive in any order and however
late: no watermark closes a day.  Each batch stores the new sums of the cells and days
that it touched; the statistics of the cities are put together from them when read.
A batch that is repeated after a stop replaces what its earlier try stored.

The state holds every distinct reading and can outgrow the executors' memory; keep it
in RocksDB then, by ``spark.sql.streaming.stateStore.providerClass``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions.messages import WEATHER_FIELDS
from innsight.sources import paths
from innsight.streaming.weather_stream import weather_rows

SUMS = "cell string, wthr_date string, n long, total double, low double, high double, batch long"


def daily_sums(readings: DataFrame) -> DataFrame:
    """(cell, wthr_date, n, total, low, high) over the Celsius values of ``readings``,
    which may be a stream; readings that are equal throughout count once."""
    # Adding 0 makes -0.0 equal to 0.0, which keyed state takes for different values.
    fields = [(F.col(name) + F.lit(0.0) if kind == "double" else F.col(name)).alias(name) for name, kind in WEATHER_FIELDS]
    return readings.select(*fields, "cell").dropDuplicates().groupBy("cell", "wthr_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("avg_tmpr_c").alias("total"),
        F.min("avg_tmpr_c").alias("low"), F.max("avg_tmpr_c").alias("high"))


def city_statistics(daily: DataFrame, hotels: DataFrame) -> DataFrame:
    """Per (country, city, wthr_date) the readings whose ``cell`` holds a hotel of the
    city, the distinct hotel ids in these cells, and the mean, lowest and highest
    Celsius value.  NULL is a country or city like any other.

    ``daily`` comes from ``daily_sums``.  Hotels are counted per set of cells (nearly
    always one), so they don't meet the days one by one."""
    places = (hotels.where("geohash is not null")
              .groupBy("country", "city", "id").agg(F.sort_array(F.collect_set(F.substring("geohash", 1, 3))).alias("cells"))
              .groupBy("country", "city", "cells").agg(F.count(F.lit(1)).alias("ids"))
              .select("country", "city", "cells", "ids", F.explode("cells").alias("cell")))
    group = ["country", "city", "wthr_date"]
    ids = (places.join(daily.select("cell", "wthr_date"), "cell")
           .groupBy(*group, "cells").agg(F.max("ids").alias("ids"))
           .groupBy(group).agg(F.sum("ids").alias("hotels")).alias("i"))
    measured = (places.select("country", "city", "cell").distinct().join(daily, "cell").groupBy(group)
                .agg(F.sum("n").alias("readings"), (F.sum("total") / F.sum("n")).alias("avg_tmpr_c"),
                     F.min("low").alias("min_tmpr_c"), F.max("high").alias("max_tmpr_c")).alias("m"))
    same = [F.col(f"m.{c}").eqNullSafe(F.col(f"i.{c}")) for c in group]
    return measured.join(ids, same).select(
        *[f"m.{c}" for c in group], "readings", "hotels", "avg_tmpr_c", "min_tmpr_c", "max_tmpr_c")


def read_statistics(spark: SparkSession, folder: str, hotels: DataFrame) -> DataFrame:
    """The statistics of everything taken in so far under ``folder``; none before the
    first reading.  ``hotels`` are repaired ones as they are now."""
    if not paths.exists(spark, f"{folder}/sums"):
        return city_statistics(spark.createDataFrame([], SUMS).drop("batch"), hotels)
    latest = F.max_by(F.struct("n", "total", "low", "high"), "batch").alias("latest")
    sums = spark.read.schema(SUMS).parquet(f"{folder}/sums").groupBy("cell", "wthr_date").agg(latest)
    return city_statistics(sums.select("cell", "wthr_date", "latest.*"), hotels)


def take_in(spark: SparkSession, log_glob: str, folder: str, max_files_per_trigger: int | None = None) -> None:
    """Take in what the log holds beyond the last run with the same ``folder``."""
    def store(rows: DataFrame, batch: int) -> None:
        (rows.withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{folder}/sums"))

    usable = (weather_rows(spark, log_glob, max_files_per_trigger)
              .where("wthr_date is not null and avg_tmpr_c is not null and geohash_weather is not null")
              .withColumn("cell", F.substring("geohash_weather", 1, 3)))
    query = (daily_sums(usable).writeStream.outputMode("update").foreachBatch(store).trigger(availableNow=True)
             .option("checkpointLocation", f"{folder}/checkpoint").start())
    query.awaitTermination()


def run_to_end(spark: SparkSession, log_glob: str, hotels: DataFrame, folder: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the rest of the log and return the statistics."""
    take_in(spark, log_glob, folder, max_files_per_trigger)
    return read_statistics(spark, folder, hotels)
