"""Continuous weather ingest from the message log.

The log's files are read as a stream from the earliest position, each
message is decoded with the fixed weather fields and geohashed, and the rows
are appended to the warehouse weather table through Spark's file sink.  The
checkpoint folder records which log files each micro-batch consumed and the
sink's own log records which batches were committed, so a job stopped at any
point and started again with the same checkpoint appends every log position
exactly once.  There is no watermark or time window: late readings are taken
like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from innsight.plans.weather_jobs import decode_log
from innsight.sources.paths import as_glob
from innsight.sources.message_log import LOG_SCHEMA

NO_FILE_IS_TOO_OLD = "100000d"


def weather_rows(spark: SparkSession, log_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The decoded stream of readings, one row per log position."""
    # By default the source skips files a week older than the newest one.
    reader = spark.readStream.schema(LOG_SCHEMA).option("maxFileAge", NO_FILE_IS_TOO_OLD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return decode_log(reader.parquet(as_glob(spark, log_glob)))


def start(spark: SparkSession, log_glob: str, sink_path: str, checkpoint: str,
          available_now: bool = True, max_files_per_trigger: int | None = None,
          processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest.  ``available_now`` processes what the log holds and
    stops; otherwise the query keeps polling every ``processing_time``."""
    writer = (weather_rows(spark, log_glob, max_files_per_trigger).writeStream
              .format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(sink_path)


def run_to_end(spark: SparkSession, log_glob: str, sink_path: str, checkpoint: str) -> DataFrame:
    """Process everything the log holds, then return the warehouse rows."""
    query = start(spark, log_glob, sink_path, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(sink_path)
