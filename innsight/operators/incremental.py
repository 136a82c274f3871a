"""Incremental loading: the checkpoint log, cursor filters and upserts.

The checkpoint log is an append-only table ``(tablename, start_time)``.  A
source's current checkpoint is its largest ``start_time``; advancing it
appends a row, so no row is ever updated in place.  An upsert replaces whole
rows by key: every change stays (several changes with one key all stay) and
a target row survives only if no change has its key.  Nothing is deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOOKING_KEYS = ("id", "hotel_id")
CHECKPOINT_SCHEMA = T.StructType([
    T.StructField("tablename", T.StringType(), True),
    T.StructField("start_time", T.TimestampType(), True),
])
# The checkpoint of a source that has never been loaded.
EPOCH = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_SOURCES = ("bookings", "hotels", "weather", "weather_messages")


def micros_literal(micros: int) -> Column:
    """A timestamp literal for a count of microseconds since 1970 UTC.

    Built from an integer so that no time zone of the Python process or the
    session can shift it; constant folding turns it into a plain literal, so
    filters on it reach the scan."""
    return F.timestamp_micros(F.lit(int(micros)))


def epoch_micros() -> int:
    return int((EPOCH - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))


def current_checkpoints(log: DataFrame) -> DataFrame:
    """One row per distinct ``tablename``: its largest ``start_time``."""
    return log.groupBy("tablename").agg(F.max("start_time").alias("start_time"))


def checkpoint_micros(log: DataFrame, source: str) -> int:
    """The source's current checkpoint in microseconds; the epoch if none.

    Only one aggregated value reaches the driver."""
    row = (log.where(F.col("tablename") == F.lit(source))
           .agg(F.unix_micros(F.max("start_time")).alias("m")).first())
    return epoch_micros() if row is None or row["m"] is None else int(row["m"])


def missing_checkpoints(spark: SparkSession, log: DataFrame,
                        sources=DEFAULT_SOURCES) -> DataFrame:
    """Seed rows ``(source, 1900-01-01)`` for sources without any row."""
    wanted = spark.createDataFrame([(s,) for s in sources], "tablename string")
    present = log.select("tablename").distinct()
    return (wanted.join(present, "tablename", "left_anti")
            .select("tablename", micros_literal(epoch_micros()).alias("start_time")))


def checkpoint_row(spark: SparkSession, source: str, micros: int) -> DataFrame:
    return spark.range(1).select(F.lit(source).alias("tablename"),
                                 micros_literal(micros).alias("start_time"))


def keys_present(keys=BOOKING_KEYS) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def changed_since(df: DataFrame, since_micros: int, cursor: str = "date_time",
                  lookback: dt.timedelta | None = None) -> DataFrame:
    """Rows with ``cursor >= since`` (minus ``lookback``); NULL cursors drop out.

    The bound is a literal, so the filter is pushed to the scan."""
    if lookback is not None:
        since_micros -= int(lookback / dt.timedelta(microseconds=1))
    return df.where(F.col(cursor) >= micros_literal(since_micros))


def loadable_changes(df: DataFrame, since_micros: int, cursor: str = "date_time",
                     keys=BOOKING_KEYS, lookback: dt.timedelta | None = None) -> DataFrame:
    """Changed rows that a load can take: non-NULL cursor and keys."""
    return changed_since(df, since_micros, cursor, lookback).where(keys_present(keys))


def unchanged_rows(target: DataFrame, changes: DataFrame, keys=BOOKING_KEYS) -> DataFrame:
    """Target rows whose key equals no change's key; repeats kept.

    The change keys are made distinct first (a partial aggregation), so many
    copies of one change do not pile up on one side of the anti join.  A
    NULL key part matches nothing."""
    change_keys = changes.select(*keys).where(keys_present(keys)).distinct()
    return target.join(change_keys, list(keys), "left_anti").select(*target.columns)


def upsert(target: DataFrame, changes: DataFrame, keys=BOOKING_KEYS) -> DataFrame:
    """All changes with non-NULL keys plus the unchanged target rows."""
    taken = changes.where(keys_present(keys))
    return taken.unionByName(unchanged_rows(target, taken, keys).select(*taken.columns))


def max_cursor_micros(changes: DataFrame, cursor: str = "date_time") -> int | None:
    row = changes.agg(F.unix_micros(F.max(cursor)).alias("m")).first()
    return None if row is None or row["m"] is None else int(row["m"])


def rejected(df: DataFrame, cursor: str = "date_time", keys=BOOKING_KEYS) -> DataFrame:
    """Rows a load cannot take, with ``reason``: ``null_cursor`` or ``null_key``."""
    bad = F.col(cursor).isNull() | ~keys_present(keys)
    reason = F.when(F.col(cursor).isNull(), F.lit("null_cursor")).otherwise(F.lit("null_key"))
    return df.where(bad).withColumn("reason", reason)


def _as_stages(counts: DataFrame) -> DataFrame:
    """A one-row table of named counts as (stage, rows) rows."""
    pairs = ", ".join(f"'{c}', cast({c} as bigint)" for c in counts.columns)
    return counts.selectExpr(f"stack({len(counts.columns)}, {pairs}) as (stage, rows)")


def load_row_counts(source: DataFrame, target: DataFrame, since_micros: int,
                    cursor: str = "date_time", keys=BOOKING_KEYS) -> DataFrame:
    """Row counts at each stage of one incremental load, as (stage, rows).

    The source is scanned once with conditional counts; the target once for
    its size and once through the anti join for the rows kept.  The small
    count rows are unioned, never joined."""
    since = micros_literal(since_micros)
    in_window = F.col(cursor) >= since
    src = source.agg(
        F.count(F.lit(1)).alias("source"),
        F.count_if(F.col(cursor).isNull()).alias("null_cursor"),
        F.count_if(in_window & keys_present(keys)).alias("changes"),
        F.count_if(in_window & ~keys_present(keys)).alias("null_key"))
    changes = loadable_changes(source, since_micros, cursor, keys)
    tgt = target.agg(F.count(F.lit(1)).alias("target_before"))
    kept = unchanged_rows(target, changes, keys).agg(F.count(F.lit(1)).alias("target_kept"))
    stages = _as_stages(src).unionByName(_as_stages(tgt)).unionByName(_as_stages(kept))
    after = (stages.where(F.col("stage").isin("changes", "target_kept"))
             .agg(F.sum("rows").cast("long").alias("target_after")))
    return stages.unionByName(_as_stages(after))


def load_starts(times: DataFrame, log: DataFrame, source: str) -> DataFrame:
    """``times`` (with a column ``__time``) plus ``__start``: the latest checkpoint
    of the source at or before that time; rows without one are left out.

    Checkpoints are looked up by day.  Each day holds its own and the last one
    before it, so only the days, whose number the calendar bounds, are put in order."""
    day = lambda column: F.expr(f"unix_micros({column}) div {24 * 3600 * 1_000_000}")
    starts = (log.where((F.col("tablename") == F.lit(source)) & F.col("start_time").isNotNull())
              .groupBy(day("start_time").alias("__day")).agg(F.collect_set("start_time").alias("__own")))
    timed = times.where("__time is not null").withColumn("__day", day("__time"))
    earlier = Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = (timed.select("__day").distinct().join(starts, "__day", "full")
            .withColumn("__before", F.max(F.array_max("__own")).over(earlier)))
    own = F.array_max(F.filter("__own", lambda t: t <= F.col("__time")))
    return (timed.join(days, "__day").withColumn("__start", F.coalesce(own, "__before"))
            .where("__start is not null").select(*times.columns, "__start"))


def rebuild_from_history(source: DataFrame, log: DataFrame, source_name: str = "bookings",
                         cursor: str = "date_time", keys=BOOKING_KEYS) -> DataFrame:
    """The table that replaying every recorded load interval in order gives.

    Interval i holds rows with t_i <= cursor < t_(i+1).  Replaying the loads
    keeps, for each key, all rows of the latest interval that holds the key.
    That is the interval of the key's largest cursor (a partial aggregation,
    safe for hot keys), so the rows from its start on stay."""
    latest = source.where(keys_present(keys)).groupBy(*keys).agg(F.max(cursor).alias("__time"))
    return (source.join(load_starts(latest, log, source_name), list(keys), "inner")
            .where(F.col(cursor) >= F.col("__start"))
            .select(*source.columns))


def row_counts(**stages: DataFrame) -> DataFrame:
    """``(stage, rows)`` for each named DataFrame, as one union of counts."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("rows"))
             .select(F.lit(name).alias("stage"), "rows") for name, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
