"""Data-quality reports: rows to quarantine and key anomalies.

Each report is an aggregation or a filter; duplicate rows are collapsed by
map-side partial aggregation before any shuffle, so a key or a group of
copies holding a large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.dates import parse_ymd
from innsight.operators.incremental import BOOKING_KEYS, keys_present


def bad_dates(bookings: DataFrame, columns=("srch_ci", "srch_co"),
              flags=("bad_ci", "bad_co"), keep=("id", "hotel_id", "date_time")) -> DataFrame:
    """Rows where a date text is present but unreadable, with one flag per
    date column."""
    checks = [(F.col(c).isNotNull() & parse_ymd(F.col(c)).isNull()).alias(f)
              for c, f in zip(columns, flags)]
    out = bookings.select(*keep, *columns, *checks)
    any_bad = None
    for f in flags:
        any_bad = F.col(f) if any_bad is None else any_bad | F.col(f)
    return out.where(any_bad)


def moved_bookings(bookings: DataFrame, key: str = "id", other: str = "hotel_id") -> DataFrame:
    """Ids held under two or more distinct non-NULL hotels: the sorted
    hotels and the id's row count (every row, NULL hotel included)."""
    per_id = bookings.groupBy(key).agg(
        F.sort_array(F.collect_set(other)).alias("hotel_ids"),
        F.count(F.lit(1)).alias("rows"))
    return per_id.where(F.size("hotel_ids") >= 2)


def repeated_keys(bookings: DataFrame, keys=BOOKING_KEYS, cursor: str = "date_time") -> DataFrame:
    """Keys held by two or more rows: row count, distinct-row count and the
    latest cursor.  Distinct rows are found by grouping on every column, so
    NULL equals NULL."""
    copies = (bookings.where(keys_present(keys))
              .groupBy(*bookings.columns).agg(F.count(F.lit(1)).alias("__n")))
    return (copies.groupBy(*keys)
            .agg(F.sum("__n").cast("long").alias("rows"),
                 F.count(F.lit(1)).alias("versions"),
                 F.max(cursor).alias("last_change"))
            .where(F.col("rows") >= 2))
