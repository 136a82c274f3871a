"""Running totals over groups of any size, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.text import small

#: Rows that one range of a group holds on average.
RANGE_ROWS = 50_000
#: Up to this many ranges their totals are broadcast.
BROADCAST_RANGES = 100_000


def random_key(*columns: str) -> Column:
    """A random but repeatable number from 0 to 2**48 - 1, by the values of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns, F.lit("order")), 16)


def with_total_before(rows: DataFrame, group: str, key: str, then: list[str], value: str) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over the rows of the same
    ``group`` that come earlier by (``key``, *``then``).

    ``key`` comes from ``random_key``.  Each group's keys are cut into ranges by
    its number of rows; the totals of the ranges are summed up first, then the
    rows of each range.  ``rows`` is read three times, so pass a stored table."""
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / RANGE_ROWS).alias("ranges"))
    ranged = (rows.alias("r").join(small(sizes, BROADCAST_RANGES).alias("s"), F.col(f"r.{group}").eqNullSafe(F.col(f"s.{group}")))
              .select("r.*", F.floor(F.col(key) * F.col("ranges") / F.lit(2**48)).alias("range")))
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (ranged.groupBy(group, "range").agg(F.sum(value).alias("total"))
              .select(group, "range", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("range_before")))
    inside = Window.partitionBy(group, "range").orderBy(key, *then).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (placed.alias("r").join(small(totals, BROADCAST_RANGES).alias("t"),
                                   F.col(f"r.{group}").eqNullSafe(F.col(f"t.{group}")) & (F.col("r.range") == F.col("t.range")))
            .select(*[f"r.{c}" for c in rows.columns], (F.col("inside") + F.col("range_before")).alias("before")))
