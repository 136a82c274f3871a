"""JDBC sources and sinks.

Reads of large tables are split into parallel ranges of a numeric column;
the bounds come from the table's own ``min`` and ``max`` unless given, and
only set the stride (rows outside them are still read).  Writes replace a
table (drop and recreate), replace its rows keeping its definition
(``truncate``), or append.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Connection:
    """Where a database is and how to log in; options pass through to Spark."""

    url: str
    options: dict = field(default_factory=dict)

    def reader(self, spark: SparkSession):
        return spark.read.format("jdbc").option("url", self.url).options(**self.options)


def read_table(spark: SparkSession, conn: Connection, table: str) -> DataFrame:
    """A whole table or parenthesised subquery, read by one task."""
    return conn.reader(spark).option("dbtable", table).load()


def column_bounds(spark: SparkSession, conn: Connection, table: str, column: str):
    """``(min, max)`` of a numeric column, computed by the database."""
    q = f'(SELECT MIN("{column}") AS lo, MAX("{column}") AS hi FROM {table}) b'
    row = read_table(spark, conn, q).first()
    return (row[0], row[1]) if row is not None else (None, None)


def read_parallel(spark: SparkSession, conn: Connection, table: str, split_on: str,
                  partitions: int, bounds: tuple | None = None) -> DataFrame:
    """A table or subquery read in ``partitions`` ranges of ``split_on``."""
    lo, hi = bounds if bounds is not None else column_bounds(spark, conn, table, split_on)
    if lo is None:
        return read_table(spark, conn, table)
    return (conn.reader(spark).option("dbtable", table)
            .option("partitionColumn", split_on)
            .option("lowerBound", str(lo)).option("upperBound", str(int(hi) + 1))
            .option("numPartitions", str(partitions)).load())


def write_table(df: DataFrame, conn: Connection, table: str, how: str = "append") -> None:
    """Write ``df`` to ``table``: ``replace`` drops and recreates it,
    ``truncate`` replaces its rows and keeps its definition, ``append`` adds."""
    writer = (df.write.format("jdbc").option("url", conn.url).options(**conn.options)
              .option("dbtable", table))
    if how == "replace":
        writer.mode("overwrite").save()
    elif how == "truncate":
        writer.mode("overwrite").option("truncate", True).save()
    elif how == "append":
        writer.mode("append").save()
    else:
        raise ValueError("how must be 'replace', 'truncate' or 'append'")
