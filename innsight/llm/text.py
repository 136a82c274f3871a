"""Column expressions and small tables shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run of white space between words: blank, tab, line breaks.
SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df``, marked for broadcast if it has at most ``max_rows`` rows.

    ``df`` should be cheap to count, such as a stored table.  Beyond the bound
    Spark picks a shuffled join, whose skewed partitions it splits."""
    return F.broadcast(df) if df.count() <= max_rows else df
