"""Reading booking and weather dates held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day with '-' separators: four-digit year, one- or two-digit
# month and day.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def strip_white_space(c: Column) -> Column:
    """``c`` without leading or trailing white space (tabs and newlines too)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_ymd(c: Column) -> Column:
    """The date a text names, or NULL.

    The trimmed text must be ``yyyy-M-d`` and name a real calendar date, so
    ``2017-02-30``, ``2017/03/14``, ``junk`` and empty text give NULL.  Never
    raises, whatever the ANSI setting.
    """
    t = strip_white_space(c)
    return F.when(t.rlike(YMD_PATTERN), F.try_to_date(t, "yyyy-M-d"))
