"""Checks and parsing for hotel coordinates, which arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from innsight.functions.dates import strip_white_space

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def needs_repair(lat: Column, lng: Column) -> Column:
    """True when either coordinate is NULL or contains ``NA`` (case-sensitive).

    This is the lenient rule: ``N/A``, ``NaN`` and ``999`` pass.  Never NULL.
    """
    return (lat.isNull() | lng.isNull()
            | F.coalesce(lat.contains("NA") | lng.contains("NA"), F.lit(False)))


def parse_coordinate(c: Column) -> Column:
    """The number a coordinate text holds: trimmed decimal text as a double,
    ``NaN`` as NaN, anything else NULL."""
    t = strip_white_space(c)
    return (F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
            .when(t == F.lit("NaN"), F.lit(float("nan"))))


def _finite_in(c: Column, bound: float) -> Column:
    t = strip_white_space(c)
    v = t.try_cast("double")
    return t.rlike(DECIMAL_PATTERN) & v.between(-bound, bound)


def strictly_invalid(lat: Column, lng: Column) -> Column:
    """The strict rule: the lenient rule, or either text is not a finite
    decimal number, or latitude lies outside [-90, 90] or longitude outside
    [-180, 180].  Never NULL."""
    ok = F.coalesce(_finite_in(lat, 90.0) & _finite_in(lng, 180.0), F.lit(False))
    return needs_repair(lat, lng) | ~ok
