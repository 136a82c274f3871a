"""Column expressions used by the table operators. All are built from Spark's
own SQL functions, so they stay inside whole-stage code generation."""

from innsight.functions.coordinates import (
    needs_repair, parse_coordinate, strictly_invalid,
)
from innsight.functions.dates import parse_ymd, strip_white_space
from innsight.functions.geohash import BASE32, geohash
from innsight.functions.stays import AS_WRITTEN, TIERED, stay_class

__all__ = [
    "AS_WRITTEN", "BASE32", "TIERED",
    "geohash", "needs_repair",
    "parse_coordinate", "parse_ymd", "stay_class", "strictly_invalid",
    "strip_white_space",
]
