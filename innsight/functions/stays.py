"""Customer-preference classes for stay lengths.

A band set is an ordered list of (label, first night count, last night
count).  A length that falls in no band, or is NULL, is ``Erroneous data``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ERRONEOUS = "Erroneous data"

# The as-written classes: every stay of 2 to 29 nights is a standard stay, and
# the extended and long classes never occur.
AS_WRITTEN = (
    ("Short Stay", 1, 1),
    ("Standard Stay", 2, 29),
)

# The tiers the class names describe.
TIERED = (
    ("Short Stay", 1, 1),
    ("Standard Stay", 2, 7),
    ("Standard Extended Stay", 8, 14),
    ("Long Stay", 15, 29),
)

BANDS = {"as_written": AS_WRITTEN, "tiered": TIERED}


def stay_class(nights: Column, bands=AS_WRITTEN) -> Column:
    """The label of the band holding ``nights``; never NULL."""
    if isinstance(bands, str):
        bands = BANDS[bands]
    expr = None
    for label, lo, hi in bands:
        hit = nights.between(lo, hi)
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    return expr.otherwise(F.lit(ERRONEOUS))
