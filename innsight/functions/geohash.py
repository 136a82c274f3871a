"""Geohash as a native Spark expression.

A geohash of length p interleaves ceil(5p/2) longitude bits with floor(5p/2)
latitude bits, longitude first, and spells each 5-bit group with the base-32
alphabet below.  Each coordinate is quantised as ``2^(bits-1) + floor(v *
2^bits / span)``, clamped to the last cell, which is the cell that repeated
halving picks; a point on a cell edge goes to the upper cell, so (0, 0) is
``s0000``.  Every bit of the hash is picked from the two quantised values, so
each character is a few shifts and masks inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard geohash alphabet (digits and letters without a, i, l, o).
BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"



def _quantise(v: Column, span: float, bits: int) -> Column:
    """The cell index of ``v`` in a range of width ``span`` centred on 0.

    Counting from the centre keeps tiny values exact: ``v * 2^bits`` is
    exact and the one rounding, in the division, cannot carry a 32-bit float
    across a cell edge, whereas ``v + span / 2`` would round a tiny negative
    value up to the centre."""
    cells = 1 << bits
    q = F.floor(v * F.lit(float(cells)) / F.lit(span)) + F.lit(cells // 2)
    return F.greatest(F.least(q, F.lit(cells - 1)), F.lit(0)).cast("long")


def _in_range(v: Column, bound: float) -> Column:
    return ~F.isnan(v) & (v >= F.lit(-bound)) & (v <= F.lit(bound))


def geohash(lat: Column, lng: Column, precision: int = 5,
            on_null: str = "null", narrow_to_float: bool = True) -> Column:
    """The ``precision``-character geohash of (lat, lng).

    ``narrow_to_float`` first rounds each coordinate to the nearest 32-bit
    float.  A NaN or out-of-range coordinate gives NULL.  A NULL coordinate
    gives NULL, or, with ``on_null="origin"``, the hash of (0, 0).
    """
    if not 1 <= precision <= 12:
        raise ValueError("precision must be between 1 and 12")
    if on_null not in ("null", "origin"):
        raise ValueError("on_null must be 'null' or 'origin'")
    if on_null == "origin":
        either_null = lat.isNull() | lng.isNull()
        lat = F.when(either_null, F.lit(0.0)).otherwise(lat)
        lng = F.when(either_null, F.lit(0.0)).otherwise(lng)
    lat = lat.cast("double")
    lng = lng.cast("double")
    if narrow_to_float:
        lat = lat.cast("float").cast("double")
        lng = lng.cast("float").cast("double")

    total = 5 * precision
    lng_bits = (total + 1) // 2
    lat_bits = total // 2
    lat_q = _quantise(lat, 180.0, lat_bits)
    lng_q = _quantise(lng, 360.0, lng_bits)

    def bit(k: int) -> Column:
        # Bit k of the hash, counted from the most significant: even bits
        # come from longitude, odd bits from latitude.
        if k % 2 == 0:
            q, shift = lng_q, lng_bits - 1 - k // 2
        else:
            q, shift = lat_q, lat_bits - 1 - k // 2
        return F.shiftright(q, shift).bitwiseAND(F.lit(1))

    alphabet = F.lit(BASE32)
    chars = []
    for i in range(precision):
        value = None
        for b in range(5):
            term = F.shiftleft(bit(5 * i + b), 4 - b)
            value = term if value is None else value.bitwiseOR(term)
        chars.append(F.substr(alphabet, (value + F.lit(1)).cast("int"), F.lit(1)))
    ok = _in_range(lat, 90.0) & _in_range(lng, 180.0)
    return F.when(ok, F.concat(*chars))


def shared_prefix_length(a: Column, b: Column, lengths=(5, 4, 3)) -> Column:
    """The longest of ``lengths`` on which two hashes agree, else NULL."""
    expr = None
    for n in sorted(lengths, reverse=True):
        same = F.substring(a, 1, n) == F.substring(b, 1, n)
        expr = F.when(same, F.lit(n)) if expr is None else expr.when(same, F.lit(n))
    return expr
