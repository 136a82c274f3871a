"""Hotel coordinate checks, geocoding as a join, and the repaired hotel table.

The geocoding service is represented by a table of its answers, one row per
result: ``query`` (the lookup text), ``result_rank`` (1 is best), ``lat`` and
``lng``.  Looking an address up is then a join against that table reduced to
one best answer per query, instead of a remote call per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.functions.coordinates import needs_repair, parse_coordinate, strictly_invalid
from innsight.functions.geohash import geohash

ADDRESS_PARTS = ("name", "address", "city", "country")
HOTEL_COLUMNS = ("id", "name", "country", "city", "address", "latitude", "longitude")


def address_query(parts=ADDRESS_PARTS) -> Column:
    """The lookup text: the parts joined by ',' with NULL parts as empty text,
    untrimmed and case unchanged."""
    return F.concat_ws(",", *[F.coalesce(F.col(p), F.lit("")) for p in parts])


def invalid_coordinates(hotels: DataFrame, lat: str = "latitude", lng: str = "longitude",
                        strict: bool = False) -> DataFrame:
    """Hotel rows whose coordinates need repair; repeats kept.

    The default rule only rejects NULL text or text containing ``NA``;
    ``strict=True`` also rejects text that is not a finite decimal number in
    range.
    """
    rule = strictly_invalid if strict else needs_repair
    return hotels.where(rule(F.col(lat), F.col(lng)))


def valid_coordinates(hotels: DataFrame, lat: str = "latitude",
                      lng: str = "longitude") -> DataFrame:
    """Hotel rows that need no repair, each distinct row once."""
    return hotels.where(~needs_repair(F.col(lat), F.col(lng))).distinct()


def best_answers(answers: DataFrame) -> DataFrame:
    """One row per query: the lowest rank, ties to the smallest lat, then lng.

    A grouped ``min`` over a struct, so copies of one query collapse in the
    map-side partial aggregation.
    """
    best = F.min(F.struct("result_rank", "lat", "lng"))
    return (answers.groupBy("query").agg(best.alias("__best"))
            .select("query", F.col("__best.lat").alias("lat"),
                    F.col("__best.lng").alias("lng")))


def geocode(hotels: DataFrame, answers: DataFrame) -> DataFrame:
    """``hotels`` plus ``query``, ``lat`` and ``lng`` from the best answer for
    its address (both NULL without one); rows are never dropped."""
    with_query = hotels.withColumn("query", address_query())
    best = best_answers(answers)
    return with_query.join(best, "query", "left").select(
        *hotels.columns, "query", "lat", "lng")


def unresolved(hotels: DataFrame, answers: DataFrame) -> DataFrame:
    """Hotel rows whose address has no answer at all, plus ``query``."""
    with_query = hotels.withColumn("query", address_query())
    known = answers.select("query").distinct()
    return with_query.join(known, "query", "left_anti").select(*hotels.columns, "query")


def repair(hotels: DataFrame, answers: DataFrame, precision: int = 5) -> DataFrame:
    """Hotels with usable coordinates as doubles, the rest geocoded, all
    geohashed.

    Rows that need no repair appear once per distinct row; rows that need
    repair keep their repeats and take both coordinates from the best answer,
    or NULL without one.  The union is by name, so column order in the input
    does not matter.
    """
    others = [c for c in hotels.columns if c not in ("latitude", "longitude")]
    good = valid_coordinates(hotels).select(
        *others,
        parse_coordinate(F.col("latitude")).alias("latitude"),
        parse_coordinate(F.col("longitude")).alias("longitude"))
    bad = geocode(invalid_coordinates(hotels), answers).select(
        *others, F.col("lat").alias("latitude"), F.col("lng").alias("longitude"))
    fixed = good.unionByName(bad)
    return fixed.withColumn(
        "geohash", geohash(F.col("latitude"), F.col("longitude"), precision))


def conflicting_rows(hotels: DataFrame, key: str = "id") -> DataFrame:
    """Distinct hotel rows whose id is held by two or more distinct rows,
    plus ``versions``, the number of distinct rows with that id."""
    distinct_rows = hotels.distinct()
    versions = (distinct_rows.groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
                .where(F.col("versions") >= 2))
    return distinct_rows.join(versions, key, "inner").select(*hotels.columns, "versions")
