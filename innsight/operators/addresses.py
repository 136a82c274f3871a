"""Closest known addresses of hotels that no exact lookup finds.

Two texts are as similar as the share of their trigrams that they have in common.  The
exact answer takes a comparison with every text of like length, so the work is arranged
such that a comparison costs next to nothing and leaves no row behind: known texts are
kept in blocks, a task counts common trigrams through an index of one block, and only
the best text of the block leaves the task.  Texts of n and m trigrams share at most
min(n, m) / max(n, m).  A first search in blocks of like length therefore spares most
texts the blocks of much shorter and longer ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.functions.geohash import geohash
from innsight.operators.hotels import address_query, best_answers
from innsight.session import stored

#: The first search looks into all blocks that may hold a text with this share in common.
FIRST_SHARE = 0.6
#: Texts that one task compares with one another, at most about so many on each side.
BLOCK_TEXTS = 8192
#: Known texts whose numbers of trigrams lie within one such span share their blocks.
SPAN_GRAMS = 8


def trigrams(text: str) -> Column:
    """The distinct runs of three characters of the column ``text``, whose case and
    white space should be gone."""
    of = lambda i: F.substring(F.col(text), i, F.lit(3))
    return F.when(F.length(text) >= 3, F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text) - 2), of))).otherwise(F.array())


def _measured(texts: DataFrame) -> DataFrame:
    """(text, plain, size) for each distinct non-NULL text of the only column of ``texts``:
    without case and white space, and its number of trigrams."""
    plain = F.regexp_replace(F.lower("text"), r"\p{IsWhite_Space}+", "")
    return texts.toDF("text").where("text is not null").distinct().withColumn("plain", plain).withColumn("size", F.size(trigrams("plain")))


def _index(plain: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The place of a text and a trigram, for each distinct trigram of each text; by trigram."""
    signs = np.frombuffer("".join(plain).encode("utf-32-le"), "<u4").astype(np.int64)
    place = np.repeat(np.arange(len(plain)), [len(text) for text in plain])
    inside = place[:-2] == place[2:]
    place, gram = place[:-2][inside], (signs[:-2] << 42 | signs[1:-1] << 21 | signs[2:])[inside]
    order = np.lexsort((place, gram))
    place, gram = place[order], gram[order]
    new = np.ones(len(gram), bool)
    new[1:] = (place[1:] != place[:-1]) | (gram[1:] != gram[:-1])
    return place[new], gram[new]


def _best_of_block(wanted: pa.Table, known: pa.Table) -> pa.Table:
    """(text, known_text, score): the best of ``known`` for each wanted text that shares a trigram."""
    texts, found, scores = [], [], []
    if wanted.num_rows and known.num_rows:
        known = known.sort_by("text")  # of equal scores the first one counts
        holder, gram = _index(known["plain"].to_pylist())
        sizes = np.bincount(holder, minlength=known.num_rows)
        place, ours = _index(wanted["plain"].to_pylist())
        order = np.argsort(place, kind="stable")
        low, high = np.searchsorted(gram, ours[order]), np.searchsorted(gram, ours[order], "right")
        ends = np.searchsorted(place[order], np.arange(wanted.num_rows + 1))
        for i, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
            holders = [holder[a:b] for a, b in zip(low[start:end], high[start:end]) if a < b]
            if holders:
                common = np.bincount(np.concatenate(holders), minlength=len(sizes))
                score = common / (end - start + sizes - common)
                best = int(score.argmax())
                texts.append(i), found.append(best), scores.append(score[best])
    return pa.table({"text": wanted["text"].take(pa.array(texts, pa.int64())), "known_text": known["text"].take(pa.array(found, pa.int64())),
                     "score": pa.array(scores, pa.float64())})


def closest_texts(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """(text, known_text, score) for each distinct text of ``wanted``: the one of
    ``known`` with the largest share of trigrams in common, ties to the smallest.

    Both have one text column.  Case and white space never count.  Without a common
    trigram ``known_text`` is NULL and the score 0."""
    w, k = stored(_measured(wanted), "wanted-texts"), stored(_measured(known), "known-texts")
    k = k.withColumn("span", F.floor(F.col("size") / SPAN_GRAMS))
    spans = stored(k.groupBy("span").agg(F.min("size").alias("least"), F.max("size").alias("most"),
                                         F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).alias("parts")), "text-spans")
    slices = max(1, -(-w.count() // BLOCK_TEXTS))
    deal = lambda parts: F.pmod(F.xxhash64("text"), parts)
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    cell = ["span", "part", "slice"]
    # Texts travel as bytes, whose order is that of the code points.
    content = [F.col("text").cast("binary").alias("text"), "plain"]
    blocks = (k.join(F.broadcast(spans.select("span", "parts")), "span").withColumn("part", deal(F.col("parts")))
              .withColumn("slice", numbers(F.lit(slices))).select(*cell, *content))

    def may_hold(share: Column) -> Column:
        """Whether a text of the span can have that share in common."""
        return (F.col("most") >= share * F.col("size") - 1e-9) & (share * F.col("least") - 1e-9 <= F.col("size"))

    def search(texts: DataFrame, where: Column) -> DataFrame:
        """The best text in the blocks of the spans that ``where`` picks."""
        sent = (texts.join(F.broadcast(spans), where).withColumn("part", numbers(F.col("parts")))
                .withColumn("slice", deal(F.lit(slices))).select(*cell, *content))
        return (sent.groupBy(*cell).cogroup(blocks.groupBy(*cell))
                .applyInArrow(_best_of_block, "text binary, known_text binary, score double")
                .select(F.col("text").cast("string"), F.col("known_text").cast("string"), "score"))

    def best(found: DataFrame) -> DataFrame:
        top = F.min(F.struct((-F.col("score")).alias("less"), "known_text")).alias("top")
        return found.groupBy("text").agg(top).select("text", "top.known_text", (-F.col("top.less")).alias("score"))

    like = may_hold(F.lit(FIRST_SHARE))
    first = stored(best(search(w, like)), "first-search")
    scored = w.join(first.select("text", "score"), "text", "left")
    second = search(scored, ~like & may_hold(F.coalesce("score", F.lit(0.0))))
    found = best(first.union(second))
    return w.select("text").join(found, "text", "left").select("text", "known_text", F.coalesce("score", F.lit(0.0)).alias("score"))


def place_unlocated(hotels: DataFrame, answers: DataFrame) -> DataFrame:
    """(id, address_text, known_text, latitude, longitude, score): the closest known
    place of each distinct repaired hotel without a geohash.

    Known are the addresses of the other hotels and the geocoder's ``answers``.  A text
    with several positions counts at the smallest latitude, then longitude."""
    addressed = hotels.withColumn("address_text", address_query())
    wanted = addressed.where("geohash is null").select("id", "address_text").distinct()
    points = (addressed.where("geohash is not null").select(F.col("address_text").alias("known_text"), "latitude", "longitude")
              .union(best_answers(answers).where(geohash(F.col("lat"), F.col("lng")).isNotNull())))
    places = stored(points.groupBy("known_text").agg(F.min(F.struct("latitude", "longitude")).alias("at")), "known-places")
    found = closest_texts(wanted.select("address_text"), places.select("known_text"))
    return (wanted.join(found, F.col("address_text") == F.col("text")).join(places, "known_text", "left")
            .select("id", "address_text", "known_text", "at.latitude", "at.longitude", "score"))
