"""Mixing sources to target weights.

The mix holds a set share of all words.  Sources share it by weight, but no
source is repeated more than a set number of times; what such a source can't take
goes to the others.  Within a source the documents stand in random but repeatable
order, and the mix takes whole passes over the source, then documents from the
start of that order until the budget is spent.  A document across the budget's end
is taken if more than half of it fits, so documents stay whole and a source misses
its target by half a document at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.prefix_sums import random_key, with_total_before
from innsight.llm.text import small, word_count
from innsight.session import stored

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words in the mix, as a share of all words, and passes over a source at most.
MIX_SHARE = 1.5
MAX_PASSES = 2.0
#: Up to this many sources their targets are broadcast.
BROADCAST_SOURCES = 100_000


def targets(sizes: DataFrame) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``, the words to take.

    Sources by weight get ``level * weight``, or ``MAX_PASSES * source_size``
    where that is less.  Sorted by the level at which they are full, the full
    sources come first; the level then follows from sums over the others."""
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    most = F.col("source_size") * F.lit(MAX_PASSES)
    weighed = (sizes.withColumn("weight", F.get(weights, F.pmod(F.row_number().over(named) - 1, F.lit(len(WEIGHTS)))))
               .withColumn("full_at", most / F.col("weight")))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = ((F.lit(MIX_SHARE) * F.sum("source_size").over(everything)
              - F.coalesce(F.sum(most).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
    # The first source that isn't full at the level of what is left sets the level of all after it.
    found = weighed.withColumn("level", level)
    level = F.min(F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "source", "level"))).over(everything)["level"]
    return found.withColumn("level", level).select(
        "source", "source_size", F.least(most, F.coalesce(F.col("level") * F.col("weight"), most)).alias("target"))


def mix(docs: DataFrame, *carried: str) -> DataFrame:
    """(doc_id, size, source_size, target, taken, *carried): for every row of ``docs``
    its words, those of its source, the source's target, and the words that the mix
    takes from it, a multiple of its size, beside the row's ``carried`` columns.

    A NULL source is a source of its own, last in order.  NULL texts have no
    words and aren't taken.  Repeated rows count each, with equal shares where
    they stand beside each other; reruns over the same rows agree.  Rows without
    doc_id are placed by their text."""
    named = docs.withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("name", F.coalesce("doc_id", F.xxhash64("text")))
    sized = stored(named.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                random_key("name").alias("key"), *carried), "mix-sizes")
    goals = stored(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-targets")
    placed = with_total_before(sized, "source", "key", ["doc_id", "size"], "size").alias("d")
    joined = placed.join(small(goals, BROADCAST_SOURCES).alias("g"), F.col("d.source").eqNullSafe(F.col("g.source")))
    passes = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0)))
    rest = F.col("target") - passes * F.col("source_size")
    copies = passes + (F.col("before") + F.col("size") / 2 < rest).cast("long")
    return joined.select("doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), *carried)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken.

    Rows are told apart by their place in a stored copy, so those without doc_id or
    with a repeated one count like any other.  Rows without words aren't part of the mix."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("place"), F.struct("*").alias("row")), "mix-rows")
    taken = (mix(rows.select("place", "row.doc_id", "row.source", "row.text"), "place").filter("taken > 0")
             .select("place", F.sequence(F.lit(1), F.expr("cast(taken div nullif(size, 0) as int)")).alias("copies")))
    return rows.join(taken, "place").select("row", F.explode("copies")).select("row.*")
