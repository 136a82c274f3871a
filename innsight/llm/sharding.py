"""Dealing documents into shards of equal bytes, words and rows.

Vector bin packing: an item has a size in each of the three dimensions and goes to
the shard where the dot product of its sizes with what the shard has left is
highest.  Items are placed one after another, so there must be few of them, however
many documents there are.  Copies of a text form a group, and groups are gathered
into a fixed number of bundles by the hash of the text.  A group too large for one
bundle is dealt over several by doc_id, so no text, however often it is repeated,
can fill a shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.prefix_sums import random_key, with_total_before
from innsight.llm.text import small, word_count
from innsight.session import stored

SHARDS = 16
#: Bundles for each shard: the items that are placed one by one.
BUNDLES_PER_SHARD = 512
#: Up to this many split groups are broadcast.
BROADCAST_GROUPS = 100_000


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every item.  ``sizes`` has a row for each item and a column
    for each dimension; large items go first, and fill what is left best."""
    share = sizes / np.maximum(sizes.sum(0), 1)
    left = np.full((shards, sizes.shape[1]), 1 / shards)
    chosen = np.zeros(len(sizes), np.int64)
    for item in np.argsort(-share.max(1), kind="stable"):
        chosen[item] = best = np.argmax(left @ share[item])
        left[best] -= share[item]
    return chosen


def assign(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``.

    ``size`` is the text's bytes plus one; ``slot`` counts the rows of a shard from
    0 without gaps.  NULL counts as the empty text.  Reruns over the same rows
    agree; repeated rows may trade places."""
    text = F.coalesce("text", F.lit(""))
    sized = stored(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"), word_count(text).alias("words"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
        random_key("doc_id", "text").alias("key")), "shard-sizes")
    bundles = shards * BUNDLES_PER_SHARD
    total = sized.agg(F.sum("size").alias("size"), F.count("*").alias("rows")).first()
    # Groups larger than a bundle, in parts no larger than one: at most 2 * bundles of them have a second row.
    parts = F.ceil(F.greatest(F.col("bytes") / F.lit(max(total.size or 1, 1)), F.col("n") / F.lit(max(total.rows, 1))) * bundles)
    split = (sized.groupBy("text_key").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
             .select("text_key", parts.alias("parts"), "n").filter("parts > 1 and n > 1").drop("n"))
    part = F.coalesce(F.pmod(F.col("key"), F.col("parts")), F.lit(0))
    bundled = stored(
        sized.join(small(stored(split, "shard-split"), BROADCAST_GROUPS), "text_key", "left")
        .withColumn("bundle", F.pmod(F.xxhash64("text_key", part), F.lit(bundles)))
        .select("doc_id", "size", "words", "text_crc32", "key", "bundle"), "shard-bundles")
    items = (bundled.groupBy("bundle").agg(F.sum("size"), F.sum("words"), F.count("*"))
             .orderBy("bundle").toPandas())  # a row for each bundle, a fixed number
    chosen = place(items.iloc[:, 1:].to_numpy(float), shards)
    spark = docs.sparkSession
    shard_of = spark.createDataFrame(list(zip(items["bundle"].tolist(), chosen.tolist())), "bundle long, shard int")
    dealt = stored(bundled.join(F.broadcast(shard_of), "bundle").withColumn("one", F.lit(1).cast("long")), "shard-dealt")
    numbered = with_total_before(dealt, "shard", "key", ["doc_id", "text_crc32"], "one")
    return numbered.select("doc_id", "size", "text_crc32", "shard", F.col("before").alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write ``docs`` to the new folder ``path``, one subfolder ``to_shard=k`` for each shard.

    Every row goes where ``assign`` puts its doc_id and text; rows that are equal in
    both go together, and rows without doc_id are dealt like any other."""
    rows = docs.withColumns({"to_id": F.col("doc_id").cast("long"), "to_crc32": F.crc32(F.coalesce("text", F.lit("")).cast("binary"))})
    of = assign(docs, shards).groupBy(F.col("doc_id").alias("of_id"), "text_crc32").agg(F.min("shard").alias("to_shard"))
    found = rows.join(of, F.col("to_id").eqNullSafe(F.col("of_id")) & (F.col("to_crc32") == F.col("text_crc32")))
    found.select(*docs.columns, "to_shard").write.partitionBy("to_shard").parquet(path)
