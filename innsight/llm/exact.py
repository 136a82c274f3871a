"""Exact deduplication through an extendible-hash index on shared files.

Texts are equal when they are identical after every run of white space is
replaced by one blank.  Each text has a 64-bit key.  The leading bits of the key
name a slot of the directory; a bucket covers one slot or, where few keys fall,
several neighbouring ones.  Doubling the directory splits overfull buckets.

Every text goes through the index.  Each task first merges the copies that it
reads, so a text held by a third of all rows leaves it once.  Every bucket, a range
of keys, has one owner task, which chains the different texts of a key and tells them
apart by their bytes.  The owners write the index to the shared work folder, where
each document looks its text up by bucket and key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.text import SPACES, small
from innsight.session import stored

#: Keys in a bucket before it splits.
BUCKET_KEYS = 4096
#: Bytes of text that a task holds while it merges copies.
HELD_BYTES = 32 << 20
#: Up to this many slots of the directory (16 bytes each) are broadcast.
BROADCAST_SLOTS = 4_000_000


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def digest(text: Column) -> Column:
    """The same for all texts that count as equal."""
    return F.sha2(normalised(text), 256)


def slot(key: Column, depth: int) -> Column:
    """The leading ``depth`` bits of the key."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def directory(keys: DataFrame, depth: int) -> DataFrame:
    """(slot, bucket) for each used slot of a directory of 2**depth slots.

    Starting from one bucket, every doubling splits the buckets that hold more
    than BUCKET_KEYS keys.  So a slot belongs to the widest range of slots around
    it that isn't overfull; ``bucket`` is the first slot of that range."""
    used = keys.groupBy(slot(F.col("key"), depth).alias("slot")).agg(F.count("*").alias("n"))
    ranges = used.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("local")).withColumn(
        "start", F.expr(f"shiftleft(shiftright(slot, {depth} - local), {depth} - local)"))
    full = ranges.groupBy("local", "start").agg(F.sum("n").alias("held"))
    return (ranges.join(full, ["local", "start"])
            .filter((F.col("held") <= BUCKET_KEYS) | (F.col("local") == depth))
            .groupBy("slot").agg(F.min_by("start", "local").alias("bucket")))


def _merge_copies(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(slot, key, text, first_id, n): the copies that one task reads, merged."""
    names, held, size = ["slot", "key", "text", "first_id", "n"], {}, 0

    def flush() -> pa.RecordBatch:
        columns = zip(*[(*k, *v) for k, v in held.items()])
        types = pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for part in parts:
        for row in zip(*part.columns):
            at, key, text, doc_id = (x.as_py() for x in row)
            first, n = held.get((at, key, text), (None, 0))
            held[at, key, text] = (doc_id if first is None or doc_id is not None and doc_id < first else first, n + 1)
            size += 0 if n else len(text)
            if size > HELD_BYTES:
                yield flush()
                held, size = {}, 0
    if held:
        yield flush()


def build_index(docs: DataFrame, buckets: DataFrame, depth: int) -> DataFrame:
    """(bucket, key, text_sha256, keep_id, group_size): one row for each different
    text, written by the owners of the ``buckets`` to the shared work folder."""
    text = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    copies = (text.withColumn("key", F.xxhash64("text"))
              .select(slot(F.col("key"), depth).alias("slot"), "key", "text", F.col("doc_id").cast("long"))
              .mapInArrow(_merge_copies, "slot long, key long, text string, first_id long, n long"))
    # Rows of one bucket are together already, so grouping them needs no other shuffle.
    owned = copies.join(buckets, "slot").repartition("bucket")
    chains = owned.groupBy("bucket", "key", "text").agg(F.min("first_id").alias("keep_id"), F.sum("n").alias("group_size"))
    return stored(chains.select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"),
                  "exact-index")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Of equal texts the row with the smallest doc_id stays.  NULL counts as the
    empty text.  Rows repeated under one doc_id count each, and share its
    verdict.  A row without doc_id is never dropped for another's sake."""
    text = docs.select(F.col("doc_id").cast("long"), normalised(F.col("text")).alias("text"))
    entries = stored(text.select("doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256")),
                     "exact-entries")
    keys = stored(entries.select("key").distinct(), "exact-keys")
    depth = min(40, (keys.count() // BUCKET_KEYS).bit_length() + 2)
    buckets = small(stored(directory(keys, depth), "exact-directory"), BROADCAST_SLOTS)
    index = build_index(docs, buckets, depth)
    found = entries.withColumn("slot", slot(F.col("key"), depth)).join(buckets, "slot").join(index, ["bucket", "key", "text_sha256"])
    keep_id = F.when(F.col("group_size") == 1, F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep_id.alias("keep_id"), "group_size",
                        F.coalesce(F.col("doc_id") == keep_id, F.lit(True)).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, each once however often it is repeated."""
    return without(docs, exact_duplicates(docs).filter("not kept"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id and text digest stand in ``dropped``
    (doc_id, text_sha256); of rows equal in id and text one stays.

    An id may stand on several texts, so the id alone never drops a row."""
    gone = dropped.select(F.col("doc_id").alias("gone_id"), F.col("text_sha256").alias("gone_sha256"))
    rows = docs.withColumn("row_sha256", digest(F.col("text")))
    left = rows.join(gone, (F.col("doc_id") == F.col("gone_id")) & (F.col("row_sha256") == F.col("gone_sha256")), "left_anti")
    # The digest follows from the text; naming it keeps the join's partitions.
    return left.dropDuplicates(["doc_id", "row_sha256", "text"]).select(docs.columns)
