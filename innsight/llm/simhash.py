"""SimHash fingerprints and a Gray-order hierarchical index for near duplicates.

Every text gets a 64-bit fingerprint; texts whose fingerprints differ in few
bits are near duplicates.  Equal fingerprints count as one from the start, so a
large group of copies costs no more than a single document.

Finding the links: two fingerprints within d bits agree on at least one of d + 1
segments.  Each fingerprint is sent to one bucket for each segment, and a bucket
is searched with an index of its own.  Its fingerprints are sorted by Gray rank,
which puts those with few differing bits side by side.  Neighbours form leaves,
neighbouring leaves form nodes.  A node holds the bits on which all below it
agree, each bit at the highest node that shares it.  The search goes down with
the number of differing bits gathered so far and drops a node, with everything
below, once that exceeds d.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.components import connected_components
from innsight.llm.exact import digest, without
from innsight.session import stored

#: Words in a shingle, and bits in which the fingerprints of near duplicates may differ.
SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Buckets are cut to about BUCKET_SIZE fingerprints; fuller ones are compared block by block.
BUCKET_SIZE = 4096
MAX_BLOCK = 16 * BUCKET_SIZE
#: Fingerprints in a leaf and nodes below a node.
FAN_OUT = 8
#: Queries that go through the index together.
QUERIES = 512


def fingerprint(text: str | None) -> int:
    """The SimHash of a whole text.

    Letters A-Z are lower-cased.  A bit is set where more than half of the word
    shingles, repeats included, have it set in their XXH64.  A text of fewer
    words is one shingle; a text without words has fingerprint 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], stops[:-1] + 1))
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    ends = stops[-n:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends.tolist())], "<u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 14):  # 64 bytes a shingle at a time
        part = hashes[i:i + (1 << 14)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, *carried: str) -> DataFrame:
    """(doc_id, fp, *carried): the fingerprint of every row's whole text, as a signed
    long, beside the row's ``carried`` columns."""
    names = ["doc_id", "fp", *carried]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = np.array([fingerprint(text.as_py()) for text in part.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found), *part.columns[2:]], names)

    kinds = "".join(f", {c} {docs.schema[c].dataType.simpleString()}" for c in carried)
    return docs.select(F.col("doc_id").cast("long"), "text", *carried).mapInArrow(batches, f"doc_id long, fp long{kinds}")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each value in the order in which neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """An index over distinct fingerprints of one bucket."""

    def __init__(self, values: np.ndarray):
        self.order = np.argsort(gray_rank(values), kind="stable")
        self.values = values[self.order]
        # From the leaves up: the bits shared by all below a node, and their pattern.
        shared, pattern = np.full(len(values), ~np.uint64(0)), self.values
        levels = []
        while len(pattern) > 1:
            first = np.arange(0, len(pattern), FAN_OUT)
            ones = np.bitwise_and.reduceat(pattern & shared, first)
            zeros = np.bitwise_and.reduceat(~pattern & shared, first)
            shared, pattern = ones | zeros, ones
            levels.append((shared, pattern))
        # From the root down: every node keeps only the bits that its parent doesn't hold.
        self.levels, above = [], np.zeros(1, np.uint64)
        for shared, pattern in reversed(levels):
            own = shared & ~np.repeat(above, FAN_OUT)[:len(shared)] if self.levels else shared
            self.levels.append((own, pattern))
            above = shared
        self.rest = ~np.repeat(above, FAN_OUT)[:len(values)] if self.levels else ~np.zeros(len(values), np.uint64)

    def within(self, queries: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, member) of places whose fingerprints differ in at most ``max_bits`` bits."""
        for start in range(0, len(queries), QUERIES):
            part = queries[start:start + QUERIES]
            query, node = np.arange(len(part)), np.zeros(len(part), np.int64)
            differ = np.zeros(len(part), np.uint8)
            for depth, (own, pattern) in enumerate([*self.levels, (self.rest, self.values)]):
                if depth:
                    query, differ = np.repeat(query, FAN_OUT), np.repeat(differ, FAN_OUT)
                    node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                    there = node < len(own)
                    query, differ, node = query[there], differ[there], node[there]
                differ = differ + np.bitwise_count((part[query] ^ pattern[node]) & own[node])
                near = differ <= max_bits
                query, differ, node = query[near], differ[near], node[near]
            yield query + start, self.order[node]


def links_within(left: np.ndarray, right: np.ndarray | None, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all near pairs do: among
    ``left``, or between ``left`` and ``right``.  At most one for each fingerprint,
    so a dense group gives a tree instead of all its pairs."""
    values = left if right is None else np.concatenate([left, right])
    index = GrayIndex(left)
    root = np.arange(len(values))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    found = []
    for query, member in index.within(left if right is None else right, max_bits):
        query = query if right is None else query + len(left)
        apart = (query > member) & (root[query] != root[member])
        for q, m in zip(query[apart].tolist(), member[apart].tolist()):
            a, b = find(q), find(m)
            if a != b:
                root[max(a, b)] = min(a, b)
                found.append((q, m))
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return values[pairs[:, 0]], values[pairs[:, 1]]


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): links between near fingerprints of ``distinct`` (column ``fp``)
    that connect exactly what all near pairs connect."""
    segments = max_bits + 1
    width = 64 // segments
    count = distinct.count()
    bits = min(width, max(0, (max(count, 1) // BUCKET_SIZE).bit_length()))
    buckets = distinct.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("segment"),
                 F.shiftrightunsigned("fp", i * width).bitwiseAND((1 << bits) - 1).alias("value"))
        for i in range(segments)])).alias("bucket"))
    # A bucket beyond MAX_BLOCK is dealt into blocks, and every two blocks meet in a task of their own.
    sizes = (buckets.groupBy("bucket").agg(F.count("*").alias("n"))
             .select("bucket", F.ceil(F.col("n") / MAX_BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    dealt = (buckets.join(sizes, "bucket").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("fp", "block", "bucket", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        values, low = rows["fp"].to_numpy().view(np.uint64), (rows["block"] == rows["low"]).to_numpy()
        right = None if low.all() else values[~low]
        if not low.any():
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        a, b = links_within(values[low], right, max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.groupBy("bucket", "low", "high").applyInPandas(links, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS, *carried: str) -> DataFrame:
    """(doc_id, fp, component_id, *carried): for every row the smallest doc_id that a
    chain of near duplicates reaches from it, its own included.

    NULL texts and texts without words share fingerprint 0.  Repeated rows give
    repeated rows; a NULL doc_id is reported, but names no component unless its
    whole component has no other."""
    marked = stored(fingerprints(docs, *carried), "simhash-fingerprints")
    nodes = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-nodes")
    links = near_links(nodes.select("fp"), max_bits)
    component = connected_components(links, "simhash-links")
    named = (nodes.join(component, nodes.fp == component.node, "left")
             .select("fp", "first_id", F.coalesce("component", "fp").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(smallest, "component").select("fp", "component_id")
    return marked.join(labels, "fp").select("doc_id", "fp", "component_id", *carried)


def keep_one_each(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs``, one for each group of near duplicates: that with the
    smallest doc_id.  Of rows equal in id and text one stays; rows without doc_id
    all stay."""
    # Texts with equal digests have equal words, so they share their fingerprint and verdict.
    texts = docs.select("doc_id", "text", digest(F.col("text")).alias("text_sha256"))
    return without(docs, near_duplicates(texts, max_bits, "text_sha256").filter("doc_id != component_id"))
