"""Which beginnings conversations share: a tree with a node for each distinct sequence
of first turns.

The tree is a burst trie.  Its upper part, the heads, are the beginnings with more than
``CONTAINER_TURNS`` turns at or below them; all below one of their children goes into a
container.  A container is burst by the next turn as long as it is too large, which
one count of the turns below each beginning settles for all levels at once.  What is
left fits a task, where its conversations are sorted, so that those with a common
beginning lie side by side, and swept into nodes.  Heads get their totals from sums
along the conversations below them.

Equal conversations are one sequence with a count, so copies don't fill a container.
A beginning is named by its length and two sums of hashes, one for each turn and its
place, so long conversations can be numbered and named in parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.text import small
from innsight.session import stored

#: Turns of different conversations in a container at most.
CONTAINER_TURNS = 20_000
#: A conversation's turns are numbered in parts that span this many turn numbers.
PART_TURNS = 10_000
#: Up to this many heads are broadcast.
BROADCAST_HEADS = 100_000
#: Conversation ids that one piece of a list holds.
PIECE_IDS = 50_000
#: Rows that a task hands back together.
ROWS_AT_ONCE = 10_000

ROOT = "0.0.0"
NODES = ("conv_id long, depth long, parent_conv_id long, head string, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string")


def _running(rows: DataFrame, order: list[Column], **sums: Column) -> DataFrame:
    """``rows`` with running sums over each conv_id, by ``part``, then ``order``.

    The parts of a conversation are summed up by different tasks."""
    inside = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("conv_id", "part").agg(*[F.sum(value).alias(f"{name}_before") for name, value in sums.items()])
    before = totals.select("conv_id", "part", *[F.sum(f"{name}_before").over(earlier).alias(f"{name}_before") for name in sums])
    summed = rows.withColumns({name: F.sum(value).over(inside) for name, value in sums.items()}).join(before, ["conv_id", "part"])
    return (summed.withColumns({name: F.col(name) + F.coalesce(f"{name}_before", F.lit(0)) for name in sums})
            .drop(*[f"{name}_before" for name in sums]))


def named_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, first, second, chars) for every turn: its number
    from 1, the names of the beginnings with and without it, its hashes and length."""
    text = lambda column: F.coalesce(column, F.lit("")).alias(column)
    turns = (conversations.where("conv_id is not null").select("conv_id", F.col("turn").cast("long"), text("role"), text("text"))
             .withColumn("part", F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-2**62))))
    numbered = _running(turns, [F.col("turn"), F.col("role"), F.col("text")], depth=F.lit(1))
    hashed = lambda seed: F.xxhash64(F.lit(seed), "role", "text", "depth")
    short = numbered.select("conv_id", "part", "depth", hashed(1).alias("first"), hashed(2).alias("second"), F.length("text").alias("chars"))
    wide = {name: F.col(name).cast("decimal(20,0)") for name in ("first", "second")}
    summed = _running(short, [F.col("depth")], a=wide["first"], b=wide["second"])
    return summed.select("conv_id", "depth", F.concat_ws(".", "depth", "a", "b").alias("node"),
                         F.concat_ws(".", F.col("depth") - 1, F.col("a") - wide["first"], F.col("b") - wide["second"]).alias("parent"),
                         "first", "second", "chars")


def id_list_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the SHA-256 of each node's conv_ids, ascending and joined by commas.

    Pieces of the lists are written in parallel; only they are hashed in order."""
    def pieces(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = []
            for node, rows in groupby(zip(part["node"], part["conv_id"]), key=lambda row: row[0]):
                ids = [i for _, i in rows]
                found += [(node, ids[i], ",".join(map(str, ids[i:i + PIECE_IDS]))) for i in range(0, len(ids), PIECE_IDS)]
            yield pd.DataFrame(found, columns=["node", "least", "ids"])

    def digests(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for part in parts for row in zip(part["node"], part["ids"]))
        for found in batched(map(digest, groupby(rows, key=lambda row: row[0])), ROWS_AT_ONCE):
            yield pd.DataFrame(found, columns=["node", "ends_sha256"])

    def digest(listed: tuple[str, Iterator[tuple[str, str]]]) -> tuple[str, str]:
        node, rows = listed
        hashed = sha256()
        for i, (_, ids) in enumerate(rows):
            hashed.update(("," * (i > 0) + ids).encode())
        return node, hashed.hexdigest()

    listed = (ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInPandas(pieces, "node string, least long, ids string"))
    return listed.repartition("node").sortWithinPartitions("node", "least").mapInPandas(digests, "node string, ends_sha256 string")


def sweep(rows: Iterator[tuple]) -> list[list]:
    """The nodes of one container, in the columns of ``NODES``.

    ``rows`` are its sequences in order: (head, depth of the first turn, hashes and
    lengths of the turns, conv_id, conversations, digest of their ids)."""
    nodes, path, before = [], [], []  # a node: conv_id, depth, its parent's place, head, then the numbers of NODES
    for head, depth, turns, conv_id, count, ends in rows:
        common = next((i for i, (a, b) in enumerate(zip(turns, before)) if a != b), min(len(turns), len(before)))
        del path[common:]
        for i in range(common, len(turns)):
            nodes.append([conv_id, depth + i, path[-1] if path else None, None if path else head, 0, 0, 0, 0, None, turns[i][2]])
            path.append(len(nodes) - 1)
        for place in path:
            nodes[place][0] = min(nodes[place][0], conv_id)
            nodes[place][4] += count
        nodes[path[-1]][8], before = ends, turns
    for node in reversed(nodes):  # children come after their parents
        node[6] = node[6] or 1
        node[7] += (node[4] - 1) * node.pop()
        if node[2] is not None:
            parent = nodes[node[2]]
            parent[5] += 1
            parent[6] += node[6]
            parent[7] += node[7]
    for node in nodes:
        node[2] = None if node[2] is None else nodes[node[2]][0]
    return nodes


def _swept(containers: DataFrame) -> DataFrame:
    """The nodes of all containers; ``containers`` has a row for each sequence."""
    columns = [part.split()[0] for part in NODES.split(", ")]

    def nodes(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((container, (head, depth, list(zip(first, second, chars)), *rest)) for part in parts
                for container, head, depth, first, second, chars, *rest in part.itertuples(index=False, name=None))
        found = (node for _, sequences in groupby(rows, key=lambda row: row[0]) for node in sweep(sequence for _, sequence in sequences))
        for some in batched(found, ROWS_AT_ONCE):
            yield pd.DataFrame(some, columns=columns).astype({"parent_conv_id": "Int64"})

    ordered = containers.repartition("container").sortWithinPartitions("container", "turns")
    return ordered.select("container", "head", "depth", "turns.first", "turns.second", "turns.chars", "conv_id", "n", "ends_sha256"
                          ).mapInPandas(nodes, NODES)


def prefix_nodes(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """A row for each distinct sequence of first turns (role, text) of ``conversations``,
    from the empty one that all share.

    ``conv_id`` is the smallest one that begins so, ``parent_conv_id`` that of the
    sequence without its last turn; ``n_convs`` the conversations that begin so,
    ``n_children`` the sequences one turn longer, ``n_leaves`` the longest ones among
    those that begin so.  ``saved_tokens`` are the code points that a cache of this
    beginning and all longer ones saves: each last text, once for every conversation
    but the first.  ``ends_sha256`` covers the conv_ids of those that end here.

    Turns go by ``turn``, NULL first, then by role and text; repeated rows are turns
    of their own.  A NULL role or text is empty.  Rows without conv_id are left out.
    Conversations without turns count if ``conv_ids`` names them."""
    turns = stored(named_turns(conversations), "prefix-turns")
    ends = turns.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last")).select("conv_id", "last.depth", "last.node")
    if conv_ids is not None:
        silent = conv_ids.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node")))
    ends = stored(ends, "prefix-ends")
    sequences = stored(ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.max("depth").alias("size"))
                       .join(id_list_digests(ends), "node").drop("node"), "prefix-sequences")

    # One conversation of each sequence stands for all of them.
    root = sequences.select("conv_id", F.lit(0).alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"),
                            F.lit(0).alias("first"), F.lit(0).alias("second"), F.lit(0).alias("chars"))
    steps = turns.unionByName(root).join(sequences, "conv_id")
    below = steps.groupBy("node").agg(F.sum(F.col("size") - F.col("depth") + 1).alias("turns"))
    heads = stored(below.where((F.col("turns") > CONTAINER_TURNS) | (F.col("node") == ROOT)).select("node", F.lit(True).alias("is_head")), "prefix-heads")
    steps = stored(steps.join(small(heads, BROADCAST_HEADS), "node", "left"), "prefix-steps")

    top = lambda column: F.min_by(column, "depth")
    containers = steps.where("is_head is null").groupBy("conv_id", "n", "ends_sha256").agg(
        top("node").alias("container"), top("parent").alias("head"), F.min("depth").alias("depth"),
        F.sort_array(F.collect_list(F.struct("depth", "first", "second", "chars"))).alias("turns"))  # CONTAINER_TURNS at most
    swept = stored(_swept(containers), "prefix-swept")
    tops = swept.where("head is not null")

    upper = steps.where("is_head")
    own = upper.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"), F.sum("n").alias("n_convs"),
        F.max("chars").alias("chars"), F.max(F.when(F.col("depth") == F.col("size"), F.col("ends_sha256"))).alias("ends_sha256"))
    own = stored(own, "prefix-own")
    children = own.select(F.col("parent").alias("node")).union(tops.select("head")).groupBy("node").agg(F.count("*").alias("n_children"))
    # Each head and container adds to the heads above it along one conversation.
    gains = (own.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), F.lit(0).alias("leaves"))
             .union(tops.select("conv_id", F.col("depth") - 1, "saved_tokens", "n_leaves"))
             .groupBy("conv_id", "depth").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")))
    along = (upper.select("conv_id", "depth", "node", (-F.floor(F.col("depth") / PART_TURNS)).alias("part"))
             .join(gains, ["conv_id", "depth"], "left"))
    amount = lambda column: F.coalesce(column, F.lit(0))
    totals = (_running(along, [F.desc("depth")], saved_tokens=amount("saved"), n_leaves=amount("leaves"))
              .groupBy("node").agg(F.sum("saved_tokens").alias("saved_tokens"), F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves")))

    above = small(own.select(F.col("node").alias("above"), F.col("conv_id").alias("above_conv_id")), BROADCAST_HEADS)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parent = F.col("above_conv_id").alias("parent_conv_id")
    headed = (own.join(totals, "node").join(children, "node", "left").withColumn("n_children", amount("n_children"))
              .join(above, F.col("parent") == F.col("above"), "left").select(*[parent if c == "parent_conv_id" else c for c in columns]))
    contained = (swept.join(above, F.col("head") == F.col("above"), "left")
                 .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_conv_id")).select(columns))
    return headed.unionByName(contained).withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
