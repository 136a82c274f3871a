import hashlib
import random
from collections import defaultdict

import pytest

from innsight.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def nodes_by_hand(rows, silent=()):
    """Every beginning of every conversation, in plain loops."""
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    whole = {c: tuple(t[1:] for t in sorted(ts)) for c, ts in turns.items()} | {c: () for c in silent if c not in turns}
    members = defaultdict(set)
    for conv_id, sequence in whole.items():
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].add(conv_id)
    out = []
    for node, held in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = lambda of: [m for m in below if len(m) == len(of) + 1 and m[:-1] == of]
        ends = ",".join(map(str, sorted(c for c in held if len(whole[c]) == len(node))))
        out.append((min(held), len(node), min(members[node[:-1]]) if node else None, len(held), len(children(node)),
                    sum(not children(m) for m in below), sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("container, part, piece", [(20_000, 10_000, 50_000), (12, 3, 2), (1, 2, 1)])
def test_nodes_equal_those_made_by_hand(spark, monkeypatch, container, part, piece):
    for name, value in (("CONTAINER_TURNS", container), ("PART_TURNS", part), ("PIECE_IDS", piece)):
        monkeypatch.setattr(prefix_tree, name, value)
    # Made-up chats with few different turns, so that many begin alike.
    rng = random.Random(4)
    rows = [(c, t if rng.random() < 0.9 else None, rng.choice(["user", "assistant", None]), rng.choice(["a", "bé😀", "", None]))
            for c in range(60) for t in range(rng.randint(0, 5))]
    rows += [(100 + c, t, "user", "same") for c in range(20) for t in range(9)]
    rows += [(200, 3, "user", "ab"), (201, 3, "usera", "b"), (202, 3, "user", "ab"), (202, 3, "user", "ab"), (None, 1, "user", "lost")]
    rows = [(*row, "x", None) for row in rows]
    silent = [None, 0, 1, 5, 900, 10_000, 10_000]
    found = prefix_tree.prefix_nodes(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame([(c,) for c in silent], "conv_id long"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == nodes_by_hand(rows, {c for c in silent if c is not None})


def test_one_long_conversation(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "CONTAINER_TURNS", 100)
    monkeypatch.setattr(prefix_tree, "PART_TURNS", 50)
    rows = [(c, t, "user", "x" * (1 + (t == 399 + c))) for c in (1, 2) for t in range(400 + c)]
    found = prefix_tree.prefix_nodes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    depths = {(r.conv_id, r.depth): r for r in found.collect()}
    assert len(depths) == 1 + 400 + 1 + 2
    assert depths[1, 0].saved_tokens == 400 and depths[1, 0].n_leaves == 2 and depths[1, 400].n_children == 2


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_tree.prefix_nodes(empty).count() == 0
    (root,) = prefix_tree.prefix_nodes(empty, spark.createDataFrame([(8,)], "conv_id long")).collect()
    assert tuple(root) == (8, 0, None, 1, 0, 1, 0, hashlib.sha256(b"8").hexdigest())
