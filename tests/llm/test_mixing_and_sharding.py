import random
import zlib
from collections import Counter, defaultdict

import pytest

from innsight.llm import mixing, prefix_sums, sharding

SCHEMA = "doc_id long, text string, source string, size int, target string, shard string, key string"


def documents(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(1, 60) + str(i), rng.choice(["a", "a", "a", "b", "é", "Z", None]), 1, "t", "s", "k")
            for i in range(900)]
    rows += [(1000 + i, "same text here", "a", None, None, None, None) for i in range(400)]
    rows += [(2000, None, "b", 1, "", "", ""), (2001, " ", "empty", 1, "", "", ""), (7, rows[7][1], rows[7][2], 1, "t", "s", "k"),
             (None, "no id", "b", 1, "", "", "")]
    return rows, spark.createDataFrame(rows, SCHEMA)


def shares(sizes):
    """Targets by repeatedly filling the sources that can't take their share."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    full, left = {}, 1.5 * sum(sizes.values())
    while open_ := [s for s in names if s not in full]:
        level = left / sum(weight[s] for s in open_)
        over = [s for s in open_ if level * weight[s] > 2 * sizes[s]]
        if not over:
            return full | {s: level * weight[s] for s in open_}
        for s in over:
            full[s], left = 2 * sizes[s], left - 2 * sizes[s]
    return full


@pytest.mark.parametrize("range_rows", [50_000, 20])
def test_mix_meets_its_targets(spark, monkeypatch, range_rows):
    monkeypatch.setattr(prefix_sums, "RANGE_ROWS", range_rows)
    rows, docs = documents(spark)
    got = mixing.mix(docs).collect()
    source = {i: s for i, _, s, *_ in rows}
    sizes, taken, largest = Counter(), Counter(), Counter()
    for r in got:
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        largest[source[r.doc_id]] = max(largest[source[r.doc_id]], r["size"])
        assert r.taken <= 2 * r["size"]
    want = shares(sizes)
    assert len(got) == len(rows)
    for r in got:
        assert r.target == pytest.approx(want[source[r.doc_id]]) and r.source_size == sizes[source[r.doc_id]]
    assert all(abs(taken[s] - want[s]) <= largest[s] for s in want)
    assert sorted(map(repr, got)) == sorted(map(repr, mixing.mix(docs).collect()))


def test_mixed_documents_repeat_whole_rows(spark):
    rows, docs = documents(spark)
    mixed = mixing.mixed_documents(docs)
    assert mixed.schema == docs.schema
    words = sum(len(r.text.split()) for r in mixed.collect())
    total = sum(len((t or "").split()) for _, t, *_ in rows)
    assert words == pytest.approx(1.5 * total, rel=0.02)
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_rows_without_or_with_a_shared_id_take_part(spark):
    rows = [(None if i % 2 else i % 20, f"w{i} " * (1 + i % 5), "ab"[i % 3 == 0]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = Counter(map(tuple, mixing.mixed_documents(docs).collect()))
    want = shares(Counter({s: sum(len(t.split()) for _, t, x in rows if x == s) for s in "ab"}))
    for source in "ab":
        words = sum(n * len(t.split()) for (_, t, s), n in mixed.items() if s == source)
        assert abs(words - want[source]) <= 5
    assert any(i is None for i, *_ in mixed) and max(mixed.values()) <= 2


def test_shards_are_even_and_numbered(spark):
    rows, docs = documents(spark)
    got = sharding.assign(docs, 16).collect()
    assert len(got) == len(rows)
    size, slots = Counter(), defaultdict(list)
    for r in got:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert set(size) == set(range(16))
    assert max(size.values()) - min(size.values()) <= 2 * max(r["size"] for r in got)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 12
    crc = {(i, zlib.crc32((t or "").encode()), len((t or "").encode()) + 1) for i, t, *_ in rows}
    assert {(r.doc_id, r.text_crc32, r["size"]) for r in got} == crc
    assert sharding.assign(docs.limit(0)).count() == 0


def test_written_shards_hold_every_row(spark, tmp_path):
    rows, docs = documents(spark)
    sharding.write_shards(docs, str(tmp_path / "out"), 4)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == len(rows) and back.select("to_shard").distinct().count() == 4
    assert sorted(back.select("doc_id", "text", "shard").collect(), key=str) == sorted(docs.select("doc_id", "text", "shard").collect(), key=str)
