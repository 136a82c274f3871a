import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import xxhash

from innsight.llm import exact, simhash

SCHEMA = "doc_id long, text string, key string, fp int"


def documents(spark):
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
    base = [words(60) for _ in range(40)]
    texts = [" ".join(w) for w in base] + [" ".join(w[:-1] + ["changed"]) for w in base] + [" \n".join(w) for w in base[:9]]
    texts += [None, "", " ", "a", "A", "a  b", "a\tb ", "a b "] + ["hot  copy"] * 70 + ["x " * 20000]
    rows = [(i, t, "k", 1) for i, t in enumerate(texts)] + [(3, texts[3], "k", 1), (None, "no id", None, None)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_exact_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact, "BUCKET_KEYS", 2)  # so that buckets split
    rows, docs = documents(spark)
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[norm(t)].append(i)
    want = []
    for i, t, *_ in rows:
        keep = min((x for x in groups[norm(t)] if x is not None), default=None)
        want.append((i, keep, len(groups[norm(t)]), i == keep, hashlib.sha256(norm(t).encode()).hexdigest()))
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in exact.exact_duplicates(docs).collect())
    kept = exact.drop_copies(docs)
    assert kept.schema == docs.schema
    assert sorted(repr(r.doc_id) for r in kept.collect()) == sorted({repr(w[0]) for w in want if w[3]})
    assert exact.drop_copies(docs.limit(0)).count() == 0


def test_texts_with_equal_keys_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(exact.F, "xxhash64", lambda *_: exact.F.lit(7).cast("long"))
    _, docs = documents(spark)
    sizes = exact.exact_duplicates(docs).groupBy("text_sha256").count().collect()
    got = {(r.text_sha256, r.group_size) for r in exact.exact_duplicates(docs).collect()}
    assert got == {(r.text_sha256, r["count"]) for r in sizes}


def test_a_copy_does_not_drop_another_text_of_its_id(spark):
    one, two = (" ".join(f"{w}{i}" for i in range(60)) for w in ("one", "two"))
    docs = spark.createDataFrame([(1, one), (5, one), (5, two), (5, two)], "doc_id long, text string")
    for kept in (exact.drop_copies(docs), simhash.keep_one_each(docs)):
        assert sorted(map(tuple, kept.collect())) == [(1, one), (5, two)]


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(values, bits):
    seen = {}
    for v in values:
        if v not in seen:
            seen[v], todo = v, [v]
            while todo:
                a = todo.pop()
                for b in values:
                    if b not in seen and (a ^ b).bit_count() <= bits:
                        seen[b] = v
                        todo.append(b)
    return seen


def test_near_duplicates_equal_brute_force(spark):
    rows, docs = documents(spark)
    want_fp = [brute_fingerprint(t) for _, t, *_ in rows]
    group = brute_components(sorted(set(want_fp)), 4)
    smallest = defaultdict(lambda: None)
    for (i, *_), fp in zip(rows, want_fp):
        if i is not None:
            smallest[group[fp]] = i if smallest[group[fp]] is None else min(i, smallest[group[fp]])
    want = [(i, fp, smallest[group[fp]]) for (i, *_), fp in zip(rows, want_fp)]
    got = [(r.doc_id, r.fp % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    assert simhash.keep_one_each(docs).count() == len({w[2] for w in want if w[0] is not None}) + 1
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_dense_buckets_in_blocks_connect_the_same(spark, monkeypatch):
    rng = random.Random(6)
    values = {0, 2**64 - 1}
    for _ in range(12):  # chains of small changes, and lone values
        v = rng.getrandbits(64)
        for _ in range(25):
            values.add(v)
            for _ in range(rng.randint(1, 6)):
                v ^= 1 << rng.randrange(64)
    want = brute_components(sorted(values), 4)
    distinct = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in values], "fp long")
    for block in (simhash.MAX_BLOCK, 70):
        monkeypatch.setattr(simhash, "MAX_BLOCK", block)
        found = {(r.a % 2**64, r.b % 2**64) for r in simhash.near_links(distinct, 4).collect()}
        assert all((a ^ b).bit_count() <= 4 for a, b in found)
        reach = defaultdict(set)
        for a, b in found:
            reach[a].add(b), reach[b].add(a)
        for v in values:
            todo, seen = [v], {v}
            while todo:
                new = reach[todo.pop()] - seen
                seen |= new
                todo += new
            assert seen == {w for w in values if want[w] == want[v]}
