import hashlib
import random
import re

import numpy as np
import pytest

from innsight.llm import queries, repeats


def runs_by_hand(text, min_words, min_periods):
    """Every period is tried at every place."""
    found = {}
    for period in range(1, len(text) // min_periods + 1):
        start = 0
        while start + period < len(text):
            end = start
            while end + period < len(text) and text[end] == text[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_words, min_periods * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def periodic(rng):
    text = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randint(0, 70))]
    if len(text) > 10:
        start, period = rng.randrange(len(text)), rng.randint(1, 7)
        for i in range(start + period, len(text)):
            text[i] = text[i - period]
    return text


@pytest.mark.parametrize("least", [(2, 2), (6, 4)])
def test_runs_equal_those_found_by_hand(monkeypatch, least):
    monkeypatch.setattr(repeats, "STEP_SUFFIXES", 20)
    rng = random.Random(5)
    for text in (periodic(rng) for _ in range(500)):
        assert [tuple(r) for r in repeats.find_runs(np.array(text, np.int64), *least).tolist()] == runs_by_hand(text, *least), text


@pytest.mark.parametrize("batch", [300_000, 40])
def test_report_on_documents(spark, monkeypatch, batch):
    monkeypatch.setattr(repeats, "BATCH_WORDS", batch)
    # Made-up texts of few different words, with white space of several kinds.
    rng = random.Random(6)
    texts = [rng.choice([" ", "\n", "  "]).join(f"w{w}\xa0" for w in periodic(rng)) for _ in range(200)]
    texts += [None, "", " \t ", "one", "ha " * 50_000, "a b " * 7 + "c", "a b " * 7 + "c", "x\x1cy " * 9]
    rows = [(i // 2, text, "s", 7) for i, text in enumerate(texts)] + [(None, "b " * 6, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, period int").repartition(3)

    def wanted(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, len(words), 1)] if len(words) > 1000 else runs_by_hand(words, 6, 4)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        start, length, period = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        return (doc_id, len(runs), start, length, period, length and 1000 * length // period,
                digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)), digest(kept))

    got = [tuple(row) for row in queries.repeat_report(docs).collect()]
    assert sorted(got, key=str) == sorted((wanted(i, text) for i, text, *_ in rows), key=str)


def test_no_documents(spark):
    assert repeats.collapse_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
