"""Closest addresses and idle spans against plain loops."""

import datetime as dt
import random
import re

import pyarrow as pa
import pytest

from innsight.operators import addresses, vacancy


def grams(text):
    plain = re.sub(r"\s+", "", text.lower())
    return {plain[i:i + 3] for i in range(len(plain) - 2)}


@pytest.mark.parametrize("first", [0.6, 1.0])
def test_closest_texts_equal_those_of_all_pairs(spark, monkeypatch, first):
    monkeypatch.setattr(addresses, "FIRST_SHARE", first)
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcé", k=rng.randint(1, 5)))
    known = [" ".join(word() for _ in range(rng.randint(1, 4))) + rng.choice(["", ",UP", " x"]) for _ in range(120)]
    wanted = [t.upper().replace("A", "b", 1) for t in known[:40]] + [word() + word() for _ in range(40)] + ["", "zzzz", "ab", known[3]]
    table = lambda texts: spark.createDataFrame([(t,) for t in [*texts, None, texts[0]]], "address string")
    for r in addresses.closest_texts(table(wanted), table(known)).collect():
        scores = {k: len(grams(r.text) & grams(k)) / max(len(grams(r.text) | grams(k)), 1) for k in known}
        best = max(scores.values())
        assert r.score == pytest.approx(best, abs=1e-12), r
        assert r.known_text == (min(k for k in known if scores[k] == best) if best else None)
    assert addresses.closest_texts(table(wanted), table(known)).count() == len(set(wanted))


def test_each_block_hands_on_one_row_for_each_text(spark, monkeypatch):
    texts = [f"grand hotel {i}" for i in range(60)]
    table = lambda rows: pa.table({"text": [t.encode() for t in rows], "plain": [t.replace(" ", "") for t in rows]})
    found = addresses._best_of_block(table(["hotel 7", "xyz"]), table(texts))
    assert found.to_pylist() == [{"text": b"hotel 7", "known_text": b"grand hotel 7", "score": 4 / 9}]
    frame = lambda rows: spark.createDataFrame([(t,) for t in rows], "address string")
    monkeypatch.setattr(addresses, "BLOCK_TEXTS", 7)  # several blocks on both sides
    got = {r.text: (r.known_text, r.score) for r in addresses.closest_texts(frame(texts[:20]), frame(texts)).collect()}
    assert got == {t: (t, 1.0) for t in texts[:20]}


def test_idle_spans_fill_the_days_between_nights(spark):
    rng, first = random.Random(3), dt.date(2017, 1, 1)
    stays = [(i, rng.randint(1, 4), rng.randint(0, 200), rng.randint(0, 32)) for i in range(90)]
    rows = [(i, hotel, str(first + dt.timedelta(day)), str(first + dt.timedelta(day + n)), dt.datetime(2016, 1, 2)) for i, hotel, day, n in stays]
    rows += [(0, 9, "2017-01-01", "2017-01-05", dt.datetime(2016, 1, 1)), (900, None, "2017-01-01", "2017-01-05", None), (901, 9, "x", None, None)]
    found = vacancy.idle_spans(spark.createDataFrame(rows + rows[:5], "id long, hotel_id long, srch_ci string, srch_co string, date_time timestamp"))
    idle = {(r.hotel_id, (r.first_day - first).days + i) for r in found.collect() for i in range(r.days)}
    nights = {(hotel, day + i) for _, hotel, day, n in stays if 1 <= n <= 29 for i in range(n)}
    span = lambda hotel: [d for h, d in nights if h == hotel]
    assert idle == {(h, d) for h in range(1, 5) for d in range(min(span(h)), max(span(h)) + 1)} - nights
    assert all(r.days == (r.last_day - r.first_day).days + 1 for r in found.collect())
