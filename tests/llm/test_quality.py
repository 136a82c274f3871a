import math
import random
import re

import pytest
from innsight.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    """The counts of one text, by brute force."""
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_brute_force_on_odd_rows(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "a", "a a a a", "a b c a b c", "x\ny\nx\n\n \n x", "é 日本 #*|<> 🙂 🙂", "a b c d"]
    texts += [" ".join(rng.choice("abcd") for _ in range(rng.randint(3, 90))) for _ in range(60)]
    rows = [(i, t, None, "s", i) for i, t in enumerate(texts)] + [(0, "twice", "en", None, 0), (None, "a b", "en", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")
    got = sorted((repr(r[0]), *r[1:7]) for r in quality.quality_report(docs).collect())
    want = sorted((repr(i), *(m := measures(t)), m[0] < 50 or 100 * m[4] > 50 * m[0]) for i, t, *_ in rows)
    assert got == want


def test_outliers_go_and_usual_texts_stay(spark):
    rng = random.Random(2)
    text = lambda end="": " ".join(f"w{rng.randint(0, 10**6)}{end}" for _ in range(80))
    rows = [(i, text(), "en", f"s{i % 3}", "x") for i in range(400)] + [(1000, text(" $$$ |"), "en", "s0", "x")]
    rows += [(2000 + i, text(" |"), "tables", "s0", "x") for i in range(150)]  # usual in its own group
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string")
    kept = quality.keep_good(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {1000}
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_cutoffs_equal_those_of_plain_loops_and_move_little_with_one_document(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["en", "de", None]), f"s{min(3, int(rng.expovariate(1)))}") for i in range(300)]
    shares = [[rng.choice([0.0, rng.random() / 5]) for _ in quality.SHARES] for _ in rows]

    def found(n):
        names = ", ".join(f"{s} double" for s in quality.SHARES)
        table = spark.createDataFrame([((i, lang, source), 90, 0, *x) for (i, lang, source), x in zip(rows[:n], shares)],
                                      f"doc struct<doc_id: long, lang: string, source: string>, n_words int, n_repeat_words int, {names}")
        return {(r.lang, r.source): r.cutoff for r in quality.adaptive_cutoffs(table).collect()}

    def cutoff(values, slack):
        upper, lower = (sorted(values)[math.ceil(q * len(values)) - 1] for q in (0.75, 0.25))
        return upper + quality.SPREADS * (upper - lower) + slack

    got = found(300)
    for lang, source in {row[1:] for row in rows}:
        for k, (name, slack) in enumerate(quality.SLACK.items()):
            want = cutoff([x[k] for x in shares], slack)
            for group in ([x[k] for r, x in zip(rows, shares) if r[1] == lang],
                          [x[k] for r, x in zip(rows, shares) if r[1:] == (lang, source)]):
                want = (len(group) * cutoff(group, slack) + 100 * want) / (len(group) + 100)
            assert got[lang, source][name] == pytest.approx(want, rel=0.1)
    before = found(299)
    assert all(abs(a - b) < 0.1 for group in before for a, b in zip(before[group], got[group]))
