import random
import re
from itertools import product

import numpy as np
import pytest

from innsight.llm import personal

# All personal data here is made up for these tests.
PARTS = ["a.b", "@", "x-y.example.org", ".", "..", " ", "1", "255", "256", "10.0.0.1", "4111 1111 1111 1111", "4111-1111", "+", "+49 (30) ",
         "555-0199", "é", "_", "(", "-", "2390409500648960", "\n", "007.1.2.3", "at"]


def plain(text):
    """The patterns in their simplest form, one by one."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": lambda m: True,
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)": lambda m: all(int(x) <= 255 for x in m[0].split(".")),
        r"[0-9]([\x20-]?[0-9])+": lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m)),
        r"\+[0-9][\x20().0-9-]+[0-9]": lambda m: 9 <= len(digits(m)) <= 15,
    }
    found = [(m.start(), k, m.end()) for k, (p, ok) in enumerate(kinds.items()) for m in re.finditer(p, text) if ok(m)]
    return [(personal.KINDS[k], a, b) for a, k, b in sorted(found)]


def test_patterns_equal_their_simplest_form():
    rng, found = random.Random(9), 0
    for _ in range(20000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 10)))
        assert personal.patterned(text) == plain(text), text
        found += len(plain(text))
    assert found > 3000


@pytest.fixture(scope="module")
def potentials():
    rng = random.Random(10)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    return personal.fit_potentials([f"call +1 ({number(3)}) 555-{number(4)} or u{number(3)}@mail.example.org, 10.0.{number(2)}.7"
                                    for _ in range(60)])


def test_repeats_in_another_form_share_the_label(potentials):
    text = "Call +1 (132) 555-1352 now. " + "word " * 50 + "Again: 132 555 1352, room 2017 0304 11. Order 777 888 9999."
    added = [text[a:b] for kind, a, b in personal.personal_spans(text, potentials) if kind == "phone_repeat"]
    assert added == ["132 555 1352"]
    text = "jo.doe@mail.example.org wrote; reply to jo.doe at mail.example.org, or meet at www.example.org"
    assert [(k, text[a:b]) for k, a, b in personal.personal_spans(text, potentials)] == [
        ("email", "jo.doe@mail.example.org"), ("email_repeat", "jo.doe at mail.example.org")]
    assert personal.personal_spans("Order 777 888 9999 of 777-888-9999, 12 items", potentials) == []


def test_words_around_a_number_tell_what_it_is(potentials):
    """No pattern finds anything here; mentions of one number support each other."""
    text = "please call 132 555 1352 or u12; " * 3 + "order 777 888 9999 has shipped"
    assert {(k, text[a:b]) for k, a, b in personal.personal_spans(text, potentials)} == {("phone_repeat", "132 555 1352")}


def test_messages_equal_full_enumeration_on_trees(potentials):
    text = "tel 132 555 1352, jo.doe at mail.example.org, order 777 888 9999 of 4111"
    nodes = personal.mentions(text, [])
    edges, size = personal.links(nodes), len(personal.KINDS) + 1
    assert len(edges) == len(nodes) - 1 == 2
    own = [potentials.weights @ personal.features(n) for n in nodes]
    chance = np.zeros((len(nodes), size))
    for labels in product(range(size), repeat=len(nodes)):
        score = np.exp(sum(o[k] for o, k in zip(own, labels)) + sum(potentials.agree[t] * (labels[a] == labels[b]) for a, b, t in edges))
        for i, label in enumerate(labels):
            chance[i, label] += score
    assert np.allclose(personal.label_chances(nodes, potentials), chance / chance.sum(1, keepdims=True))


@pytest.mark.parametrize("copies", [1, 2, 3, 30])
@pytest.mark.parametrize("find, copy, kind", [
    ("+1 (132) 555-1352", "132 555 1352", "phone_repeat"),
    ("jo.doe@mail.example.org", "jo.doe at mail.example.org", "email_repeat")])
def test_every_repeat_is_found_before_and_after_the_find(potentials, find, copy, kind, copies):
    repeats = f"again {copy}, order 777 888 9999; " * copies
    for text in (f"{find} {repeats}", f"{repeats} {find}", f"{repeats} {find} {repeats}"):
        added = [(k, text[a:b]) for k, a, b in personal.personal_spans(text, potentials) if k.endswith("_repeat")]
        assert added == [(kind, copy)] * text.count(copy)


def test_rows(spark, potentials):
    rows = [(1, None, 1), (2, "", 1), (3, "é a@b.org " + "1" * 50000 + "a" * 50000, 1), (3, "é a@b.org", 1), (None, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = {(r.doc_id, len(r.spans)) for r in personal.find_personal_data(docs, potentials).collect()}
    assert got == {(1, 0), (2, 0), (3, 1), (None, 0)}
    assert personal.fit(docs.limit(0)).agree.tolist() == [0, 0]
