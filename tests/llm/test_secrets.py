import random
import re

from innsight.llm import secrets

# All credentials here are made up for these tests.
PARTS = ["password", "PassWd", "secret", "token", "api_key", "apikey", ": ", "=", '"', "'", " ", "abcdefgh", "x1/+_.=-", "é🙂",
         "AKIA", "ABCD1234EFGH", "0123456789abcdef", "deadbeef" * 4, "ghp_", "AIza", "xoxb-", "Zz9" * 14, "\n", "",
         "-----BEGIN RSA PRIVATE KEY-----"]


def plain(text):
    """Every rule on its own, with the regular-expression library."""
    found = []
    for place, rule in enumerate(secrets.RULES):
        for m in re.finditer(rule.pattern, text):
            if len(m[m.lastindex or 0]) >= rule.least:
                found.append((m.start(), place, rule.kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_one_pass_equals_every_rule_alone():
    rng, scanner, found = random.Random(7), secrets.Scanner(), 0
    for _ in range(4000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14)))
        assert scanner.spans(text) == plain(text), text
        found += len(plain(text))
    assert found > 1000


def test_a_dropped_match_is_not_retried():
    assert secrets.Scanner().spans("secret: token: abcdefghijk") == []


def test_rows(spark):
    rows = [(1, None, 1), (2, "", 1), (3, "é token=abcdefgh1 " + "a" * 50000, 1), (3, "é token=abcdefgh1", 1), (None, "x", 1)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans int"))
    got = {(r.doc_id, len(r.spans)) for r in found.collect()}
    assert found.count() == 5 and got == {(1, 0), (2, 0), (3, 2), (3, 1), (None, 0)}
    assert secrets.redact("é token=abcdefgh1!", [("assign", 2, 17)]) == "é <assign>!"
