"""Finding personal data with patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers in
their usual form.  People also repeat them in other forms: a phone number without
its plus sign, an address with "at" for the sign.  So every mention that could be
personal data becomes a node of a graph, judged by its shape and the words around it.
Nodes that follow each other are linked, and so are distant ones with the same or
similar characters.  Linked nodes share a potential that rewards equal labels.  Loopy message passing spreads what is known of
one mention over the document, and mentions that end up with a label are added to
the pattern's finds, which always stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.secrets import ARROW_SPANS, SPANS

#: What the patterns find.  Mentions that the field adds are of these kinds with ADDED behind.
KINDS = ("email", "ip", "card", "phone")
ADDED = "_repeat"
#: Documents with personal data that the potentials are fitted on at most, and their characters together.
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARACTERS = 20_000_000
#: Rounds of message passing, and the chance from which a label counts.
ROUNDS = 10
MIN_CHANCE = 0.9
#: Numbers are similar if so many digits at their end are equal; mentions with letters if all is.
SHARED_END = 7
STEPS, RATE, DECAY = 300, 0.5, 1e-3
#: Words around a mention that count, within so many characters, and the columns they are hashed to.
WORDS_AROUND, REACH, WORD_COLUMNS = 2, 40, 512

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, so long runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Anything that might be personal data in another form.
MENTION = re.compile(r"(?<![0-9])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}+"
                     r"|(?<![A-Za-z0-9._%+-])[A-Za-z0-9_%+-][A-Za-z0-9._%+-]*+(?: ?[(\[]at[)\]] ?| at )[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their sign so that texts without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def patterned(text: str) -> list[Span]:
    """(kind, start, end) of all finds of the patterns, by start, then by kind."""
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    found = [(a, 0, b) for a, b in emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text)
              if len(m[0]) <= 37 and 12 <= len(d := digits(m)) <= 19 and luhn(d)]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return [(KINDS[k], a, b) for a, k, b in sorted(found)]


class Mention(NamedTuple):
    start: int
    end: int
    label: int  # of a pattern's find: 1 to 4; 0: unknown
    core: str  # its letters and digits
    around: tuple[int, ...] = ()  # columns of the words around it


WORD = re.compile(r"[^\W\d_]{2,}")


def around(text: str, start: int, end: int) -> tuple[int, ...]:
    """The columns of the nearest words before and behind a mention."""
    before = WORD.findall(text, max(start - REACH, 0), start)[-WORDS_AROUND:]
    behind = WORD.findall(text, end, end + REACH)[:WORDS_AROUND]
    column = lambda side, word: crc32(f"{side} {word.lower()}".encode()) % WORD_COLUMNS
    return tuple({column("before", w) for w in before} | {column("behind", w) for w in behind})


def mentions(text: str, known: list[Span]) -> list[Mention]:
    """The pattern's finds and all other mentions outside them, in order."""
    core = lambda s: re.sub(r"[^a-z0-9]|(?<=[^a-z0-9])at(?=[^a-z0-9])", "", s.lower())
    nodes = [Mention(a, b, KINDS.index(kind) + 1, core(text[a:b]), around(text, a, b)) for kind, a, b in known]
    taken, i = sorted((a, b) for _, a, b in known), 0
    for m in MENTION.finditer(text):
        while i < len(taken) and taken[i][1] <= m.start():
            i += 1
        if i == len(taken) or taken[i][0] >= m.end():
            nodes.append(Mention(*m.span(), 0, core(m[0]), around(text, *m.span())))
    return sorted(nodes)


def links(nodes: list[Mention]) -> list[tuple[int, int, int]]:
    """(earlier, later, type): 0 between neighbours, 1 between distant similar mentions.

    Each unknown mention is linked with a pattern's find of the same value, or else of
    a similar one, wherever it stands, so every repeat has its evidence at first hand.
    Without such a find it is linked with the last similar mention before it.  So a
    value repeated often never gives all its pairs."""
    ends = [n.core[-SHARED_END:] if n.core.isdigit() else n.core for n in nodes]
    same, similar, last = {}, {}, {}
    for i, node in enumerate(nodes):
        if node.label:
            same.setdefault(node.core, i)
            similar.setdefault(ends[i], i)
    found = [(i - 1, i, 0) for i in range(1, len(nodes))]
    for i, (node, end) in enumerate(zip(nodes, ends)):
        if not node.label:
            other = same.get(node.core, similar.get(end, last.get(end)))
            if other is not None:
                found.append((min(other, i), max(other, i), 1))
            last[end] = i
    return found


def features(node: Mention) -> np.ndarray:
    """What a mention looks like, and which words stand around it."""
    digits = sum(c.isdigit() for c in node.core)
    seen = np.zeros(5 + WORD_COLUMNS)
    seen[:5] = 1.0, digits < len(node.core), 7 <= digits <= 11, 12 <= digits <= 19, digits > 19
    seen[[5 + column for column in node.around]] = 1.0
    return seen


class Potentials(NamedTuple):
    weights: np.ndarray  # label x feature
    agree: np.ndarray  # gain of equal labels, for each type of link


def label_chances(nodes: list[Mention], potentials: Potentials) -> np.ndarray:
    """The chance of each label for every node, by loopy message passing."""
    own = np.stack([potentials.weights @ features(n) for n in nodes])
    for i, node in enumerate(nodes):
        if node.label:  # known for sure, however many unknown mentions are linked with it
            own[i] = np.where(np.arange(own.shape[1]) == node.label, 0.0, -np.inf)
    edges = np.array(links(nodes), int).reshape(-1, 3)
    source, target = np.concatenate([edges[:, :2], edges[:, 1::-1]]).T
    gain = np.exp(potentials.agree[np.tile(edges[:, 2], 2)])[:, None]
    back = np.roll(np.arange(len(source)), len(edges))  # the same link the other way
    sent = np.zeros((len(source), own.shape[1]))
    for _ in range(ROUNDS):
        total = own.copy()
        np.add.at(total, target, sent)
        held = total[source] - sent[back]
        held = np.exp(held - held.max(1, keepdims=True))
        sent = np.log(held.sum(1, keepdims=True) + (gain - 1) * held)
        sent -= sent.max(1, keepdims=True)
    total = own.copy()
    np.add.at(total, target, sent)
    chance = np.exp(total - total.max(1, keepdims=True))
    return chance / chance.sum(1, keepdims=True)


def personal_spans(text: str, potentials: Potentials) -> list[Span]:
    """The pattern's finds and the mentions that the field labels, by start, then by kind."""
    known = patterned(text)
    nodes = mentions(text, known)
    if len(nodes) > len(known):
        for node, chance in zip(nodes, label_chances(nodes, potentials)):
            best = int(chance.argmax())
            if not node.label and best and chance[best] >= MIN_CHANCE:
                known.append((KINDS[best - 1] + ADDED, node.start, node.end))
    return sorted(known, key=lambda s: (s[1], KINDS.index(s[0].removesuffix(ADDED))))


def fit_potentials(texts: list[str]) -> Potentials:
    """Fit by pseudo-likelihood: each label given those of its neighbours.

    Every find of a pattern gives three examples, seen without the marks that gave it
    away: among its words, beside its copy, and with neither, where it is a number of
    the same shape that is no personal data.  So are the mentions of texts without any
    find."""
    rows, labels = [], []
    for text in texts:
        nodes = mentions(text, patterned(text))
        for i, node in enumerate(nodes):
            near = [n.label for n in nodes[max(0, i - 1):i] + nodes[i + 1:i + 2]]
            if node.label:
                bare = features(node._replace(around=()))
                rows += [(features(node), near, []), (bare, near, [node.label]), (bare, near, [])]
                labels += [node.label, node.label, 0]
            elif not any(n.label for n in nodes):
                rows.append((features(node), near, []))
                labels.append(0)
    size = len(KINDS) + 1
    weights, agree = np.zeros((size, 5 + WORD_COLUMNS)), np.zeros(2)
    if rows:
        seen = np.stack([r[0] for r in rows])
        count = lambda side: np.stack([np.bincount(r[side], minlength=size) for r in rows]).astype(float)
        beside, wanted = np.stack([count(1), count(2)]), np.eye(size)[labels]
        for _ in range(STEPS):
            score = seen @ weights.T + np.tensordot(agree, beside, 1)
            chance = np.exp(score - score.max(1, keepdims=True))
            miss = wanted - chance / chance.sum(1, keepdims=True)
            weights += RATE * (miss.T @ seen / len(rows) - DECAY * weights)
            agree += RATE * ((beside * miss).sum((1, 2)) / len(rows) - DECAY * agree)
    return Potentials(weights, np.maximum(agree, 0))


def fit(docs: DataFrame) -> Potentials:
    """Fit on a bounded sample of documents that may hold personal data, the same for each run."""
    order = F.xxhash64("doc_id", F.lit("personal"))
    # Long texts are left out of the sample, so its size is known before it is fetched.
    chosen = (docs.filter(F.col("text").rlike(r"@|\+[0-9]|[0-9]{4}") & (F.length("text") <= SAMPLE_CHARACTERS // SAMPLE_DOCUMENTS))
              .select("doc_id", F.xxhash64("text").alias("of")).orderBy(order, "doc_id", "of").limit(SAMPLE_DOCUMENTS).distinct())
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("of")).join(F.broadcast(chosen), ["doc_id", "of"])
    return fit_potentials([row.text for row in texts.distinct().orderBy(order, "doc_id", "text").collect()])


def find_personal_data(docs: DataFrame, potentials: Potentials) -> DataFrame:
    """(doc_id, spans): the personal data in the whole text of every row, as an
    array of kind, start and end in code points.

    A NULL or empty text has none; repeated rows give repeated rows."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in personal_spans(text.as_py() or "", potentials)]
                     for text in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, ARROW_SPANS)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, f"doc_id long, {SPANS}")
