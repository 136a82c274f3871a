"""Scanning texts for credentials with one automaton for all rules.

One pass over the bytes of a text, from its end to its start, runs every rule at
once and notes where matches of each rule start.  From the first start that isn't
inside an earlier match, the rule's own automaton reads on to the longest match.
Matches are thus the leftmost ones that don't overlap, for each rule on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.automaton import compile_patterns, linked

SPANS = "spans array<struct<kind: string, start: int, end: int>>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


class Rule(NamedTuple):
    """``pattern`` finds a match; it counts if its last group, or all of it where
    there is none, has at least ``least`` characters."""
    kind: str
    pattern: str
    least: int


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),  # the length is in the pattern, as any word may start with a hex digit
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]+", 24),
    Rule("map_key", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----", 0),
)


class Scanner:
    """The compiled rules."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.starts = linked(*compile_patterns([r.pattern for r in rules], reverse=True, anywhere=True))
        self.each = [linked(*compile_patterns([r.pattern])) for r in rules]
        self.exact = [re.compile(r.pattern) for r in rules]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, start, end) of every match in code points, by start, then by rule."""
        data = text.encode("utf-8", "replace")
        starts: dict[int, list[int]] = {}
        state = self.starts
        for back, byte in enumerate(data[::-1], 1):
            state = state[byte]
            if state[256]:
                for rule in state[256]:
                    starts.setdefault(rule, []).append(len(data) - back)
        found = []
        for rule, places in starts.items():
            end = 0
            for start in reversed(places):
                if start >= end:
                    end = self._longest(rule, data, start)
                    match = self.exact[rule].fullmatch(data[start:end].decode("ascii"))
                    if len(match[match.lastindex or 0]) >= self.rules[rule].least:
                        found.append((start, rule, end))
        place = _code_points(data, {x for start, _, end in found for x in (start, end)})
        return [(self.rules[rule].kind, place[start], place[end]) for start, rule, end in sorted(found)]

    def _longest(self, rule: int, data: bytes, start: int) -> int:
        """Where the longest match that begins at ``start`` ends."""
        state, end = self.each[rule], start
        for i in range(start, len(data)):
            state = state[data[i]]
            if state[256]:
                end = i + 1
            elif state[257]:
                break
        return end


def _code_points(data: bytes, offsets: set[int]) -> dict[int, int]:
    """The code point at which each byte offset lies."""
    place, last, points = {}, 0, 0
    for offset in sorted(offsets):
        points += len(data[last:offset].decode("utf-8"))
        place[offset], last = points, offset
    return place


@lru_cache(maxsize=4)
def scanner_for(rules: tuple[Rule, ...]) -> Scanner:
    """One scanner for each Python worker."""
    return Scanner(rules)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, spans): the credentials in the whole text of every row, as an
    array of kind, start and end in code points.

    A NULL or empty text has none; repeated rows give repeated rows."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = scanner_for(rules)
        for part in parts:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in scanner.spans(text.as_py() or "")]
                     for text in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, ARROW_SPANS)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, f"doc_id long, {SPANS}")


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with every span replaced by its kind in angle brackets."""
    out, last = [], 0
    for kind, start, end in spans:
        if start >= last:
            out += [text[last:start], f"<{kind}>"]
        last = max(last, end)
    return "".join(out) + text[last:]
