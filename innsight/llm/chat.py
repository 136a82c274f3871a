"""Formatting conversations into training windows of a bounded size.

A conversation becomes one or more windows of whole turns.  Every window starts
with the system turns and some of the turns before it, so that the model sees what
an answer refers to.  Running sums of the turns' tokens say where a window ends and
how much history fits.  Only the assistant turns that a window shows for the first
time count for the loss; repeated ones are masked.

The template marks each turn with control strings.  Where a text holds the start of
one, a backslash goes before it, and before each backslash, so texts can be read
back exactly and can't pose as turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate, groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens in a window, and those of them that repeated system turns and other repeated
#: turns may take.  A turn counts one more for its marks.
WINDOW_TOKENS = 1024
SYSTEM_TOKENS = 256
HISTORY_TOKENS = 256

TURN = re.compile(r"<\|turn ((?:[^\\|<\[]|\\.)*)\|>((?:[^\\<\[]|\\.)*)<\|end\|>", re.S)
ESCAPED = re.compile(r"[\\<\[|]")


def escape(text: str) -> str:
    """``text`` without any character that could begin a control string."""
    return ESCAPED.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


class Turn(NamedTuple):
    role: str
    text: str
    tokens: int


def count_tokens(text: str) -> int:
    """Words and marks, close to what a tokenizer counts; pass another function for its exact count."""
    return len(re.findall(r"\w+|[^\w\s]", text))


def render(turns: list[Turn], fresh: int) -> tuple[str, list[tuple[int, int]], int]:
    """(text, loss, repeated): the turns in the template.  ``loss`` has start and
    end of each assistant text from turn ``fresh`` on, in code points of ``text``."""
    out, loss, at = [], [], 0
    for i, turn in enumerate(turns):
        head, body = f"<|turn {escape(turn.role)}|>", escape(turn.text)
        if i >= fresh and turn.role == "assistant":
            loss.append((at + len(head), at + len(head) + len(body)))
        out.append(f"{head}{body}<|end|>")
        at += len(out[-1])
    return "".join(out), loss, fresh


def fitting(turns: list[Turn], budget: int) -> list[Turn]:
    """As many of the first ``turns`` as fit the budget."""
    sums = accumulate(t.tokens + 1 for t in turns)
    return turns[:sum(total <= budget for total in sums)]


def windows(turns: Iterator[Turn], budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS, system: int = SYSTEM_TOKENS
            ) -> Iterator[tuple[str, list[tuple[int, int]], int]]:
    """The windows of one conversation.

    Every window begins with the leading system turns, as far as they fit ``system``
    tokens, then the last turns before it, as far as they fit ``history``.  New turns
    follow until the budget is spent.  A turn larger than a window gets one of its own,
    which is then too large; no turn is cut or left out."""
    lead: list[Turn] = []  # leading system turns that are repeated
    before: list[Turn] = []  # the last turns shown
    cost = lambda shown: sum(t.tokens + 1 for t in shown)
    leading, turn = True, next(turns, None)
    while turn is not None:
        room = budget - cost(lead)
        # History gives way before the next turn would not fit.
        past = fitting(before[::-1], min(history, room - cost([turn])))[::-1]
        fresh, room = [], room - cost(past)
        while turn is not None and (not fresh or cost([turn]) <= room):
            fresh.append(turn)
            room -= cost([turn])
            turn = next(turns, None)
        yield render(lead + past + fresh, len(lead) + len(past))
        shown = 0
        while leading and shown < len(fresh):
            leading = fresh[shown].role == "system" and cost(lead + fresh[shown:shown + 1]) <= min(system, budget // 4)
            lead, shown = (lead + fresh[shown:shown + 1], shown + 1) if leading else (lead, shown)
        before = fitting((before + fresh[shown:])[::-1], history)[::-1]


def read_window(text: str, repeated: int) -> list[tuple[str, str]]:
    """(role, text) of the turns that a window shows for the first time."""
    return [(unescape(role), unescape(body)) for role, body in TURN.findall(text)][repeated:]


def _ordered(conversations: DataFrame) -> DataFrame:
    """The rows of each conversation side by side in one partition, by turn."""
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def format_conversations(conversations: DataFrame, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """(conv_id, window, text, loss, repeated) for every window of every conversation.

    ``loss`` holds start and end of the texts to learn, ``repeated`` the number of
    turns shown before.  Rows go by turn, a NULL turn first; rows that tie go by
    role and text, and repeated rows are turns of their own.  A NULL role or text is
    empty.  Rows stream through a task in order, so a very long conversation takes
    time there but no more memory."""
    def made(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for part in parts for row in zip(part["conv_id"].astype("Int64"), part["role"], part["text"]))
        found = []
        for conv_id, turns in groupby(rows, key=lambda row: None if pd.isna(row[0]) else int(row[0])):
            each = windows((Turn(role, text, count_tokens(text)) for _, role, text in turns), budget, history)
            for i, (text, loss, repeated) in enumerate(each):
                found.append((conv_id, i, text, [{"start": a, "end": b} for a, b in loss], repeated))
                if len(found) == 1000:
                    yield frame(found)
                    found = []
        yield frame(found)

    def frame(found: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(found, columns=["conv_id", "window", "text", "loss", "repeated"])
        return out.astype({"conv_id": "Int64"})

    return _ordered(conversations).mapInPandas(
        made, "conv_id long, window int, text string, loss array<struct<start: int, end: int>>, repeated int")


def read_back(formatted: DataFrame) -> DataFrame:
    """(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars) for
    every conversation, read from its windows alone.

    The digests cover role and text of every turn, each with a line break behind it,
    and the texts to learn, with nothing between them."""
    def made(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for part in parts for row in zip(part["conv_id"].astype("Int64"), part["text"], part["loss"], part["repeated"]))
        found = []
        for conv_id, each in groupby(rows, key=lambda row: None if pd.isna(row[0]) else int(row[0])):
            n_turns = loss_chars = chars = 0
            turns, learned = sha256(), sha256()
            for _, text, loss, repeated in each:
                chars += len(text)
                for role, body in read_window(text, repeated):
                    n_turns += 1
                    turns.update(f"{role}\n{body}\n".encode())
                for span in loss:
                    answer = unescape(text[span["start"]:span["end"]])
                    loss_chars += len(answer)
                    learned.update(answer.encode())
            found.append((conv_id, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), chars))
        yield pd.DataFrame(found, columns=columns).astype({"conv_id": "Int64"})

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInPandas(
        made, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
