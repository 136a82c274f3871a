"""Stretches of text that repeat the same words over and over.

A run is a stretch of words with a period: words that far apart are equal.  Runs are
found through an enhanced suffix array over words, without building a tree.  Two
suffixes that lie in different children of the LCP interval of depth d and start d
words apart begin a square: the same d words twice, which the next word doesn't go on
with.  Every run ends in exactly one such square of its period.  So for each interval
only the suffixes of its smaller child are looked at, and the inverse suffix array
tells whether the suffix d words before or behind lies in the other child.  Squares
are rotated to the left as far as they stay squares, which gives the runs.

All documents of a batch share one array.  Words of different documents count as
different, so no run leaves its document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from innsight.llm.text import words

#: A run has at least this many words, and this many periods.
MIN_WORDS = 6
MIN_PERIODS = 4
#: Documents are searched together up to this many words; a longer one alone.
BATCH_WORDS = 300_000
#: Suffixes looked at in one step.
STEP_SUFFIXES = 2_000_000


class SuffixArray:
    """``order``: the suffixes of ``text`` in order; ``place``: its inverse.

    ``levels[k]`` numbers the stretches of 2**k words: equal numbers, equal words.
    They give the common length of any two suffixes or prefixes in a few steps."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
        self.levels = [rank]
        self.order = np.argsort(rank, kind="stable")
        open_ = self._shared(rank)
        while len(open_):
            # Only suffixes that still tie with a neighbour are sorted again.
            step = 1 << (len(self.levels) - 1)
            rows = self.order[open_]
            behind = np.where(rows + step < n, rank[np.minimum(rows + step, n - 1)] + 1, 0)
            group = rank[rows]
            again = np.lexsort((behind, group))
            rows, behind, group = rows[again], behind[again], group[again]
            self.order[open_] = rows
            # A number is the place of the first suffix that has it.
            new = np.concatenate(([True], (behind[1:] != behind[:-1]) | (group[1:] != group[:-1])))
            rank = rank.copy()
            rank[rows] = open_[np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))]
            self.levels.append(rank)
            open_ = open_[self._tied(rank[rows])]
        self.place = np.empty(n, np.int64)
        self.place[self.order] = np.arange(n)

    def _shared(self, rank: np.ndarray) -> np.ndarray:
        """Renumbers the first level by place and returns the places that tie."""
        ordered = rank[self.order]
        first = np.concatenate(([True], ordered[1:] != ordered[:-1])) if len(rank) else np.empty(0, bool)
        number = np.maximum.accumulate(np.where(first, np.arange(len(rank)), 0))
        rank[self.order] = number
        return np.flatnonzero(self._tied(number))

    @staticmethod
    def _tied(ordered: np.ndarray) -> np.ndarray:
        same = ordered[1:] == ordered[:-1]
        return np.concatenate((same, [False])) | np.concatenate(([False], same)) if len(ordered) else np.empty(0, bool)

    def common_ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words the suffixes at ``a`` and ``b`` share; they must differ."""
        n, length = len(self.place), np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            i, j = a + length, b + length
            inside = np.maximum(i, j) + (1 << k) <= n
            level = self.levels[k]
            same = inside & (level[np.minimum(i, n - 1)] == level[np.minimum(j, n - 1)])
            length += same.astype(np.int64) << k
        return length

    def common_behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal straight before ``a`` and ``b``."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            i, j = a - length - (1 << k), b - length - (1 << k)
            level = self.levels[k]
            same = (np.minimum(i, j) >= 0) & (level[np.maximum(i, 0)] == level[np.maximum(j, 0)])
            length += same.astype(np.int64) << k
        return length


def _reach(lcp: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The interval of each entry of ``at``: from the last smaller entry before it
    to the first smaller or equal one behind, both exclusive."""
    n = len(lcp)
    least, width = [lcp], 1
    while 2 * width <= n:
        least.append(np.minimum(least[-1][:-width], least[-1][width:]))
        width *= 2
    left, right, own = at.copy(), at + 1, lcp[at]
    for k in reversed(range(len(least))):
        step, table = 1 << k, least[k]
        fits = left - step >= 0
        left -= (fits & (table[np.maximum(left - step, 0)] >= own)).astype(np.int64) << k
        fits = right + step <= n
        right += (fits & (table[np.minimum(right, len(table) - 1)] > own)).astype(np.int64) << k
    return left - 1, right


def find_runs(text: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """(start, length, period) of every run in ``text``, an array of word numbers, by
    start, then period.  A run's period is its smallest, and no neighbouring word
    carries it on."""
    if len(text) < 2:
        return np.empty((0, 3), np.int64)
    suffixes = SuffixArray(text)
    order, place = suffixes.order, suffixes.place
    lcp = np.concatenate(([0], suffixes.common_ahead(order[:-1], order[1:])))  # with the suffix before
    split = np.flatnonzero(lcp)
    before, behind = _reach(lcp, split)
    # The interval [before, behind) of suffixes falls into two parts at ``split``.
    before = np.maximum(before, 0)
    smaller_left = split - before <= behind - split
    begin, end = np.where(smaller_left, before, split), np.where(smaller_left, split, behind)
    other, other_end = np.where(smaller_left, split, before), np.where(smaller_left, behind, split)
    squares, done = [], 0
    total = np.cumsum(end - begin)
    while done < len(split):
        stop = max(done + 1, int(np.searchsorted(total, (total[done - 1] if done else 0) + STEP_SUFFIXES, "right")))
        count = (end - begin)[done:stop]
        which = np.repeat(np.arange(done, stop), count)
        member = order[np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + begin[which]]
        depth = lcp[split[which]]
        for partner in (member + depth, member - depth):
            at = place[np.clip(partner, 0, len(text) - 1)]
            found = (partner >= 0) & (partner < len(text)) & (at >= other[which]) & (at < other_end[which])
            squares.append(np.stack((np.minimum(member, partner)[found], depth[found])))
        done = stop
    start, period = np.concatenate(squares, axis=1) if squares else np.empty((2, 0), np.int64)
    stop = start + 2 * period
    start = start - suffixes.common_behind(start, start + period)
    # A multiple of the period gives the same stretch again: the smallest one stays.
    by = np.lexsort((period, stop, start))
    start, stop, period = start[by], stop[by], period[by]
    first = np.concatenate(([True], (start[1:] != start[:-1]) | (stop[1:] != stop[:-1]))) if len(by) else np.empty(0, bool)
    long = first & (stop - start >= np.maximum(min_words, min_periods * period))
    runs = np.stack((start, stop - start, period), axis=1)[long]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _batches(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of documents of up to ``BATCH_WORDS`` words, or of one document."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BATCH_WORDS, "right")) - 1)
        yield start, stop
        start = stop


def collapse_repeats(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of ``docs``.

    ``runs`` has start, length and period, in words from 0, of every run in the whole
    text.  ``collapsed`` is the text with only the first period of each run, its words
    joined by one blank.  NULL counts as the empty text, which has no runs and stays
    empty.  Repeated rows each give a row; other columns are left out."""
    schema = StructType.fromDDL("doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")

    def searched(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for part in parts:
            texts = part.column(1)
            offsets = texts.offsets.to_numpy().astype(np.int64)
            for start, stop in _batches(offsets):
                held, at = texts.values[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start]
                sizes = np.diff(at)
                doc = np.repeat(np.arange(len(sizes)), sizes)
                word = held.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
                runs = find_runs(doc * (len(word) + 1) + word, min_words, min_periods)
                # Words behind the first period of a run go.
                change = np.zeros(len(word) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                keep = np.cumsum(change[:-1]) == 0
                kept = np.concatenate(([0], np.cumsum(keep)))[at]
                left = pa.ListArray.from_arrays(pa.array(kept, pa.int32()), held.filter(pa.array(keep)))
                of = np.searchsorted(at, runs[:, 0], "right") - 1
                spans = pa.StructArray.from_arrays([pa.array(runs[:, 0] - at[of]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
                                                   fields=list(arrow.field("runs").type.value_type))
                bounds = np.searchsorted(of, np.arange(len(sizes) + 1))
                listed = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans).cast(arrow.field("runs").type)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0)[start:stop], pa.array(sizes), listed, pc.binary_join(left, " ")], schema=arrow)

    return docs.select(F.col("doc_id").cast("long"), words(F.col("text")).alias("words")).mapInArrow(searched, schema)
