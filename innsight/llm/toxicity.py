"""Toxicity grades by cumulative-link ordinal regression.

The model scores a text by the words it holds and compares the score with one
threshold for each step from a grade to the next: P(grade > k) = sigmoid(score -
threshold k).  All thresholds share the weights, so the grades stay in order and
every labelled text helps all of them.  A text's severity is its expected grade.

The features of a text are its words and their character n-grams, hashed into a fixed
number of columns, so that inflected and misspelt words count too.  Each counts once,
however often a text holds it.  A penalty on the weights leaves those of chance
features at zero.

The labels only say toxic or not.  Toxic texts are told apart by how toxic they look
to a model that was fitted on other texts, which gives grades 1 to 3.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import fsum
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Labelled texts that the model is fitted on at most, chosen by a hash of their id, and
#: their characters together; texts beyond either are left out.
SAMPLE_TEXTS = 4000
SAMPLE_CHARACTERS = 20_000_000
#: Columns that features are hashed into, and characters of an n-gram with word ends.
COLUMNS = 1 << 18
GRAM = 5
#: Features get no weight if fewer sampled texts hold them, or a larger share of those that aren't toxic.
MIN_TEXTS, MAX_SHARE = 8, 0.2
#: Models that grade each other's toxic texts, and the shares of these below grades 2 and 3.
FOLDS = 2
GRADE_SHARES = (0.5, 0.8)
#: Gradient steps, and the penalty on the sum of all weights.
STEPS, PENALTY = 200, 3e-3
#: No threshold is lower, so that a text without any telling feature isn't toxic.
LEAST_THRESHOLD = 1.0
#: Texts with a higher chance of any grade above 0 are reported as toxic.
TOXIC_CHANCE = 0.5
#: Words whose scores a task remembers.
KNOWN_WORDS = 500_000

WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> set[str]:
    """The different words of a whole text, in lower case."""
    return set(WORD.findall((text or "").lower()))


@lru_cache(KNOWN_WORDS)
def features(word: str) -> tuple[int, ...]:
    """The columns of a word and of its n-grams."""
    marked = f"<{word}>"
    grams = {marked, *(marked[i:i + GRAM] for i in range(len(marked) - GRAM + 1))}
    return tuple(sorted({crc32(g.encode()) % COLUMNS for g in grams}))


class OrdinalModel(NamedTuple):
    weights: np.ndarray  # one for each column
    thresholds: np.ndarray  # rising

    def weighted(self, word: str) -> tuple[int, ...]:
        """The features of a word that have a weight."""
        return tuple(c for c in features(word) if self.weights[c])

    def chances(self, score: float | np.ndarray) -> np.ndarray:
        """The chance of a grade above 0, above 1 and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - np.asarray(score)[..., None], -50, 50)))


class Sample(NamedTuple):
    """Which text holds which column, as pairs, and the number of texts."""
    text: np.ndarray
    column: np.ndarray
    size: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, weights[self.column], minlength=self.size)


def sample(texts: list[str | None], toxic: np.ndarray) -> Sample:
    """The features of ``texts`` that are neither rare nor common where nothing is toxic."""
    held = [np.array(sorted({c for w in words(t) for c in features(w)}), np.int32) for t in texts]
    spread, harmless = np.zeros(COLUMNS, int), np.zeros(COLUMNS, int)
    for columns, bad in zip(held, toxic):
        spread[columns] += 1
        harmless[columns] += not bad
    telling = (spread >= MIN_TEXTS) & (harmless <= MAX_SHARE * np.sum(~toxic))
    held = [columns[telling[columns]] for columns in held]
    return Sample(np.repeat(np.arange(len(held), dtype=np.int32), [len(c) for c in held]),
                  np.concatenate([np.zeros(0, np.int32), *held]), len(held))


def fit_grades(found: Sample, grade: np.ndarray, used: np.ndarray) -> OrdinalModel:
    """Fit weights and thresholds to the ``used`` texts by gradient steps on the
    likelihood, in which toxic texts and others weigh the same."""
    steps = np.arange(max(1, grade.max(initial=0)))
    above = grade[:, None] > steps  # for each text and threshold
    toxic = grade > 0
    balance = (used * np.where(toxic, 0.5 / max(1, (used & toxic).sum()), 0.5 / max(1, (used & ~toxic).sum())))[:, None]
    inside = used[found.text]
    columns, place = np.unique(found.column[inside], return_inverse=True)
    seen = Sample(found.text[inside], place, found.size)
    # Steps as long as the curvature surely allows, each carried on by the one before.
    held = np.bincount(seen.text, minlength=found.size) + 1
    bend = len(steps) / 4 * np.bincount(place, (balance[:, 0] * held)[seen.text], minlength=len(columns))
    bend_t = max((balance[:, 0] * held).sum() / 4, 1e-9)
    weights = ahead = np.zeros(len(columns))
    thresholds = ahead_t = 1.0 + steps
    for step in range(STEPS):
        miss = (OrdinalModel(ahead, ahead_t).chances(seen.scores(ahead)) - above) * balance
        slope = np.bincount(place, miss.sum(1)[seen.text], minlength=len(columns))
        moved = ahead - slope / bend
        moved = np.sign(moved) * np.maximum(np.abs(moved) - PENALTY / bend, 0)
        moved_t = np.maximum.accumulate(np.maximum(ahead_t + miss.sum(0) / bend_t, LEAST_THRESHOLD))
        ahead, ahead_t = (new + step / (step + 3) * (new - old) for new, old in ((moved, weights), (moved_t, thresholds)))
        weights, thresholds = moved, moved_t
    whole = np.zeros(COLUMNS)
    whole[columns] = weights
    return OrdinalModel(whole, thresholds)


def grades(found: Sample, toxic: np.ndarray) -> np.ndarray:
    """0 for texts that aren't toxic, else 1 to 3 by the chance that a model fitted
    on the other folds gives the text."""
    fold, chance = np.arange(found.size) % FOLDS, np.zeros(found.size)
    for k in range(FOLDS):
        model = fit_grades(found, toxic.astype(int), fold != k)
        chance = np.where(fold == k, model.chances(found.scores(model.weights))[:, 0], chance)
    if not toxic.any():
        return np.zeros(found.size, int)
    return np.where(toxic, 1 + (chance[:, None] > np.quantile(chance[toxic], GRADE_SHARES)).sum(1), 0)


def fit_model(texts: list[str | None], toxic: np.ndarray) -> OrdinalModel:
    """The model of ``texts`` with their labels (0 or 1).

    Without any toxic text, or any other, the model finds the grade it has seen."""
    found = sample(texts, toxic > 0)
    return fit_grades(found, grades(found, toxic > 0), np.ones(found.size, bool))


def fit(docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    """Fit on a bounded sample of the labelled documents, the same for each run.

    ``labels`` has doc_id and toxic (0 or 1); rows without a label are left out."""
    order = F.xxhash64("doc_id", F.lit("toxicity"))
    chosen = labels.filter("toxic is not null").select("doc_id", "toxic").orderBy(order, "doc_id", "toxic").limit(SAMPLE_TEXTS)
    so_far = Window.orderBy(order, "text", "toxic").rowsBetween(Window.unboundedPreceding, 0)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .withColumn("size", F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).over(so_far))
            .filter(F.col("size") <= SAMPLE_CHARACTERS).orderBy("size").select("text", "toxic").collect())
    return fit_model([r.text for r in rows], np.array([r.toxic for r in rows], int))


def grade_texts(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """(doc_id, severity, toxicity, toxic) for the whole text of every row.

    ``severity`` is the expected grade, ``toxicity`` the chance of any grade above
    0.  NULL counts as the empty text; repeated rows give repeated rows."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample
    names = ["doc_id", "severity", "toxicity", "toxic"]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, weighted = shared.value, lru_cache(KNOWN_WORDS)(shared.value.weighted)
        for part in parts:
            held = (set(chain.from_iterable(map(weighted, words(text.as_py())))) for text in part.column(1))
            # fsum gives the same sum in any order of the features.
            chances = [model.chances(fsum(model.weights[c] for c in columns)) for columns in held]
            severity, first = [float(c.sum()) for c in chances], [float(c[0]) for c in chances]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(severity, pa.float64()), pa.array(first, pa.float64()),
                                              pa.array([c > TOXIC_CHANCE for c in first], pa.bool_())], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        batches, "doc_id long, severity double, toxicity double, toxic boolean")
