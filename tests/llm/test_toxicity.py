import os
import random

import numpy as np
from pyspark.sql import functions as F

from innsight.llm import toxicity


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod("doc_id", F.lit(4)) == 0
    model = toxicity.fit(docs, labels.filter(~held_out))
    assert list(model.thresholds) == sorted(model.thresholds)
    graded = toxicity.grade_texts(docs, model).join(
        labels.filter(held_out).select("doc_id", F.col("toxic").alias("label")), "doc_id")
    found = {(r.label, r.toxic): r["count"] for r in graded.groupBy("label", "toxic").count().collect()}
    caught, missed = found.get((1, True), 0), found.get((1, False), 0)
    wrong, right = found.get((0, True), 0), found.get((0, False), 0)
    # Some texts labelled toxic hold none of the wording that the others share.
    assert caught > 0.85 * (caught + missed) and wrong < 0.005 * (wrong + right), found


def test_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 1), (3, "fine words " * 9000, 1), (3, "fine", 1), (None, "awful", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, severity int")
    weights = np.zeros(toxicity.COLUMNS)
    weights[toxicity.features("awful")[0]] = 9.0
    model = toxicity.OrdinalModel(weights, np.array([1.0, 2.0, 20.0]))
    got = {(r.doc_id, r.toxic) for r in toxicity.grade_texts(docs, model).collect()}
    assert got == {(1, False), (2, False), (3, False), (None, True)}
    none = toxicity.fit(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    assert not toxicity.grade_texts(docs, none).filter("toxic").count()


def test_severity_rises_with_the_insults_in_a_text():
    # Made-up words; the first two stand for insults, and labels only say that a text has any.
    rng = random.Random(4)
    usual = ["".join(rng.choices("aeionrst", k=6)) for _ in range(300)]
    text = lambda insults: " ".join(rng.sample(usual, 40) + insults)
    texts = [text([]) for _ in range(300)] + [text(["grubface"]) for _ in range(60)] + [text(["grubface", "muckwit"]) for _ in range(60)]
    model = toxicity.fit_model(texts, np.repeat([0, 1], [300, 120]))

    def severity(words):
        return model.chances(sum(model.weights[c] for c in {c for w in words for c in model.weighted(w)})).sum()

    assert severity(usual[:40]) < severity(["grubfaces"]) < severity(["grubfaces", "muckwits"])
    assert model.chances(0.0)[0] < toxicity.TOXIC_CHANCE < model.chances(sum(model.weights[list(toxicity.features("grubface"))]))[0]
