"""Quality rules whose cutoffs adapt to each language and source.

Every text gets a few measures (symbols, capitals, repeated lines and words).
For each (language, source) the distribution of a measure is kept as a quantile
sketch: counts of values in buckets whose bounds grow by a fixed ratio.  Such
sketches merge by adding counts, in any order and with the same result, which also
gives the cutoffs of each language and of the whole corpus.  The fewer documents a
source has, the more it leans on those of its language, and a language on those of
the corpus.  A document is rejected where a measure lies far above the upper quartile
of its group.

Built-in functions only: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.text import small, words
from innsight.session import stored

#: Shares in 0..1 that the adaptive rules bound from above, each with the distance from
#: the upper quartile that is never an outlier.  One repeated line in a short text is usual.
SLACK = {"symbol_share": 0.05, "mark_share": 0.1, "capital_share": 0.1, "dup_line_share": 0.5, "repeat_share": 0.45}
SHARES = tuple(SLACK)
#: Ratio of neighbouring bucket bounds: a quantile is off by 2 % at most.
BUCKET_RATIO = 1.02
#: Shares below this count as zero.
LEAST_SHARE = 1e-4
#: A cutoff is the upper quartile plus SPREADS interquartile ranges plus the share's SLACK.
SPREADS = 4.0
#: The cutoffs of the wider group weigh as much as so many documents of the group itself.
BORROWED_DOCUMENTS = 100
#: Up to this many (language, source) groups the cutoffs are broadcast.
BROADCAST_GROUPS = 100_000


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` as struct ``doc`` with the measures of each whole text beside it.

    n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (words inside a three-word window that the text holds at least twice) and
    the SHARES.  A NULL text has no words; its measures are 0."""
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    without = lambda column, pattern: F.regexp_replace(column, pattern, "")
    count = lambda pattern: F.length(without(F.col("rest"), pattern)).cast("long")
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(F.struct("*").alias("doc")).select(
        "doc", words(text).alias("w"), lines.alias("lines"),
        # The few characters that the counts below look at.
        without(text, r"[a-z\x20\x09-\x0D]+").alias("rest"))
    hashed = split.select(
        "doc", "rest", F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        # One hash per three-word window, by the window's position.
        F.transform(F.slice("w", F.lit(3), F.greatest(F.size("w") - 2, F.lit(0))),
                    lambda third, i: F.xxhash64(F.get("w", i), F.get("w", i + 1), third)).alias("windows"))
    counted = hashed.select(
        "doc", "n_words", "word_chars", "n_lines", "n_dup_lines",
        count(r"[^#*$%&|<>]+").alias("n_symbols"),
        count(r"[\p{L}\p{M}\p{N}]+").alias("n_marks"),
        count(r"[^\p{Lu}]+").alias("n_capitals"),
        F.when(F.size(F.array_distinct("windows")) == F.size("windows"), F.lit(0))
        .otherwise(_words_in_repeats(F.col("windows"))).cast("long").alias("n_repeat_words"))
    return counted.select(
        "doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_marks", "word_chars").alias("mark_share"),
        share("n_capitals", "word_chars").alias("capital_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"))


def _words_in_repeats(windows: Column) -> Column:
    """How many words lie in a window whose hash occurs more than once."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Binding the sorted array to a lambda's name keeps it from being sorted again for each element.
    repeats = F.get(F.transform(F.array(placed), lambda s: F.transform(
        F.filter(s, lambda x, i: x.h.eqNullSafe(F.get(s, i - 1).h) | x.h.eqNullSafe(F.get(s, i + 1).h)),
        lambda x: x.i)), F.lit(0))
    covered = F.flatten(F.transform(repeats, lambda i: F.array(i, i + 1, i + 2)))
    return F.size(F.array_distinct(covered))


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def sketches(measured: DataFrame) -> DataFrame:
    """Bucket counts of every share: (lang, source, share, bucket, n)."""
    value = lambda name: F.when(F.col(name) < LEAST_SHARE, F.lit(None)).otherwise(
        F.ceil(F.log(F.col(name) / LEAST_SHARE) / F.log(F.lit(BUCKET_RATIO)))).cast("int")
    shares = F.array(*[F.struct(F.lit(s).alias("share"), F.coalesce(value(s), F.lit(-1)).alias("bucket"))
                       for s in SHARES])
    return (measured.filter(~base_failed())
            .select(F.col("doc.lang").alias("lang"), F.col("doc.source").alias("source"),
                    F.explode(shares).alias("at"))
            .groupBy("lang", "source", "at.share", "at.bucket").agg(F.count("*").alias("n")))


def _cutoffs(sketch: DataFrame, *group: str) -> DataFrame:
    """Per group the number of documents and one cutoff for each share, from
    sketches merged over everything but ``group``."""
    merged = sketch.groupBy(*group, "share", "bucket").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(*group, "share")
    reached = F.sum("n").over(whole.orderBy("bucket"))
    ranked = merged.select(*group, "share", "bucket", reached.alias("reached"), F.sum("n").over(whole).alias("total"))
    at = lambda q: F.min(F.when(F.col("reached") >= q * F.col("total"), F.col("bucket")))
    quantile = lambda q: F.when(at(q) < 0, F.lit(0.0)).otherwise(LEAST_SHARE * F.pow(F.lit(BUCKET_RATIO), at(q)))
    slack = F.coalesce(*[F.when(F.col("share") == s, F.lit(x)) for s, x in SLACK.items()])
    return (ranked.groupBy(*group, "share")
            .agg(F.max("total").alias("documents"),
                 (quantile(0.75) + SPREADS * (quantile(0.75) - quantile(0.25)) + F.max(slack)).alias("cutoff"))
            .groupBy(*group).agg(F.max("documents").alias("documents"), F.struct(*[
                F.max(F.when(F.col("share") == s, F.col("cutoff"))).alias(s) for s in SHARES]).alias("cutoff")))


def adaptive_cutoffs(measured: DataFrame) -> DataFrame:
    """(lang, source, cutoff) for every group with a document that passes the
    base rules; ``cutoff`` has a field for each share."""
    sketch = stored(sketches(measured), "quality-sketches")
    own, by_lang, overall = _cutoffs(sketch, "lang", "source"), _cutoffs(sketch, "lang"), _cutoffs(sketch)

    def leaning(group: str, wider: dict[str, Column]) -> dict[str, Column]:
        n = F.col(f"{group}.documents")
        return {s: (n * F.col(f"{group}.cutoff.{s}") + BORROWED_DOCUMENTS * wider[s]) / (n + BORROWED_DOCUMENTS) for s in SHARES}

    cutoff = leaning("own", leaning("by_lang", {s: F.col(f"overall.cutoff.{s}") for s in SHARES}))
    return (own.alias("own")
            .join(by_lang.alias("by_lang"), F.col("own.lang").eqNullSafe(F.col("by_lang.lang")))
            .join(F.broadcast(overall).alias("overall"))
            .select("own.lang", "own.source", F.struct(*[c.alias(s) for s, c in cutoff.items()]).alias("cutoff")))


def judge(measured: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    ``measured`` is read twice, so pass a stored table.  A NULL language or
    source is a group like any other; documents whose text, language and source
    are all usual stay."""
    cutoffs = small(stored(adaptive_cutoffs(measured), "quality-cutoffs"), BROADCAST_GROUPS).alias("c")
    within = F.lit(True)
    for s in SHARES:
        within = within & (F.col(s) <= F.col(f"c.cutoff.{s}"))
    return (measured.join(cutoffs, F.col("doc.lang").eqNullSafe(F.col("c.lang"))
                          & F.col("doc.source").eqNullSafe(F.col("c.source")), "left")
            .select(*measured.columns, base_failed().alias("base_failed"),
                    (~base_failed() & F.coalesce(within, F.lit(False))).alias("kept")))


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: the measures and whether the document stays."""
    measured = stored(measure(docs.select("doc_id", "lang", "source", "text")).withColumn("doc", F.struct(
        "doc.doc_id", "doc.lang", "doc.source")), "quality-measures")
    return judge(measured).select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                  "n_repeat_words", "base_failed", "kept", *SHARES)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns.  Row by row, so
    repeated rows and NULL ids stay as they are; an empty table stays empty."""
    return judge(stored(measure(docs), "quality-measures")).filter("kept").select("doc.*")
