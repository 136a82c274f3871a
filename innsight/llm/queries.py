"""The corpus jobs as queries: each takes a session and the folder that holds
the tables, and covers its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm import bpe, chat, exact, mixing, personal, quality, repeats, secrets, sharding, simhash, token_files, toxicity
from innsight.session import new_workspace
from innsight.sources.tables import read_table


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it passes its group's rules."""
    return quality.quality_report(read_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = bpe.read_ranks(bpe.default_ranks_path())
    return bpe.round_trip_digests(read_table(spark, folder, "documents"), ranks)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy of its text that stays, and how many there are."""
    return exact.exact_duplicates(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected severity and whether it is toxic."""
    docs = read_table(spark, folder, "documents")
    return toxicity.grade_texts(docs, toxicity.fit(docs, read_table(spark, folder, "labels")))


def span_report(found: DataFrame, base: tuple[str, ...]) -> DataFrame:
    """Counts of the spans of each ``base`` kind, their digest, and all spans as text."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s.kind.isin(*kinds))
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
                        F.sha2(written(of(*base)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials."""
    return span_report(secrets.find_secrets(read_table(spark, folder, "documents")), ("assign", "access", "hex"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return mixing.mix(read_table(spark, folder, "documents"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and its place there; shards are even in bytes."""
    dealt = sharding.assign(read_table(spark, folder, "documents"), shards=16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    docs = read_table(spark, folder, "documents")
    return span_report(personal.find_personal_data(docs, personal.fit(docs)), personal.KINDS)


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and texts to learn, read back from its windows."""
    return chat.read_back(chat.format_conversations(conversations))


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Place, size and checksum of every document's ids in the token files of the corpus."""
    path = new_workspace(spark, "token-files")
    token_files.write_tokens(read_table(spark, folder, "documents"), path)
    return token_files.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeat_report(docs: DataFrame) -> DataFrame:
    """The number of runs of repeated words in each of ``docs``, the longest one, and
    digests of all runs and of the text without the repeats."""
    found = repeats.collapse_repeats(docs)
    # Runs go by start, then period, so the first of the longest has the smallest of both.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
