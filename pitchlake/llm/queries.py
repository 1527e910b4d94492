"""One query per corpus operator, over the tables of a source folder.

Each takes the session and the folder, applies the operator with its
production parameters to the whole table and returns one row per document or
page (``near_duplicate_lines``: one per repeated line).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm import (
    centroids, decontamination, filter_audit, jaccard_join, line_dedup, mixing, packing, repeated_text, repetition, sharding,
    token_counts, toxicity, url_filter)
from pitchlake.llm.common import read_table

#: Verdicts for addresses whose host and start of the path are known.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
#: Scores from which a text counts as toxic.
TOXIC_FROM = 0.7
#: Conditions under which a text fails a quality filter, by the filter's letter.
QUALITY_FILTERS = {
    "A": "size(words) < 100",  # short
    "B": "100 * size(array_distinct(words)) < 80 * size(words)",  # few different words
    "C": "100 * regexp_count(text, '[A-Z]') > 10 * length(text)",  # many capitals
    "D": "text rlike '[#$%&*|]'",  # symbols
}
#: The id that ends a document inside a packed sequence.
END_OF_DOCUMENT = 1


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document with the size of its shingle set and the smallest id among the documents it links to."""
    return jaccard_join.similar_classes(read_table(spark, source_dir, "documents"), n=5, percent=75)


def near_duplicate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line that repeats an earlier one but for one word at most, with that earlier line."""
    return line_dedup.repeated_lines(read_table(spark, source_dir, "documents"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than 4,096 tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.token_counts(read_table(spark, source_dir, "documents"), model, limit=4096)


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document inside 10-word passages of benchmark items, a digest of the items found, and how many are only near."""
    found = decontamination.contamination(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"), window=10, slack=2)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
                        F.size("near_items").cast("long").alias("n_near_items"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, rule and verdict of each page's address."""
    return url_filter.judge_urls(read_table(spark, source_dir, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repetition measures of each document, and whether it is kept."""
    return repetition.repetition_rules(read_table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats 100 bytes or more of the corpus before it, and a digest of the rest."""
    return repeated_text.without_repeats(read_table(spark, source_dir, "documents"), size=100).drop("kept")


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of each document in a sequence that mixes its sources by the square roots of their sizes."""
    return mixing.mix_sources(read_table(spark, source_dir, "documents"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from the labels of the documents that are not held out."""
    docs, labels = (read_table(spark, source_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard (of 16) and slot of each document; row counts differ by one at most."""
    placed = sharding.assign_shards(read_table(spark, source_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in every order in which they can run."""
    docs, labels = (read_table(spark, source_dir, t) for t in ("documents", "labels"))
    return filter_audit.filter_audit(docs, labels, QUALITY_FILTERS, repeats="E")


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest of 16 centroids for each embedding, after three rounds."""
    return centroids.centroid_clusters(read_table(spark, source_dir, "embeddings"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(read_table(spark, source_dir, "documents"), tokenizer, END_OF_DOCUMENT, size=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
