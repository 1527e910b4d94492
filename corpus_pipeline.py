"""From raw documents to training shards in five stages.

Each stage takes the documents that its predecessor kept and returns the ones
it keeps, with the same columns. Mixing adds each document's place in the mixed
sequence; sharding deals the documents out by it and puts shard and slot in its
stead.
``run`` writes every stage's result as Parquet in the folder that
``spark.checkpoint.dir`` names and reads it again for the next stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm import decontamination, jaccard_join, mixing, sharding, toxicity
from pitchlake.llm.common import checkpointed, read_table, shared_folder
from pitchlake.llm.queries import TOXIC_FROM

SHARDS = 16


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out the documents whose toxicity score reaches the limit."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < TOXIC_FROM)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it while ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, and the column that tells its rows apart.

    That is the id, unless ids are null or repeated. Then it is a new
    column that numbers the rows in the order of their ids, those without last.
    """
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs, "doc_id"
    ordered = docs.sort(F.col("doc_id").asc_nulls_last(), "text")
    key = free_name(docs, "_row")
    return checkpointed(ordered.withColumn(key, F.monotonically_increasing_id())), key


def without_key(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` without the column that ``with_key`` added, if it did."""
    return docs if key == "doc_id" else docs.drop(key)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Documents without an id come after all others, and different texts that
    share an id are documents of their own. Rows that repeat both id and text
    count once.
    """
    docs, key = with_key(docs)
    found = jaccard_join.similar_classes(docs, id_column=key)
    kept = docs.join(found.where(F.col(key) == F.col("component_id")).select(key), key, "left_semi")
    return kept if key == "doc_id" else kept.drop(key).dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out the documents that hold a 10-word passage of a benchmark item."""
    docs, key = with_key(docs)
    found = decontamination.contamination(docs, read_table(spark, sf_dir, "benchmark"), id_column=key)
    return without_key(docs.join(found.where("contaminated").select(key), key, "left_anti"), key)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds ``mixed_place`` as the last column, whose order mixes the sources to the target weights, and stores the documents in it.

    A block has as many rows as there are shards, so that each shard gets one row of it.
    """
    docs, key = with_key(docs)
    placed = mixing.mix_sources(docs, block_rows=SHARDS, id_column=key)
    name = free_name(docs, "mixed_place")
    place = (F.col("slot") * SHARDS + F.col("place")).alias(name)
    return without_key(docs.join(placed.select(key, place), key), key).sort(name)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the shard and slot of each document; the slots of every shard follow the mixed sequence.

    The last column of ``docs`` is the place in that sequence. Columns that are already named ``shard`` or ``slot`` are replaced.
    """
    place = docs.columns[-1]
    placed = sharding.assign_shards(docs, SHARDS, id_column=place, order=place)
    return docs.drop("shard", "slot").join(placed.select(place, "shard", "slot"), place).drop(place)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
