"""Shards that all hold the same mixture of sources.

Proportional stratified interleaving: the rows of each source are shuffled by
a seeded hash and ranked; a rank divided by the source's size is a place
between 0 and 1; all rows sorted by that place mix the sources evenly from
start to end, so cutting the sequence into equal stretches gives every shard
its proportional part of each source. Ranks come from range-partitioned
slices and their offsets, so no source and no sequence meets in one task.

Rows that already have an order, such as a mixture to target weights, are dealt
to the shards in turn instead: every shard then runs through the same mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.common import checkpointed, col
from pitchlake.operators.ranking import group_row_number


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", source: str = "source",
                  text: str = "text", seed: int = 0, order: str | None = None) -> DataFrame:
    """Per row: its id, ``size`` (UTF-8 bytes of the text and 1), ``text_crc32``, ``shard`` and ``slot``.

    Shards are numbered from 0, and their row counts differ by one at most;
    slots run from 0 in every shard without gaps. A null source is a source of
    its own. A null text has size 1 and no checksum; repeated rows are placed
    each. An empty table gives no rows. With ``order``, a column, the rows are
    dealt out in its order, and the slots of each shard follow it.
    """
    rows = checkpointed(docs.select(
        col(id_column).alias("id"), (col(order) if order else F.lit(0)).alias("order"), col(source).cast("string").alias("source"),
        (F.coalesce(F.octet_length(col(text)), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(col(text), "UTF-8")).alias("text_crc32")))
    shuffled = [F.xxhash64("id", F.lit(seed)), *[F.col(c) for c in ("id", "size", "text_crc32")]]
    if order:
        return group_row_number(rows, [], [F.col("order"), *shuffled], "row").select(
            F.col("id").alias(id_column), "size", "text_crc32", ((F.col("row") - 1) % shards).cast("int").alias("shard"),
            F.expr(f"(row - 1) div {shards}").alias("slot"))
    ranked = group_row_number(rows.drop("order"), ["source"], shuffled, "rank")
    sizes = rows.groupBy(F.struct("source").alias("key")).agg(F.count("*").alias("n"))
    placed = (ranked.withColumn("key", F.struct("source")).join(sizes, "key")
              .withColumn("place", (F.col("rank") - 0.5) / F.col("n"))
              .select("id", "size", "text_crc32", "source", "place"))
    places = [F.col("place"), F.xxhash64("source"), *shuffled]
    total = rows.count()
    row = F.col("row") - 1
    shard = F.expr(f"((row * {shards}) - 1) div {max(total, 1)}")  # whole numbers all the way
    start = F.expr(f"(cast(shard as bigint) * {total}) div {shards}")
    return (group_row_number(placed, [], places, "row")
            .withColumn("shard", shard.cast("int"))
            .select(F.col("id").alias(id_column), "size", "text_crc32", "shard", (row - start).cast("long").alias("slot")))
