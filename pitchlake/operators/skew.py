"""Joins on keys where a few values hold a large share of the rows.

With many rows of a key on both sides, a join makes far more rows than it
reads, and all of a hot key's in one task. ``grouped_left_join`` makes groups
instead: up to ``LEFT_BLOCK`` left rows of a key beside up to ``RIGHT_BLOCK`` right rows.
A group stands for every pair of both, so the join takes about as much space as
its inputs. ``paired_rows`` turns groups into the rows of the plain left join,
after the last shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: About the most rows of one side in a group.
LEFT_BLOCK, RIGHT_BLOCK = 2048, 1024
#: Groups of a common key stand for many more rows than others, so each core gets several tasks.
TASKS_PER_CORE = 3


def _in_blocks(df: DataFrame, key: Column, by: Column, name: str, most: int, columns: list[str]) -> DataFrame:
    """(_by, _key, <name>_block, <name>_blocks, <name>): ``columns`` of each group's rows as arrays, in equal blocks of about ``most`` rows by their hash.

    Arrays are sorted, so that equal rows give equal arrays whenever they are made.
    """
    rows = df.select(by.alias("_by"), key.alias("_key"), F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"))
    # Only groups of more than one block are listed, so the list is short.
    large = rows.groupBy(F.col("_by").alias("_b"), F.col("_key").alias("_k")).agg(
        F.ceil(F.count(F.lit(1)) / most).cast("int").alias("_n")).where("_n > 1")
    same = F.col("_by").eqNullSafe(F.col("_b")) & F.col("_key").eqNullSafe(F.col("_k"))
    blocks = F.coalesce("_n", F.lit(1))
    return rows.join(F.broadcast(large), same, "left").groupBy(
        "_by", "_key", F.pmod(F.xxhash64("_row"), blocks).cast("int").alias(f"{name}_block"), blocks.alias(f"{name}_blocks")
    ).agg(F.sort_array(F.collect_list("_row")).alias(name))


def grouped_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, names: tuple[str, str],
                      by: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """``left`` left-joined to ``right`` on ``left_key == right_key``, as groups, whatever the size of a key.

    Each group has two lists, called ``names``: left rows, with the columns
    ``keep`` (by default all), and the right rows that all of them meet, or NULL if there
    are none. NULL keys match nothing. With ``by``, a column of ``left``, a group holds left rows of one of its values,
    which is the first column.
    """
    lkey, rkey = F.col(f"`{left_key}`"), F.col(f"`{right_key}`")
    group = F.col(f"`{by}`") if by else F.lit(0)
    events = _in_blocks(left, lkey, group, "_l", LEFT_BLOCK, keep or left.columns)
    others = _in_blocks(right.where(rkey.isNotNull()), rkey, F.lit(0), "_r", RIGHT_BLOCK, right.columns).drop("_by")
    split = others.where("_r_blocks > 1").select(F.col("_key").alias("_k"), F.col("_r_blocks").alias("_copies")).distinct()
    copies = F.coalesce("_copies", F.lit(1))
    pairs = events.join(F.broadcast(split), F.col("_key") == F.col("_k"), "left").select(
        "_by", F.col("_key").alias("_lk"), "_l", copies.alias("_copies"), F.explode(F.sequence(F.lit(0), copies - 1)).alias("_copy")
    ).join(others, (F.col("_lk") == F.col("_key")) & (F.col("_copy") == F.col("_r_block")), "left")
    # A hash can leave a block of a split key empty: that is no left row without a match.
    return pairs.where("_r is not null or _copies = 1").select(
        *([F.col("_by").alias(by)] if by else []), F.col("_l").alias(names[0]), F.col("_r").alias(names[1]))


def pairs_in(left: str, right: str) -> Column:
    """How many rows a group stands for."""
    return F.size(left).cast("bigint") * F.when(F.col(right).isNull(), 1).otherwise(F.size(right))


def paired_rows(groups: DataFrame, left: str, right: str, tasks: int | None = None) -> DataFrame:
    """The rows that groups stand for: the fields of both lists, then the other columns.

    Groups are small, so they are dealt out before their rows are made.
    """
    others = [c for c in groups.columns if c not in (left, right)]
    tasks = tasks or TASKS_PER_CORE * groups.sparkSession.sparkContext.defaultParallelism
    # Right rows outside, left rows inside: files then hold each right row's values in one run.
    return groups.repartition(tasks).select(*others, left, F.explode_outer(right).alias("_right")).select(
        *others, F.explode(left).alias("_left"), "_right").select("_left.*", "_right.*", *others)


def salted_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, tasks: int | None = None) -> DataFrame:
    """The rows of ``left`` left-joined to ``right``, made in ``tasks`` tasks, however common a key is."""
    return paired_rows(grouped_left_join(left, right, left_key, right_key, ("_l", "_r")), "_l", "_r", tasks)
