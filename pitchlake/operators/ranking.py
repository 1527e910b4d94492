"""Row numbers within groups that may be too large for one task.

``row_number() OVER (PARTITION BY g ORDER BY o)`` sends a whole group to one
task. ``group_row_number`` gives the same numbers while spreading each group
over many tasks: rows are range-partitioned by (group, order) so every range
partition holds a contiguous slice of each group's order; the slices' sizes
give each slice its offset (a tiny window over at most one row per slice),
and a row's number is its slice's offset plus its number within the slice.
The range-partitioned rows are checkpointed once, so both uses see the same
partition boundaries even if a stage is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_row_number(df: DataFrame, group: list[str], order: list[Column], name: str,
                     slices: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... within each group in ``order`` (which must be total)."""
    spark = df.sparkSession
    slices = slices or max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)
    ranged = (
        df.repartitionByRange(slices, *[F.col(g).asc_nulls_first() for g in group], *order)
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint()
    )
    sizes = ranged.groupBy("_slice", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", *group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_slice", *group).orderBy(*order)
    numbered = ranged.withColumn("_local", F.row_number().over(within))
    keys = ["_slice", *group]
    cond = None
    for k in keys:
        c = numbered[k].eqNullSafe(offsets[k])
        cond = c if cond is None else cond & c
    joined = numbered.join(offsets, cond, "inner")
    return joined.select(
        *[numbered[c] for c in df.columns],
        (offsets["_offset"] + numbered["_local"]).cast("bigint").alias(name),
    )
