"""Helpers shared by the corpus operators: reading tables, checkpoints, picking columns."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Text handled at once inside a task. Larger batches only cost memory.
SLICE_BYTES = 1 << 19
#: Most values (numbers or short strings) of a table that is sent to every executor.
BROADCAST_VALUES = 4_000_000


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data that all executors share.

    It is the one that ``spark.checkpoint.dir`` names. Only a local-mode
    session without that setting gets a scratch folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path and not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    path = path or tempfile.mkdtemp(prefix="run-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table in the shared folder and read from there.

    Lost executors lose none of it, and what follows starts from the table.
    """
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame, values: int) -> DataFrame:
    """``df`` to be sent to every executor in a join if it holds few enough ``values``, else as it is."""
    return F.broadcast(df) if values <= BROADCAST_VALUES else df


def col(name: str) -> Column:
    """The column of exactly this name, whatever characters the name has."""
    return F.col("`" + name.replace("`", "``") + "`")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    other = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(other)  # lower() is faster


def numbered(df: DataFrame, id_column: str) -> DataFrame:
    """``df`` with ``_copy``: 1, 2, ... for rows that share an id, so that (id, ``_copy``) names one row."""
    key = col(id_column)
    return df.withColumn("_copy", F.row_number().over(Window.partitionBy(key).orderBy(key)))


def attach(docs: DataFrame, found: DataFrame, id_column: str) -> DataFrame:
    """``docs`` with the other columns of ``found``, which has one row for each row of ``docs``.

    Rows that share an id get the rows of ``found`` with that id one each, in any order.
    """
    right = numbered(found.withColumnRenamed(id_column, "_id"), "_id").withColumnRenamed("_copy", "_copy_found")
    left = numbered(docs, id_column)
    same = left[f"`{id_column}`"].eqNullSafe(right["_id"]) & (left["_copy"] == right["_copy_found"])
    return left.join(right, same).drop("_id", "_copy", "_copy_found")


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The same texts in slices of about ``limit`` bytes; a longer text comes alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        done = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop
