"""Clusters of vectors by Lloyd's rounds in whole numbers, dealt out by columns.

Vectors are held in chunks, and each chunk in blocks of a few columns. A task
only needs the columns of the centroids that belong to its block:

1. For every block, the partial distances to all centroids.
2. The partial distances of a chunk's blocks are added up; the smallest sum is
   the nearest centroid.
3. Every block adds up its own columns by cluster, which gives its part of the
   next centroids.

All sums are exact, so the result doesn't depend on how the vectors are dealt out.
Only centroids pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.common import checkpointed, col


def packed(values: np.ndarray) -> bytes:
    """Whole numbers in the fewest bytes that hold all of them."""
    low, high = (int(values.min()), int(values.max())) if values.size else (0, 0)
    kind = next(k for k in (np.int8, np.int16, np.int32, np.int64) if np.iinfo(k).min <= low and high <= np.iinfo(k).max)
    return values.astype(kind).tobytes()


def unpacked(data: bytes, columns: int) -> np.ndarray:
    """The numbers of ``packed`` as rows of ``columns`` longs; ``data`` starts with the number of rows."""
    rows = int(np.frombuffer(data, np.int64, 1)[0])
    size = (len(data) - 8) // max(rows * columns, 1)
    return np.frombuffer(data, f"i{size or 1}", offset=8).reshape(rows, columns).astype(np.int64)


def with_rows(values: np.ndarray) -> bytes:
    """``packed``, after the number of rows."""
    return np.int64(len(values)).tobytes() + packed(values)


def _cut(dims: int, width: int):
    """Turns (id, values) into (chunk, block, ids, data): one row for each block of a batch, the ids beside the first."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, values = batch.column(0), batch.column(1).flatten().to_numpy().reshape(-1, dims)
            blocks = range(-(-dims // width))
            own = pa.ListArray.from_arrays(pa.array([0, len(ids), *[len(ids)] * (len(blocks) - 1)], pa.int32()), ids)
            data = [with_rows(values[:, b * width : (b + 1) * width]) for b in blocks]
            yield pa.RecordBatch.from_arrays([pa.array([chunk] * len(blocks)), pa.array(list(blocks), pa.int32()), own, pa.array(data, pa.binary())],
                                             ["chunk", "block", "ids", "data"])
            chunk += 1

    return cut


def _distances(centroids: np.ndarray, width: int):
    """Turns blocks into (chunk, data): partial squared distances to all centroids, added up where blocks of a chunk meet."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda chunk, total: pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([with_rows(total)], pa.binary())], ["chunk", "data"])
        current, total = None, None
        for batch in batches:
            for chunk, block, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                part = centroids[:, block * width : (block + 1) * width]
                x = unpacked(data, part.shape[1])
                apart = (x * x).sum(axis=1)[:, None] - 2 * (x @ part.T) + (part * part).sum(axis=1)
                if current is not None and chunk != current:
                    yield row(current, total)
                    total = None
                current, total = chunk, apart if total is None else total + apart
        if current is not None:
            yield row(current, total)

    return measure


def _nearest(k: int):
    """Adds the partial distances of a chunk and picks the nearest centroid of each vector, the first one in a tie."""

    def pick(key: tuple, parts: pa.Table) -> pa.Table:
        total = sum(unpacked(data, k) for data in parts["data"].to_pylist())
        cluster = total.argmin(axis=1)
        distance = total[np.arange(len(total)), cluster]
        return pa.table({"chunk": [key[0].as_py()], "cluster": [cluster.astype(np.int32).tolist()], "distance": [distance.tolist()]},
                        schema=pa.schema([("chunk", pa.int64()), ("cluster", pa.list_(pa.int32())), ("distance", pa.list_(pa.int64()))]))

    return pick


def _sums(k: int, dims: int, width: int):
    """Turns (block, data, cluster) into (cluster, column, total, n) over all rows of a task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((k, dims), np.int64), np.zeros((k, dims), np.int64)
        for batch in batches:
            for block, data, cluster in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                columns = slice(block * width, min((block + 1) * width, dims))
                owner = cluster.values.to_numpy()
                np.add.at(total[:, columns], owner, unpacked(data, columns.stop - columns.start))
                n[:, columns] += np.bincount(owner, minlength=k)[:, None]
        cluster, column = np.nonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster.astype(np.int32)), pa.array(column.astype(np.int32)), pa.array(total[cluster, column]), pa.array(n[cluster, column])],
            ["cluster", "column", "total", "n"])

    return add


def centroid_clusters(vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, width: int = 32,
                      seed: int = 1, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per vector: its id, ``cluster``, squared ``distance``, sums of distances, and a digest of its centroid.

    Each component x becomes the whole number floor(``scale`` * x). Vectors
    that are null, have other than ``dims`` components, or a null, infinite or NaN
    one are left out. The first centroids are the ``k`` vectors whose ids have
    the smallest SHA-256 of ``seed:id`` (all, if there are fewer); each of
    ``rounds`` rounds moves them to the rounded-down means of their vectors.
    One without vectors stays. Repeated rows count each. ``width`` is the number
    of columns in a block. Squared distances must fit into 64 bits.

    ``cluster_inertia`` and ``inertia`` add up the distances of the cluster and
    of all vectors; ``centroid_sha256`` is the digest of the centroid's
    components, joined by commas. Without vectors there are no rows.
    """
    v = "`" + vector.replace("`", "``") + "`"
    finite = F.expr(f"size({v}) = {dims} and forall({v}, x -> x is not null and abs(cast(x as double)) < double('infinity'))")
    whole = F.expr(f"transform({v}, x -> floor({scale} * cast(x as double)))")
    kept = vectors.where(finite).select(col(id_column).alias("id"), whole.alias("values"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = kept.orderBy(digest.asc_nulls_last(), "values").limit(k).collect()
    centroids = np.array([r["values"] for r in first], np.int64).reshape(-1, dims)
    k, kind = max(len(first), 1), kept.schema["id"].dataType.simpleString()
    blocks = checkpointed(kept.mapInArrow(_cut(dims, width), f"chunk long, block int, ids array<{kind}>, data binary"))

    def assigned() -> DataFrame:
        near = blocks.select("chunk", "block", "data").mapInArrow(_distances(centroids, width), "chunk long, data binary")
        return near.groupBy("chunk").applyInArrow(_nearest(k), "chunk long, cluster array<int>, distance array<long>")

    for _ in range(rounds if first else 0):
        owned = blocks.join(assigned().select("chunk", "cluster"), "chunk").select("block", "data", "cluster")
        sums = owned.mapInArrow(_sums(k, dims, width), "cluster int, column int, total long, n long")
        centroids = centroids.copy()
        for r in sums.groupBy("cluster", "column").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():  # k * dims rows
            centroids[r["cluster"], r["column"]] = r["total"] // r["n"]
    found = checkpointed(blocks.where("block = 0").select("chunk", "ids").join(assigned(), "chunk").select(
        F.inline(F.arrays_zip(F.col("ids").alias("id"), "cluster", "distance"))))
    own = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = own.agg(F.sum("cluster_inertia")).first()[0]
    names = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    digests = vectors.sparkSession.createDataFrame(names, "cluster int, centroid_sha256 string")
    about = own.join(digests, "cluster").withColumn("inertia", F.lit(total).cast("long"))
    return found.join(F.broadcast(about), "cluster").select(  # k rows
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
