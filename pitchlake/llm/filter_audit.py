"""How quality filters interact: what each one removes, in every order in which they can run.

Each text gets a mask with one bit for each filter that it fails. The counts of
texts by mask tell the outcome of any order of the filters, so the table is read
once however many orders there are.

Whether a text repeats an earlier one needs the texts themselves, but most texts
are unique. A counting Bloom filter clears those first: tasks count the cells
that their texts hit, the counts are merged, and a text can only be repeated if
all its cells were hit twice. Only such texts are shuffled, to find the
smallest id of each in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.common import checkpointed, col

#: Cells of the filter for each text; about 1 in 20 unique texts then shares all its cells.
CELLS_PER_TEXT = 8
#: Most cells, of one bit each when the filter is sent to the executors (64 MB). Beyond that it clears
#: fewer unique texts; the results stay the same.
MAX_CELLS = 1 << 29
#: Cells that are merged in one piece.
PIECE = 1 << 22

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def words(text: Column) -> Column:
    """The stretches between ASCII white space, as an array."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def cells_of(hashes: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The two cells of each text; ``cells`` is a power of two."""
    h = hashes.view(np.uint64)
    return h & np.uint64(cells - 1), (h >> np.uint64(32)) & np.uint64(cells - 1)


def _counted(cells: int):
    """Turns batches of hashes into (piece, cells hit once, cells hit more often)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = cells_of(batch.column(0).to_numpy(), cells)
            hit, times = np.unique(np.concatenate([a, b[a != b]]), return_counts=True)
            piece, place = hit // PIECE, (hit % PIECE).astype(np.uint32)
            names, first = np.unique(piece, return_index=True)
            ends = np.append(first, len(piece))[1:]
            once, more = ([place[i:j][pick[i:j]].tobytes() for i, j in zip(first, ends, strict=True)] for pick in (times == 1, times > 1))
            yield pa.RecordBatch.from_arrays([pa.array(names.astype(np.int32)), pa.array(once, pa.binary()), pa.array(more, pa.binary())],
                                             ["piece", "once", "more"])

    return count


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the counts of each piece, which come one after the other; returns a bit for each cell hit twice or more."""
    current, counts = None, np.zeros(PIECE, np.uint8)

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()], pa.binary())], ["piece", "bits"])

    for batch in batches:
        for piece, once, more in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if piece != current:
                if current is not None:
                    yield done()
                current, counts[:] = piece, 0
            place = np.frombuffer(once, np.uint32)
            counts[place] = np.minimum(counts[place] + 1, 2)
            counts[np.frombuffer(more, np.uint32)] = 2
    if current is not None:
        yield done()


def maybe_repeated(hashes: DataFrame, rows: int, max_cells: int = MAX_CELLS):
    """A function of a hash column that is false only where the hash occurs once in ``hashes`` (one long column)."""
    cells = min(max_cells, 1 << max(CELLS_PER_TEXT * rows - 1, 1).bit_length())
    pieces = -(-cells // PIECE)
    counted = hashes.mapInArrow(_counted(cells), "piece int, once binary, more binary")
    merged = counted.repartition(pieces, "piece").sortWithinPartitions("piece").mapInArrow(_merged, "piece int, bits binary")
    bits = np.zeros((pieces, PIECE // 8), np.uint8)
    for row in merged.toLocalIterator():  # at most MAX_CELLS bits
        bits[row.piece] = np.frombuffer(row.bits, np.uint8)
    sent = hashes.sparkSession.sparkContext.broadcast(bits.reshape(-1)[: max(cells // 8, 1)])

    @F.arrow_udf("boolean")
    def maybe(column: pa.Array) -> pa.Array:
        known = sent.value
        hit = [(known[c >> np.uint64(3)] << (c & np.uint64(7)).astype(np.uint8)) & 128 for c in cells_of(column.to_numpy(), cells)]
        return pa.array((hit[0] & hit[1]) > 0)

    return maybe


def outcomes(names: str) -> list[tuple]:
    """What happens to a text of every mask in every order of the filters.

    Rows of (mask, filter_order, step, whether it is kept after the step, removed by it, removed earlier though the
    step's filter fails it too, fails that filter only, and in how many of all orders that filter removes it).
    """
    bit = {c: 1 << i for i, c in enumerate(names)}
    rows = []
    for mask in range(1 << len(names)):
        for order in permutations(names):
            before = 0
            for step, c in enumerate(order, 1):
                fails, gone = bool(mask & bit[c]), bool(mask & before)
                before |= bit[c]
                rows.append((mask, "".join(order), step, int(not mask & before), int(fails and not gone), int(fails and gone),
                             int(mask == bit[c]), factorial(len(names)) // mask.bit_count() if fails else 0))
    return rows


def filter_audit(docs: DataFrame, labels: DataFrame, filters: dict[str, str], repeats: str, part: str = "lang",
                 id_column: str = "doc_id", text: str = "text", max_cells: int = MAX_CELLS) -> DataFrame:
    """One row per part, order of the filters and step, with counts of texts.

    ``filters`` maps one-letter names to SQL conditions that are true if a text
    fails; they may use the columns ``text`` (nulls as empty texts) and
    ``words``. ``repeats`` names one more filter, which fails texts that equal
    one with a smaller id anywhere in the table. Texts without an id come after
    all others; rows that repeat id and text don't repeat each other.

    ``kept`` and ``removed`` count texts after and at the step, ``redundant``
    those that fail its filter but were removed earlier, ``unique_fails`` those
    that fail no other filter. ``good_lost`` and ``toxic_lost`` count removed
    texts with ``quality`` or ``toxic`` of 1 in ``labels``. ``shapley`` adds up
    what the filter removes over all orders. A null part is the empty string. An
    empty table gives no rows.
    """
    names = "".join(filters) + repeats
    content = F.coalesce(col(text), F.lit(""))
    read = docs.select(col(id_column).alias("id"), F.coalesce(col(part).cast("string"), F.lit("")).alias("part"), content.alias("text"))
    failed = [F.when(F.expr(fails), 1 << i).otherwise(0) for i, fails in enumerate(filters.values())]
    rows = checkpointed(read.withColumn("words", words(F.col("text"))).select(
        "id", "part", F.xxhash64("text").alias("hash"), sum(failed, F.lit(0)).alias("mask")))
    maybe = maybe_repeated(rows.select("hash"), rows.count(), max_cells)
    texts = docs.select(col(id_column).alias("id"), content.alias("text"))
    first = (texts.where(maybe(F.xxhash64("text"))).groupBy("text").agg(F.min("id").alias("first"))
             .select(F.xxhash64("text").alias("first_hash"), "first").distinct())
    found = rows.withColumn("maybe", maybe("hash")).join(first, F.col("id").eqNullSafe(F.col("first")) & (F.col("hash") == F.col("first_hash")), "left")
    again = F.when(F.col("maybe") & F.col("first_hash").isNull(), 1 << len(filters)).otherwise(0)
    marks = labels.groupBy(col(id_column).alias("id")).agg(F.max(col("quality") == 1).alias("good"), F.max(col("toxic") == 1).alias("toxic"))
    count = lambda c: F.count(F.when(F.col(c), 1)).alias(c)
    masks = (found.select("id", "part", (F.col("mask") + again).alias("mask")).join(marks, "id", "left")
             .groupBy("part", "mask").agg(F.count("*").alias("n"), count("good"), count("toxic")))
    steps = docs.sparkSession.createDataFrame(
        outcomes(names), "mask int, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, shapley long")
    total = lambda name, each, n="n": F.sum(F.col(each) * F.col(n)).alias(name)
    return masks.join(F.broadcast(steps), "mask").groupBy("part", "filter_order", "step").agg(
        *[total(c, c) for c in COUNTS[:4]], total("good_lost", "removed", "good"), total("toxic_lost", "removed", "toxic"), total("shapley", "shapley"))
