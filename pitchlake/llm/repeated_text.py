"""Passages that occur earlier in the corpus, found exactly and byte by byte.

A byte goes if it lies in a string of ``size`` bytes that also starts earlier.
Every such string holds an anchor: the 32-byte piece with the smallest hash in
it. Equal strings have the same anchor at the same place, so only
anchors with equal hashes have to meet.

1. Each anchor is sent with a hash of all bytes that a string around it can
   reach, its surroundings. Where those occurred earlier too, all of them go.
2. Anchors that come with several different surroundings lie at the edge of a
   repeated passage. Of each kind of surroundings the first is compared with the
   others, string by string.

The spans found are cut out of each text in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.common import checkpointed, col, slices
from pitchlake.llm.words import P_INVERSE, PART, mix, powers, range_hash, running_sums, text_bytes

PIECE = 32


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done :])


def find_anchors(column: pa.Array, size: int, part: int = PART) -> tuple[np.ndarray, ...]:
    """Text number, byte position, hash, and hash of the surroundings of every anchor.

    An anchor depends on fewer than ``size`` bytes at either side of it, so long texts are read
    ``part`` bytes at a time with those around them.
    """
    raw, bounds = text_bytes(column)
    found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2]
    for lo in range(0, len(raw), part):
        a, b = max(lo - size, 0), min(lo + part + size, len(raw))
        own, at, *hashes = _anchors_within(raw[a:b], np.clip(bounds, a, b) - a, size)
        here = (at + a >= lo) & (at + a < lo + part)
        found.append((own[here], at[here] + a - bounds[own[here]], *(h[here] for h in hashes)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _anchors_within(raw: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """The same for texts that all fit, with positions in ``raw``."""
    if len(raw) < size:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    sums = running_sums(raw)
    n = len(raw) - PIECE + 1
    hashes = mix((sums[PIECE:] - sums[:-PIECE]) * powers(P_INVERSE, len(sums))[:n])
    width = size - PIECE + 1
    least = sliding(hashes, width, np.minimum)  # of the string that starts at each byte
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    least[text[: len(least)] != text[size - 1 :]] = 0  # not all in one text
    pad = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(sliding(np.concatenate([pad, least, pad]), width, np.maximum) == hashes)
    own = text[at]
    start, end = reach(at, bounds[own], bounds[own + 1], size)
    around = mix(range_hash(sums, start, end) + (at - start).astype(np.uint64))
    return own, at, hashes[at], around


def reach(at: np.ndarray, first: np.ndarray, last: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the surroundings of an anchor start and end: all strings of ``size`` bytes that hold it."""
    return np.maximum(at - (size - PIECE), first), np.minimum(at + size, last)


def anchors(text: Column, size: int) -> Column:
    """Of each text, its anchors as (at, anchor, around)."""

    @F.arrow_udf("array<struct<at: int, anchor: long, around: long>>")
    def found(texts: pa.Array) -> pa.Array:
        parts = []
        for piece in slices(texts):
            own, at, anchor, around = find_anchors(piece, size)
            ends = np.searchsorted(own, np.arange(len(piece) + 1)).astype(np.int32)
            rows = pa.StructArray.from_arrays(
                [pa.array(at.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64))], ["at", "anchor", "around"])
            parts.append(pa.ListArray.from_arrays(pa.array(ends), rows))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.struct(
            [("at", pa.int32()), ("anchor", pa.int64()), ("around", pa.int64())])))

    return found(text)


def repeated_strings(anchor: np.ndarray, document: np.ndarray, first: np.ndarray, around: pa.Array,
                     size: int) -> Iterator[tuple[int, int, int]]:
    """(row, start, end) of the bytes in strings that also start earlier, next to the same anchor.

    Rows come in the order of their anchors, and those with one anchor in the
    order of the corpus. ``first`` is the byte where the surroundings start.
    """
    raw, bounds = text_bytes(around)
    sums = running_sums(raw)
    counts = np.diff(bounds) - size + 1
    row = np.repeat(np.arange(len(around)), counts)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = bounds[row] + inside
    hashes = range_hash(sums, begin, begin + size) ^ mix(anchor.view(np.uint64))[row]
    order = np.argsort(hashes, kind="stable")
    start, owner = first[row] + inside, document[row]
    new = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])
    earliest = order[np.flatnonzero(new)][np.cumsum(new) - 1]  # one string can be in the surroundings of several anchors
    again = np.sort(order[(start[order] != start[earliest]) | (owner[order] != owner[earliest])])
    if not len(again):
        return
    new = np.flatnonzero(np.concatenate([[True], (row[again][1:] != row[again][:-1]) | (start[again][1:] > start[again][:-1] + size)]))
    last = np.concatenate([new[1:], [len(again)]]) - 1
    yield from zip(row[again][new].tolist(), start[again][new].tolist(), (start[again][last] + size).tolist(), strict=True)


def _edges(size: int):
    """Compares surroundings by anchor; rows arrive sorted, and an anchor's rows stay together."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(table: pa.Table) -> pa.RecordBatch:
            table = table.combine_chunks()
            ids = table["id"].combine_chunks()
            document = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
            found = list(repeated_strings(table["anchor"].to_numpy(), document, table["start"].to_numpy(), table["around"].combine_chunks(), size))
            rows, start, end = (np.array(x, np.int64) for x in (zip(*found, strict=True) if found else ([], [], [])))
            return pa.RecordBatch.from_arrays(
                [ids.take(pa.array(rows)), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], ["id", "start", "end"])

        waiting: list[pa.Table] = []
        for batch in batches:
            table = pa.table(batch)
            if not table.num_rows:
                continue
            anchor = table["anchor"].to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
            if cut or (waiting and waiting[-1]["anchor"][-1].as_py() != anchor[0]):
                yield spans(pa.concat_tables([*waiting, table.slice(0, cut)]))
                waiting = []
            waiting.append(table.slice(cut))
        if waiting:
            yield spans(pa.concat_tables(waiting))

    return compared


def repeated_spans(docs: DataFrame, size: int = 100, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, start, end) of bytes in strings of ``size`` bytes that also start earlier; spans may overlap.

    Earlier means in a document with a smaller id, or in the same one at an
    earlier byte. Strings never go on into the next document.
    """
    rows = docs.select(col(id_column).alias("id"), col(text).alias("text"))
    found = rows.select("id", F.inline(anchors(F.col("text"), size)))
    by_anchor, alike = Window.partitionBy("anchor"), Window.partitionBy("anchor", "around")
    place = F.struct("id", "at")
    seen = found.withColumn("first", F.min(place).over(alike.orderBy("id", "at"))).withColumns(
        {"low": F.min("around").over(by_anchor), "high": F.max("around").over(by_anchor)})
    seen = checkpointed(seen.select("id", "at", "anchor", (place > F.col("first")).alias("again"), (F.col("low") < F.col("high")).alias("mixed"))
                        .where("again or mixed"))
    begin = F.greatest(F.col("at") - (size - PIECE), F.lit(0))
    whole = seen.where("again").select("id", begin.alias("start"), (F.col("at") + size).alias("end"))
    edges = checkpointed(seen.where("not again").groupBy("id").agg(F.collect_list(F.struct("anchor", "at")).alias("edges")))
    texts = rows.join(edges, "id").withColumn("raw", F.encode("text", "UTF-8"))
    around = texts.select("id", "raw", F.inline("edges")).select(
        "id", "anchor", "at", begin.alias("start"), F.substring("raw", begin + 1, F.col("at") + size - begin).alias("around"))
    kind = rows.schema["id"].dataType.simpleString()
    ordered = around.repartition("anchor").sortWithinPartitions("anchor", "id", "at").select("id", "anchor", "start", "around")
    return whole.unionByName(ordered.mapInArrow(_edges(size), f"id {kind}, start int, end int"))


def cut_out(text: Column, spans: Column) -> Column:
    """``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (bytes) of each text without its spans."""

    @F.arrow_udf("struct<n_bytes: long, n_removed: long, n_spans: long, kept_sha256: string, kept: binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for t, own in zip(texts, spans, strict=True):
            raw = (t.as_py() or "").encode()
            parts, at, removed, runs = [], 0, 0, 0
            for start, end in merged([(s["start"], s["end"]) for s in own.as_py() or []], len(raw)):
                parts.append(raw[at:start])
                removed, runs, at = removed + end - start, runs + 1, end
            kept = b"".join([*parts, raw[at:]])
            out.append((len(raw), removed, runs, hashlib.sha256(kept).hexdigest(), kept))
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        columns = zip(*out, strict=True) if out else [[]] * 5
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return cut(text, spans)


def merged(spans: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """The spans in order, those that overlap or touch made one, none past ``size``."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        end = min(end, size)
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def without_repeats(docs: DataFrame, size: int = 100, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept`` (the bytes that stay).

    Documents are judged on the input, not on what is left of earlier ones. A
    null text is empty; rows that share an id count as one document. A byte
    that stays may be part of a character whose other bytes go.
    """
    spans = repeated_spans(docs, size, id_column, text)
    spans = checkpointed(spans.groupBy("id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")))
    rows = docs.select(col(id_column).alias("id"), col(text).alias("text")).join(spans, "id", "left")
    return rows.select(F.col("id").alias(id_column), cut_out(F.col("text"), F.col("spans")).alias("cut")).select(col(id_column), "cut.*")
