"""Token counts of texts without keeping the tokens.

Texts are cut at safe boundaries: a single space between two other
characters. No piece of the vocabulary goes on past such a space, so the
counts of the parts add up to the count of the text. Every distinct part of
a batch is encoded once, in one batch call, and only lengths stay. Batches
hold about the same number of bytes, so one long text never meets thousands
of others in memory.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.common import col, slices

SPACE_MARK = "▁"  # stands for a space inside the vocabulary, and counts as one in a text
SAFE_SPACE = re.compile(f"(?<=[^ {SPACE_MARK}]) (?=[^ {SPACE_MARK}])")


@lru_cache(maxsize=2)
def _processor(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=2)
def _parts_are_safe(path: str) -> bool:
    """True if no piece has a space after another character, and spaces stay as they are."""
    p = _processor(path)
    pieces = (p.id_to_piece(i) for i in range(p.get_piece_size()))
    return not any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces) and len(p.encode("a  b")) > len(
        p.encode("a b")
    )


def count_tokens(texts: list[str | None], path: str, safe: bool = True) -> list[int]:
    """Tokens of each text by the sentencepiece model at ``path``; a null text has none."""
    parts = [SAFE_SPACE.split(t) if safe else [t] for t in (t or "" for t in texts)]
    known = dict.fromkeys(p for ps in parts for p in ps)
    distinct = list(known)
    for part, ids in zip(distinct, _processor(path).encode(distinct, num_threads=1), strict=True):
        known[part] = len(ids)
    return [sum(map(known.__getitem__, ps)) for ps in parts]


def token_counts(docs: DataFrame, model: str, id_column: str = "doc_id", text: str = "text",
                 limit: int = 4096) -> DataFrame:
    """Per row: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``model`` is the path of a sentencepiece model that every executor can
    read. No begin, end or other special tokens are added, nothing is cut off
    or padded, and the strings of special tokens inside a text are ordinary
    text. A null text counts as an empty one, with 0 bytes and 0 tokens;
    repeated rows are counted each; other columns are not read.
    """
    path = os.fspath(model)

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        safe = _parts_are_safe(path)
        return pa.array([n for part in slices(texts) for n in count_tokens(part.to_pylist(), path, safe)], pa.int64())

    counted = docs.select(
        col(id_column).alias(id_column),
        F.octet_length(F.coalesce(col(text), F.lit(""))).cast("long").alias("n_bytes"),
        tokens(col(text)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
