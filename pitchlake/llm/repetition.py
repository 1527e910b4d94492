"""Quality rules from repetition: how much of a text lies in repeated lines and word sequences.

For several lengths n, a rolling hash over the words of a text finds the n-word
sequences that occur before in the same text; the measure is the share of
word characters they cover. Lines that repeat an earlier line are measured the
same way. A text is kept if every share is within its limit and the base
rules hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.common import col, slices
from pitchlake.llm.words import range_counts, range_hashes, sequence_hash, split_words

#: Most of a text's word characters that repeated n-word sequences may cover, by n.
NGRAM_LIMITS = {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}
#: Most of a text's word characters that repeated lines may hold.
LINE_LIMIT = 0.20
SYMBOLS = b"#*$%&|<>"
#: Most symbols for each word.
SYMBOL_LIMIT = 0.10
MIN_WORDS = 50

FIELDS = [("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
          ("n_repeat_words", pa.int64()), ("dup_line_share", pa.float64()), ("dup_ngram_share", pa.list_(pa.float64())),
          ("base_failed", pa.bool_()), ("kept", pa.bool_())]
SCHEMA = ("struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, "
          "dup_line_share: double, dup_ngram_share: array<double>, base_failed: boolean, kept: boolean>")


def covered(n_words: int, starts: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n_words`` words lie in an n-word sequence that starts at one of ``starts``."""
    edges = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + n, -1)
    return np.cumsum(edges[:-1]) > 0


def repeats(hashes: np.ndarray, first_too: bool = False) -> np.ndarray:
    """Indexes of the values that occur before (with ``first_too``: that occur twice or more)."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    again = np.zeros(len(hashes), dtype=bool)
    again[order[1:][same]] = True
    if first_too:
        again[order[:-1][same]] = True
    return np.flatnonzero(again)


def measure(column: pa.Array) -> list[tuple]:
    """The fields of ``FIELDS`` for every text."""
    w = split_words(column, lower=False)
    starts_char = (np.arange(256) & 0xC0) != 0x80  # each code point has one byte that isn't a continuation
    word_chars = range_counts(w.raw, starts_char, w.start, w.end)
    symbol = np.zeros(256, dtype=bool)
    symbol[list(SYMBOLS)] = True
    symbols = range_counts(w.raw, symbol, w.bounds[:-1], w.bounds[1:])
    breaks = np.flatnonzero(w.raw == 10)
    out = []
    for i in range(len(column)):
        a, b = w.first[i], w.first[i + 1]
        lo, hi = w.bounds[i], w.bounds[i + 1]
        n, hashes, sizes = int(b - a), w.hash[a:b], word_chars[a:b]
        total = int(sizes.sum())
        inner = breaks[np.searchsorted(breaks, lo) : np.searchsorted(breaks, hi)]
        line_start, line_end = np.concatenate([[lo], inner + 1]), np.concatenate([inner, [hi]])
        words_before = np.searchsorted(w.start, np.stack([line_start, line_end]))
        full = words_before[1] > words_before[0]
        again = repeats(range_hashes(w.raw, line_start[full], line_end[full]))
        chars_before = np.concatenate([[0], np.cumsum(sizes)])
        spans = words_before[:, full][:, again] - a
        in_lines = int((chars_before[spans[1]] - chars_before[spans[0]]).sum())
        windows = repeats(sequence_hash(hashes, 3), first_too=True)
        n_repeat = int(covered(n, windows, 3).sum()) if n else 0
        shares = [int(sizes[covered(n, repeats(sequence_hash(hashes, k)), k)].sum()) / total if total else 0.0
                  for k in NGRAM_LIMITS]
        n_symbols = int(symbols[i])
        line_share = in_lines / total if total else 0.0
        failed = n < MIN_WORDS or 100 * n_repeat > 50 * n
        kept = (not failed and line_share <= LINE_LIMIT and n_symbols <= SYMBOL_LIMIT * n
                and all(s <= limit for s, limit in zip(shares, NGRAM_LIMITS.values(), strict=True)))
        out.append((n, total, n_symbols, len(again), n_repeat, line_share, shares, failed, kept))
    return out


def repetition_rules(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id, the repetition measures and the verdict ``kept``.

    Words are the stretches between ASCII white space. ``word_chars`` counts
    the code points in words, ``n_dup_lines`` the lines with a word that equal
    an earlier line, ``n_repeat_words`` the words in three-word windows found
    twice or more. ``base_failed``: under 50 words, or more than half of them
    in such windows. A null or empty text has no words, so it fails; repeated
    rows are judged each; other columns are not read.
    """

    @F.arrow_udf(SCHEMA)
    def measured(texts: pa.Array) -> pa.Array:
        rows = [r for part in slices(texts) for r in measure(part)]
        columns = zip(*rows, strict=True) if rows else ([] for _ in FIELDS)
        arrays = [pa.array(c, kind) for c, (_, kind) in zip(columns, FIELDS, strict=True)]
        return pa.StructArray.from_arrays(arrays, [name for name, _ in FIELDS])

    return docs.select(col(id_column).alias(id_column), measured(col(text)).alias("m")).select(col(id_column), "m.*")
