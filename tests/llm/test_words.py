"""Words, ranges and anchors come out the same whatever number of bytes is held at once."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pitchlake.llm import jaccard_join, repeated_text, words

TEXTS = [None, "", "a", "B b", " x  yy ", "é" * 30, "long" * 50, "", "tail", " ".join(map(str, range(60)))]


@pytest.mark.parametrize("size", [3, 7, 16, 64])
def test_words_in_small_parts(size):
    column = pa.array(TEXTS)
    whole, cut = words.split_words(column), words.split_words(column, size=size)
    found = [[bytes(whole.raw[a:b]).decode() for a, b in zip(cut.start[i:j], cut.end[i:j], strict=True)]
             for i, j in zip(cut.first[:-1], cut.first[1:], strict=True)]
    assert found == [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in TEXTS]
    assert whole.hash.tolist() == cut.hash.tolist()
    assert len(set(whole.hash.tolist())) == len({w.lower() for own in found for w in own})


def test_counts_and_shingles_in_small_parts(monkeypatch):
    column = pa.array(TEXTS)
    whole = [s.tolist() for s in jaccard_join.shingle_sets(column, 3)]
    w = words.split_words(column)
    vowel = np.isin(np.arange(256), list(b"aeiou"))
    monkeypatch.setattr(words, "PART", 5)
    assert [s.tolist() for s in jaccard_join.shingle_sets(column, 3)] == whole
    counts = words.range_counts(w.raw, vowel, w.start, w.end)
    assert counts.tolist() == [sum(c in b"aeiou" for c in bytes(w.raw[a:b])) for a, b in zip(w.start, w.end, strict=True)]


def test_anchors_in_small_parts():
    rng = random.Random(3)
    column = pa.array(["".join(rng.choices("abcd", k=n)) for n in (900, 0, 99, 100, 101, 2500)] + [None])
    whole = repeated_text.find_anchors(column, 100)
    for part in (40, 100, 333):
        for a, b in zip(whole, repeated_text.find_anchors(column, 100, part), strict=True):
            assert a.tolist() == b.tolist()
