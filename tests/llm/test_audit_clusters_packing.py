"""Filter interactions, centroid clusters and packed sequences against plain Python, on rows made up for the tests."""

import hashlib
import math
import os
import random
import re
from itertools import permutations

import numpy as np
import pytest

from pitchlake.llm import centroids, filter_audit, packing
from pitchlake.llm.queries import QUALITY_FILTERS


def failures(docs: list[tuple]) -> dict:
    """The letters of the filters that each row (doc_id, text, ...) fails."""
    out = {}
    for i, (doc, text, *_) in enumerate(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = any((t or "") == text and d is not None and (doc is None or d < doc) for d, t, *_ in docs)
        out[i] = {c for c, fails in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": earlier}.items() if fails}
    return out


def audited(docs, quality, toxic) -> set:
    found = failures(docs)
    rows, removed_by = {}, {}
    parts = {d[2] or "" for d in docs}
    for part in parts:
        own = [i for i, d in enumerate(docs) if (d[2] or "") == part]
        for order in permutations("ABCDE"):
            left = set(own)
            for step, c in enumerate(order, 1):
                gone = {i for i in left if c in found[i]}
                redundant = sum(c in found[i] for i in own) - len(gone)
                left -= gone
                ids = [docs[i][0] for i in gone]
                rows[part, "".join(order), step] = [len(left), len(gone), redundant, sum(found[i] == {c} for i in own),
                                                    sum(quality.get(i) == 1 for i in ids), sum(toxic.get(i) == 1 for i in ids)]
                removed_by[part, c] = removed_by.get((part, c), 0) + len(gone)
    return {(*k, *v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


@pytest.mark.parametrize("max_cells", [8, filter_audit.MAX_CELLS])
def test_filter_audit(spark, max_cells):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "short", "Short ABC", "a#b", " \t\n\v", "é" * 30 + " É"]
    texts += [" ".join(rng.choices(words[: rng.choice([60, 500])], k=rng.choice([40, 130]))) + rng.choice(["", " #", " ABCDEFGH" * 15]) for _ in range(60)]
    docs = [(i, t, rng.choice(["en", "de", None, ""])) for i, t in enumerate(texts + rng.choices(texts, k=40))]
    docs += [docs[9], (None, texts[8], "en"), (None, "new", "fr"), (None, "new", "fr")]
    rng.shuffle(docs)
    quality, toxic = {i: i % 2 for i in range(0, 90, 3)}, {i: i % 5 == 0 for i in range(0, 90, 3)}
    labels = spark.createDataFrame([(i, quality[i], int(toxic[i])) for i in quality] + [(None, 1, 1), (500, 1, 1)], "doc_id long, quality int, toxic int")
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, hash int").repartition(5)
    found = filter_audit.filter_audit(table, labels, QUALITY_FILTERS, "E", max_cells=max_cells)
    columns = ["part", "filter_order", "step", *filter_audit.COUNTS]
    assert {tuple(r) for r in found.select(columns).collect()} == audited(docs, quality, toxic)
    assert found.count() == len({d[2] or "" for d in docs}) * 600
    assert filter_audit.filter_audit(table.limit(0), labels, QUALITY_FILTERS, "E").count() == 0


def clustered(vectors: dict, k: int, rounds: int, scale: int = 64) -> dict:
    """(cluster, distance, inertia of the cluster, inertia, digest) by id."""
    x = {i: [math.floor(scale * c) for c in v] for i, v in vectors.items()}
    at = [x[i] for i in sorted(x, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]
    apart = lambda v: [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in at]
    for turn in range(rounds + 1):
        own = {i: min(range(len(at)), key=apart(v).__getitem__) for i, v in x.items()}
        if turn < rounds:
            for c in range(len(at)):
                if mine := [x[i] for i in own if own[i] == c]:
                    at[c] = [sum(column) // len(mine) for column in zip(*mine, strict=True)]
    distance = {i: apart(x[i])[own[i]] for i in x}
    return {i: (own[i], distance[i], sum(d for j, d in distance.items() if own[j] == own[i]), sum(distance.values()),
                hashlib.sha256(",".join(map(str, at[own[i]])).encode()).hexdigest()) for i in x}


@pytest.mark.parametrize("n, width, scale", [(120, 3, 64), (120, 8, 4000), (3, 2, 64)])
def test_centroid_clusters(spark, n, width, scale):
    rng = np.random.default_rng(n)
    vectors = {i: np.float32(rng.normal(size=7)).tolist() for i in range(n)}
    vectors[1] = vectors[0]
    odd = [None, [], [1.0] * 6, [None] + [1.0] * 6, [float("nan")] * 7, [float("inf")] + [0.0] * 6]
    rows = [*vectors.items(), *((1000 + i, v) for i, v in enumerate(odd))]
    table = spark.createDataFrame([(i, v, 9) for i, v in rows], "vec_id long, embedding array<float>, cluster int").repartition(4)
    found = centroids.centroid_clusters(table, k=5, rounds=3, dims=7, scale=scale, width=width)
    assert {r[0]: tuple(r[c] for c in (1, 2, 3, 4, 5)) for r in found.collect()} == clustered(vectors, 5, 3, scale)
    assert centroids.centroid_clusters(table.where("vec_id >= 1000"), dims=7).count() == 0


def test_first_fit_takes_the_first_bin_with_room():
    rng = random.Random(1)
    sizes = sorted((rng.randint(1, 50) for _ in range(200)), reverse=True)
    room, bins = [], []
    for s in sizes:
        own = next((i for i, r in enumerate(room) if r >= s), len(room))
        room += [50] * (own == len(room))
        room[own] -= s
        bins.append(own)
    assert packing.first_fit(sizes, 50) == (bins, room)
    assert packing.first_fit([], 50) == ([], [])


@pytest.mark.parametrize("group_bytes", [3000, packing.GROUP_BYTES])
def test_packed_documents_round_trip(spark, group_bytes):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(6)
    odd = [None, "", " ", "  a  b ", "it's  1 \n\n x\x1cy \x1c z", "<|endoftext|> a <|endoftext|>b", "é　ß \x85 x", "don 't", "a" * 300, "日本 語" * 40]
    texts = dict(enumerate(odd + [" ".join(rng.choices(["an", "Er's", "tio", "é", "12", "lo,", "\n"], k=rng.randint(1, 400))) for _ in range(80)]))
    expected = {i: [*(tokenizer.encode(t, add_special_tokens=False).ids if t else []), 1] for i, t in texts.items()}
    table = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, length int").repartition(3)
    size = 128
    pieces = packing.pack_documents(table, path, end=1, size=size, group_bytes=group_bytes).collect()
    back, sequences = {i: [] for i in texts}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(back[p.doc_id]) and p.doc_tokens == len(expected[p.doc_id])
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        back[p.doc_id] += ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert back == expected
    full = [0, 0]
    for own in sequences.values():
        ends = 0
        for offset, length in sorted(own):
            assert offset == ends
            ends += length
        assert ends <= size
        full = [full[0] + ends, full[1] + (ends if ends.bit_count() == 1 else size)]
    assert full[0] >= (0.9 if group_bytes == 3000 else 0.98) * full[1]
    assert packing.pack_documents(table.limit(0), path, end=1).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_tokenizer(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(7)
    pieces = [*" \n\t\r\x1c\x85\xa0'sdlve19.,éß日<|>#", "　", "é", "<|endoftext|>"]
    for text in ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(2000)] + ["a" * 5_000, " " * 5_000 + "x"]:
        assert packing.token_ids(text, path) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
