"""Documents packed into training sequences of a fixed number of tokens.

Documents are dealt at random into groups of a few megabytes, and each group is
packed by itself: first whatever fills a sequence alone, then the rest from
long to short, each into the first sequence with room for it. A tournament tree
over the room of all sequences finds that one in a few steps. The emptiest
sequence of a group is cut into lengths that are powers of two, which need no
padding.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.common import col, slices

#: Bytes of text in a group, about.
GROUP_BYTES = 8 << 20
#: How byte-level vocabularies part a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def letters() -> dict[str, int]:
    """The letter that stands for each byte in the file of a byte-level vocabulary: visible ones for themselves, the rest from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def _encoder(path: str) -> Callable[[str], list[int]]:
    """The ids of a text by the tokenizer file at ``path``, without added special tokens.

    Byte-level files whose merges are in the order of their ids mean the same to
    tiktoken, which takes a fifth of the time.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, added = spec["model"], spec["added_tokens"]
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model.get("merges", [])]
    ids = [model["vocab"][m] for m in merged]
    words = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    plain = ids and ids == sorted(ids) and not any([spec["normalizer"], spec["truncation"], *(model.get(k) for k in (
        "ignore_merges", "dropout", "continuing_subword_prefix", "end_of_word_suffix"))]) and words.items() <= (spec["pre_tokenizer"] or {}).items()
    if plain and not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip")):
        import tiktoken

        special = {t["content"]: t["id"] for t in added}
        byte = letters()
        ranks = {bytes(map(byte.__getitem__, piece)): i for piece, i in model["vocab"].items() if piece not in special}
        encoding = tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        return partial(encoding.encode, allowed_special="all")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def token_ids(text: str | None, path: str) -> bytes:
    """The ids of a text as unsigned 32-bit numbers; a null text has none."""
    return np.array(_encoder(path)(text) if text else [], "<u4").tobytes()


def first_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The bin of each item, every item in the first bin with room for it, and the room left in each bin."""
    leaves = 1 << max(len(sizes) - 1, 1).bit_length()
    room = [capacity] * (2 * leaves)  # room[i] is the most room below node i; bins are the last nodes
    bins = []
    for size in sizes:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins.append(node - leaves)
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    used = max(bins, default=-1) + 1
    return bins, room[leaves : leaves + used]


def pack_lengths(lengths: np.ndarray, size: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents with so many tokens each."""
    pieces, rest, sequence = [], [], 0
    for i, n in enumerate(lengths.tolist()):
        for start in range(0, n - size + 1, size):
            pieces.append((i, start, size, sequence, 0))
            sequence += 1
        if n % size:
            rest.append((n % size, i))
    rest.sort(reverse=True)
    bins, room = first_fit([n for n, _ in rest], size)
    emptiest = max(range(len(room)), key=room.__getitem__, default=None)
    offsets, last = [0] * len(room), []
    for (n, i), own in zip(rest, bins, strict=True):
        start = int(lengths[i]) - n
        if own == emptiest:
            last.append((i, start, n))
        else:
            pieces.append((i, start, n, sequence + own, offsets[own]))
            offsets[own] += n
    sequence += len(room)
    used = sum(n for _, _, n in last)
    cuts = [used] if used == size else [1 << b for b in reversed(range(used.bit_length())) if used >> b & 1]
    offset = 0
    for i, start, n in last:
        while n:
            take = min(n, cuts[0] - offset)
            pieces.append((i, start, take, sequence, offset))
            start, n, offset = start + take, n - take, offset + take
            if offset == cuts[0]:
                cuts, offset, sequence = cuts[1:], 0, sequence + 1
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, end: int, size: int = 2048, id_column: str = "doc_id", text: str = "text",
                   group_bytes: int = GROUP_BYTES, seed: int = 0) -> DataFrame:
    """Per piece of a document: its place in the document and in a sequence, and its ``ids`` (unsigned 32-bit, little-endian).

    A document is the ids that the tokenizer file ``tokenizer`` gives, without
    added special tokens, and then ``end``. ``start`` counts the document's ids
    before the piece, ``offset`` those before it in its sequence, ``doc_tokens``
    all of the document. Sequences have at most ``size`` ids, and
    only documents longer than that, or in the emptiest sequence of a group,
    are cut. Null and empty texts are ``end`` alone; repeated rows are packed each;
    an empty table gives no rows.
    """
    path = os.fspath(tokenizer)
    stop = np.array([end], "<u4").tobytes()

    @F.arrow_udf("binary")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array([token_ids(text, path) + stop for part in slices(texts) for text in part.to_pylist()], pa.binary())

    def packed(key: tuple, table: pa.Table) -> pa.Table:
        lengths = pc.binary_length(table["tokens"]).to_numpy() // 4
        ids = table["tokens"].combine_chunks()
        doc, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*pack_lengths(lengths, size), strict=True))
        own = [ids[d].as_buffer()[4 * a : 4 * (a + n)].to_pybytes() for d, a, n in zip(doc.tolist(), start.tolist(), length.tolist(), strict=True)]
        return pa.table([table["id"].take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(lengths[doc], pa.int64()),
                         pa.array((key[0].as_py() << 32) + sequence), pa.array(offset), pa.array(own, pa.binary())],
                        names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    rows = docs.select(col(id_column).alias("id"), col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    group = F.pmod(F.xxhash64("id", "text", F.lit(seed)), F.lit(total // group_bytes + 1))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return rows.select("id", group.alias("group"), tokens("text").alias("tokens")).groupBy("group").applyInArrow(packed, schema).withColumnRenamed("id", id_column)
