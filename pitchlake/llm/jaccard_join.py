"""Documents whose sets of word sequences are alike, by a grouped prefix join.

A document's set holds its distinct ``n``-word sequences (shingles). Two
documents link when their intersection is at least ``percent`` of their union.

1. Documents with equal sets form a class; one of each class goes on.
2. A document can only link if at most ``missing`` of its shingles occur
   nowhere else. Counting the shingles in one part of the hash range rules out
   most documents before their whole sets are compared.
3. Shingles are ordered from rare to common. Two documents that link share one
   of the first few, their prefix. Documents with the same prefix and the same
   size become one group; groups that share a prefix shingle and whose sizes
   fit are expanded, and their members verified.
4. Links join documents to clusters. Each shingle first offers one partner to
   all its documents, so a cluster of thousands of near copies is joined
   without its pairs; later rounds only compare documents of different
   clusters, and the last one compares all pairs that are left. Before that,
   bitmaps of the sets rule out pairs that differ in too many shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.common import checkpointed, col, sent_if_small, slices
from pitchlake.llm.words import mix, sequence_hash, split_words
from pitchlake.operators.graph import connected_components

#: Most partners that a document is compared with in each of the first rounds.
PARTNERS = 4
#: Part of the hash range in which shingles are counted first.
FIRST_PART = 1 / 3
#: The 64-bit columns of a set's bitmap. Each shingle flips one bit, so two sets differ in at least as many shingles as bits.
BITMAP = ["bits_0", "bits_1", "bits_2", "bits_3"]


def shingle_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """For every text, the sorted hashes of its distinct shingles; a shorter text is one shingle."""
    w = split_words(column)
    first, hashes = w.first, w.hash
    del w  # a very long text's words take as much memory as the text
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        found = sequence_hash(hashes[a:b], min(n, b - a)) if b > a else hashes[:0].copy()
        found.sort()
        out.append(found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found)
    return out


def as_lists(rows: list[np.ndarray]) -> pa.Array:
    """The arrays as one column of lists of longs."""
    ends = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)
    flat = np.concatenate(rows).view(np.int64) if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def shingles(text: Column, n: int) -> Column:
    """The distinct shingles of each text as an array of hashes."""

    @F.arrow_udf("array<long>")
    def found(texts: pa.Array) -> pa.Array:
        parts = [as_lists(shingle_sets(part, n)) for part in slices(texts)]
        return pa.concat_arrays(parts) if parts else as_lists([])

    return found(text)


def profiles(text: Column, n: int) -> Column:
    """Of each text's set: ``size``, ``print`` (a hash of the whole set), and the shingles of the first part."""

    @F.arrow_udf("struct<size: long, print: long, part: array<long>>")
    def found(texts: pa.Array) -> pa.Array:
        sizes, prints, parts = [], [], []
        limit = np.uint64(int(FIRST_PART * 2**64))
        for piece in slices(texts):
            sets = shingle_sets(piece, n)
            sizes += [len(s) for s in sets]
            prints += [int(mix(s ^ np.uint64(len(s))).sum(dtype=np.uint64).view(np.int64)) for s in sets]
            parts.append(as_lists([s[: np.searchsorted(s, limit)] for s in sets]))
        part = pa.concat_arrays(parts) if parts else as_lists([])
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), part], ["size", "print", "part"])

    return found(text)


def bitmap(tokens: str) -> list[Column]:
    """The columns of ``BITMAP`` for an array of shingles."""
    flip = "if(shiftright(t, 6) & 3 = {k}, shiftleft(1L, cast(t & 63 as int)), 0L)"
    return [F.expr(f"aggregate({tokens}, 0L, (bits, t) -> bits ^ {flip.format(k=k)})").alias(name)
            for k, name in enumerate(BITMAP)]


def _few_differ(differing: list[str], percent: int) -> Column:
    """Whether sides a and b can link, given expressions whose set bits stand for shingles that only one of them has."""
    need = f"({percent} * (size_a + size_b) + {99 + percent}) div {100 + percent}"
    return F.expr(" + ".join(f"bit_count({d})" for d in differing) + f" <= n_shared_a + n_shared_b - 2 * ({need})")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets link."""
    left = sets.select(F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("tokens").alias("tokens_a"))
    right = sets.select(F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("tokens").alias("tokens_b"))
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return pairs.join(left, "a").join(right, "b").where(
        (100 + percent) * common >= percent * (F.col("size_a") + F.col("size_b"))).select("a", "b")


def _joined(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` (id, cluster) with the clusters that ``links`` (a, b) connect made one."""
    a = members.select(F.col("id").alias("a"), F.col("cluster").alias("src"))
    b = members.select(F.col("id").alias("b"), F.col("cluster").alias("dst"))
    edges = checkpointed(links.join(a, "a").join(b, "b").where("src <> dst").select("src", "dst").distinct())
    if edges.isEmpty():
        return members
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("v")).distinct()
    labels = connected_components(nodes, edges).select(F.col("v").alias("cluster"), "label")
    return checkpointed(members.join(labels, "cluster", "left").select("id", F.coalesce("label", "cluster").alias("cluster")))


def similar_classes(docs: DataFrame, n: int = 5, percent: int = 75, id_column: str = "doc_id", text: str = "text",
                    rounds: int = 4) -> DataFrame:
    """Per row: its id, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Words are lower-cased (A-Z) and parted by ASCII white space. A text of
    fewer than ``n`` words is one shingle; one without words (or null) has none
    and links with nothing. Repeated rows are returned each. ``rounds`` is the
    most rounds with one partner for each shingle; the result doesn't depend
    on it.
    """
    rows = checkpointed(docs.select(col(id_column).alias("id"), profiles(col(text), n).alias("p")).select("id", "p.*"))
    key = ["size", "print"]
    classes = rows.where("size > 0").groupBy(*key).agg(F.min("id").alias("id"))
    # Shingles that only one class has, counted for each class; those of the first part are enough to rule out most.
    alone = (rows.select("print", F.explode("part").alias("token")).groupBy("token")
             .agg(F.min("print").alias("print"), F.max("print").alias("last")).where("print = last")
             .groupBy("print").agg(F.count("*").alias("alone")))
    missing = F.expr(f"size - (size * {percent} + 99) div 100")
    left = checkpointed(classes.join(alone, "print", "left").where(F.coalesce("alone", F.lit(0)) <= missing).select("id", "size"))
    texts = docs.select(col(id_column).alias("id"), col(text).alias("text")).join(sent_if_small(left, 2 * left.count()), "id")
    whole = checkpointed(texts.select("id", "size", shingles(F.col("text"), n).alias("tokens"))
                          .where(F.size("tokens") == F.col("size")).dropDuplicates(["id"]))
    tokens = whole.select("id", F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    # Shingles that no other document has come first in the order; they can't be shared, so only their number counts.
    ordered = tokens.join(counts, "token").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("found"))
    room = missing + 1 - (F.col("size") - F.size("found"))
    sets = checkpointed(whole.select("id", "size").join(ordered, "id").where(room > 0).select(
        "id", "size", F.col("found.token").alias("tokens"), room.cast("int").alias("room")))
    prefix = sets.select("id", "size", F.slice("tokens", 1, F.col("room")).alias("prefix"), F.size("tokens").alias("n_shared"), *bitmap("tokens"))
    return _clustered(rows, key, classes, sets, prefix, percent, rounds, id_column)


def _clustered(rows, key, classes, sets, prefix, percent, rounds, id_column) -> DataFrame:
    """Joins the documents of ``prefix`` to clusters and gives every row its smallest id."""
    group = ["size", "n_shared", "print"]
    keyed = prefix.withColumn("print", F.xxhash64("prefix"))
    groups = checkpointed(keyed.groupBy(*group).agg(F.min("id").alias("group"), F.first("prefix").alias("prefix")))
    members = checkpointed(keyed.select("id", *group, *BITMAP).join(groups.select("group", *group), group)
                           .select("id", "group", "size", "n_shared", *BITMAP))
    postings = checkpointed(groups.select("group", "size", "n_shared", F.posexplode("prefix").alias("at", "token")))
    clusters = members.select("id", F.col("id").alias("cluster"))
    fits = lambda a, b: (100 * F.least(a, b) >= percent * F.greatest(a, b))
    for turn in range(rounds):
        # One partner for each shingle and group: the member with the smallest hash, another one in every round.
        owned = members.join(clusters, "id")
        offered = F.struct(F.xxhash64("id", F.lit(turn)).alias("order"), F.col("id"), F.col("cluster"), F.col("size"))
        heads = owned.groupBy("group").agg(F.min(offered).alias("head"))
        leaders = postings.select("group", "token").join(heads, "group").groupBy("token").agg(F.min("head").alias("head"))
        offers = postings.select("group", "token").join(leaders, "token").select("group", "head").unionByName(heads).distinct()
        # Of the partners offered to it, each document takes the few with the smallest hashes.
        pairs = owned.join(offers, "group").where((F.col("head.cluster") != F.col("cluster")) & fits(F.col("size"), F.col("head.size")))
        pairs = pairs.groupBy("id").agg(F.collect_set("head").alias("heads")).select(
            "id", F.explode(F.slice(F.sort_array("heads"), 1, PARTNERS)).alias("head"))
        links = _verified(pairs.select(F.col("id").alias("a"), F.col("head.id").alias("b")), sets, percent)
        joined = _joined(clusters, links)
        if joined is clusters:
            break
        clusters = joined
    clusters = _joined(clusters, _verified(_pairs_left(members, postings, clusters, percent), sets, percent))
    found = classes.join(clusters, "id", "left").withColumn("cluster", F.coalesce("cluster", "id"))
    return rows.join(found.select(*key, "cluster"), key, "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("cluster", "id").alias("component_id"))


def _pairs_left(members: DataFrame, postings: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of documents in different clusters that pass the prefix, size, position and bitmap filters."""
    owned = checkpointed(members.join(clusters, "id"))
    # Of a group's bitmaps, the bits that all members have and those that any has.
    masks = [f(b).alias(f"{name}_{b}") for b in BITMAP for name, f in (("all", F.bit_and), ("any", F.bit_or))]
    # A group's members have equal sizes, so the group tells whether they can share enough with each other.
    enough = F.expr(f"n_shared >= (2 * {percent} * size + {99 + percent}) div {100 + percent}")
    spread = owned.groupBy("group").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high"), F.max(enough).alias("enough"), *masks)
    open_ = postings.join(spread, "group")
    mixed = open_.groupBy("token").agg(F.min("low").alias("l"), F.max("high").alias("h")).where("l < h").select("token")
    side = open_.join(mixed, "token", "left_semi")
    a, b = (side.select("token", *[F.col(c).alias(f"{c}_{x}") for c in side.columns if c != "token"]) for x in "ab")
    need = F.expr(f"({percent} * (size_a + size_b) + {99 + percent}) div {100 + percent}")
    rest = F.least(F.col("n_shared_a") - F.col("at_a"), F.col("n_shared_b") - F.col("at_b"))
    apart = ~((F.col("low_a") == F.col("high_a")) & (F.col("low_b") == F.col("high_b")) & (F.col("low_a") == F.col("low_b")))
    near = (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
    few = _few_differ([f"(all_{m}_a & ~any_{m}_b) | (all_{m}_b & ~any_{m}_a)" for m in BITMAP], percent)
    groups = a.join(b, "token").where((F.col("group_a") < F.col("group_b")) & apart & near & (rest >= need) & few).select(
        F.col("group_a"), F.col("group_b")).distinct()
    own = spread.where("low < high and enough").select(F.col("group").alias("group_a"), F.col("group").alias("group_b"))
    left, right = (owned.select(*[F.col(c).alias(f"{c}_{x}") for c in owned.columns]) for x in "ab")
    few = _few_differ([f"{m}_a ^ {m}_b" for m in BITMAP], percent)
    return groups.unionByName(own).join(left, "group_a").join(right, "group_b").where(
        F.expr("id_a <> id_b and cluster_a <> cluster_b") & few).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
