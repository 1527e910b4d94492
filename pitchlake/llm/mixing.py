"""Mixing sources to target weights by fair scheduling.

The rows of a source form blocks. With integer weights that add up to P, block
j of a source of weight w may not come before slot j*P/w and must come before
slot (j+1)*P/w; among the blocks released, the one with the earliest deadline
goes next. At every point of the sequence, each source is then less than one
block away from its share. The pattern repeats after P slots, so the driver
works it out once from the number of blocks of each source, and every row
finds its slot by arithmetic. When a source has no blocks left, the others go
on in a new pattern that keeps their ratios.

With very many sources, the small ones take part as one. Within it, row r of a
source of weight w comes at r/w, so that each is served at its own rate.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.common import checkpointed, col
from pitchlake.operators.ranking import group_row_number

STRETCH = ("source string, stretches array<struct<first: long, next: long, slot: long, period: long, weight: long, "
           "places: array<long>>>")


def pattern(weights: list[int]) -> list[list[int]]:
    """For each weight, its slots in one period of ``sum(weights)`` slots."""
    period = sum(weights)
    waiting = [(0, i) for i in range(len(weights))]  # (release, source), next block of each
    ready: list[tuple[int, int]] = []  # (deadline, source)
    places: list[list[int]] = [[] for _ in weights]
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(len(places[i]) + 1) * period // weights[i]), i))
        _, i = heapq.heappop(ready)
        places[i].append(slot)
        if len(places[i]) < weights[i]:
            heapq.heappush(waiting, (len(places[i]) * period // weights[i], i))
    return places


def schedule(blocks: dict[str | None, int], weights: dict[str | None, int]) -> dict[str | None, list[tuple]]:
    """For each source, the stretches of the sequence between two exhausted sources.

    A stretch: the source's first block in it and the next one after it, the
    slot at which it starts, its period, and the source's weight and places.
    """
    left, done, start = dict(blocks), dict.fromkeys(blocks, 0), 0
    out: dict[str | None, list[tuple]] = {s: [] for s in blocks}
    while left:
        names = list(left)
        places = pattern([weights[s] for s in names])
        period = sum(weights[s] for s in names)
        last = [(left[s] - 1) // weights[s] * period + p[(left[s] - 1) % weights[s]] for s, p in zip(names, places, strict=True)]
        end = min(last) + 1
        for s, p in zip(names, places, strict=True):
            used = end // period * weights[s] + bisect_left(p, end % period)
            out[s].append((done[s], done[s] + used, start, period, weights[s], p))
            done[s] += used
            left[s] -= used
        left = {s: n for s, n in left.items() if n}
        start += end
    return out


def smoothed_weights(rows: dict[str | None, int], power: float = 0.5, total: int = 1000) -> dict[str | None, int]:
    """Integer weights in proportion to the sizes of the sources to a power; each is 1 at least."""
    powers = {s: n**power for s, n in rows.items()}
    return {s: max(1, round(total * p / sum(powers.values()))) for s, p in powers.items()}


def _small_as_one(ranked: DataFrame, weights: dict[str | None, int] | None, most: int, total: int = 1000) -> tuple[DataFrame, dict, dict]:
    """``ranked`` with all sources under 1/``most`` of the weights as one, and the row counts and weights by ``lead``.

    The smallest name among the small sources is the ``lead`` of them all.
    """
    sizes = ranked.groupBy(F.struct("source").alias("key")).agg(F.count("*").alias("n"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.sqrt("n"))
    else:
        given = ranked.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "source string, weight double")
        sizes = sizes.join(given.select(F.struct("source").alias("key"), "weight"), "key", "left")
    sizes = checkpointed(sizes)
    if missing := sizes.where("coalesce(weight, 0) < 1").limit(5).collect():
        raise ValueError(f"no weight for the sources {[r['key']['source'] for r in missing]}")
    whole = sizes.agg(F.sum("weight")).first()[0]
    is_small = F.col("weight") * most < whole
    large = sizes.where(~is_small)  # ``most`` sources at most
    rest = sizes.where(is_small).agg(F.min("key.source").alias("lead"), F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    parts = [(r["key"]["source"], r["n"], r["weight"]) for r in large.collect()] + [tuple(rest)] * (rest["n"] is not None)
    keyed = ranked.withColumn("key", F.struct("source"))
    own = keyed.join(F.broadcast(large.select("key")), "key", "left_semi").select("id", "source", "rank", F.col("source").alias("lead"))
    small = keyed.join(F.broadcast(large.select("key")), "key", "left_anti").join(sizes, "key").select(
        "id", "source", ((F.col("rank") - 0.5) / F.col("weight")).alias("at"))
    merged = group_row_number(small, [], [F.col("at"), F.xxhash64("source"), F.col("source"), F.col("id")], "rank").select(
        "id", "source", "rank", F.lit(rest["lead"]).cast("string").alias("lead"))
    return (checkpointed(own.unionByName(merged)), {s: n for s, n, _ in parts},
            {s: max(1, round(total * w / whole)) for s, _, w in parts})


def mix_sources(docs: DataFrame, weights: dict[str | None, int] | None = None, block_rows: int = 16,
                id_column: str = "doc_id", source: str = "source", seed: int = 0, max_sources: int = 1000) -> DataFrame:
    """Per row: its id, ``source``, ``block`` (of the source), ``slot`` (of the block) and ``place`` in the block.

    Sorting by slot and place gives the mixed sequence, which holds every row.
    ``weights`` has a whole number of 1 or more for each source; by default
    they follow the square roots of the row counts. Rows go into blocks in the
    order of a seeded hash. A null source is a source of its own, and repeated
    rows are placed each. With more than ``max_sources`` sources, those with
    less than 1/``max_sources`` of the weights share their blocks, as the
    driver holds one count for each source that has its own.
    """
    rows = docs.select(col(id_column).alias("id"), col(source).cast("string").alias("source"))
    ranked = checkpointed(group_row_number(checkpointed(rows), ["source"], [F.xxhash64("id", F.lit(seed)), F.col("id")], "rank"))
    counts = {r["source"]: r["n"] for r in ranked.groupBy("source").agg(F.count("*").alias("n")).limit(max_sources + 1).collect()}
    if len(counts) > max_sources:
        ranked, counts, weights = _small_as_one(ranked, weights, max_sources)
    else:
        ranked = ranked.withColumn("lead", F.col("source"))
    weights = weights or smoothed_weights(counts)
    if missing := [s for s in counts if weights.get(s, 0) < 1]:
        raise ValueError(f"no weight for the sources {missing[:5]}")
    plan = schedule({s: -(-counts[s] // block_rows) for s in sorted(counts, key=str)}, weights)
    stretches = docs.sparkSession.createDataFrame(list(plan.items()), STRETCH)
    blocks = ranked.withColumns({"block": F.expr(f"(rank - 1) div {block_rows}"), "place": (F.col("rank") - 1) % block_rows,
                                 "key": F.struct(F.col("lead").alias("source"))})
    found = blocks.join(F.broadcast(stretches.select(F.struct("source").alias("key"), "stretches")), "key")
    own = F.filter("stretches", lambda s: (F.col("block") >= s["first"]) & (F.col("block") < s["next"]))[0]
    slot = F.expr("own.slot + (block - own.first) div own.weight * own.period"
                  " + own.places[cast((block - own.first) % own.weight as int)]")
    return found.withColumn("own", own).select(F.col("id").alias(id_column), "source", "block", slot.alias("slot"), "place")
