"""Forecasts of matches from attack and defence strengths fitted to all results.

The home club h is expected to score exp(m + g + a[h] - d[w]) goals against the
away club w, and w exp(m + a[w] - d[h]). The parameters minimise
``sum(expected - scored * ln(expected))`` and half the sum of their squares.

Strengths are rows of a table, however many clubs there are. Each round of the fit
(L-BFGS) joins the results to them, adds up expected goals per strength, and
keeps the last few steps beside it. The driver only gets sums: the products of
those steps with each other, which decide how they combine into the next step, and
the expected goals of all home and all away sides, which give the best m and g for
the strengths at hand.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.columns import score_parts
from pitchlake.sources.lake import stored

#: Earlier steps that shape the next one.
MEMORY = 12
#: The fit ends once no strength is due to move by more than about this.
TOLERANCE = 1e-8


def scored_sides(current: DataFrame) -> DataFrame:
    """(attack, defence, home, n, goals): the results as counts per pair of parameters and side."""
    home, away = score_parts(F.col("score"))
    results = current.where("home is not null and away is not null").select("home", "away", home.alias("h"), away.alias("w")).where(
        "h is not null and w is not null")
    side = lambda own, other, at_home, goals: F.struct(F.concat(F.lit("a"), own).alias("attack"), F.concat(F.lit("d"), other).alias("defence"),
                                                       F.lit(at_home).alias("home"), F.col(goals).alias("goals"))
    return results.select(F.inline(F.array(side("home", "away", 1.0, "h"), side("away", "home", 0.0, "w")))).groupBy(
        "attack", "defence", "home").agg(F.count("*").cast("double").alias("n"), F.sum("goals").cast("double").alias("goals"))


def _weighted(values: Column, weights: list[float]) -> Column:
    """The sum of ``values`` times ``weights``. An array literal keeps the generated code the same in every round."""
    return F.aggregate(F.zip_with(values, F.lit([float(w) for w in weights]), lambda v, w: v * w), F.lit(0.0), lambda total, v: total + v)


def _sign() -> Column:
    """1 for an attack, which adds to the expected goals, and -1 for a defence."""
    return F.when(F.col("key").startswith("a"), 1.0).otherwise(-1.0)


def _strengths(sides: DataFrame, mean: float) -> DataFrame:
    """A row per strength with a first guess ``z``, in units of about the uncertainty that its ``goals`` leave."""
    part = lambda key: F.struct(F.col(key).alias("key"), "goals", "n")
    unit, zeros = 1 / F.sqrt(F.col("goals") + 1), F.array_repeat(F.lit(0.0), MEMORY)
    return sides.select(F.inline(F.array(part("attack"), part("defence")))).groupBy("key").agg(F.sum("goals").alias("goals"), F.sum("n").alias("n")).select(
        "key", "goals", unit.alias("unit"), (_sign() * F.log((F.col("goals") + 1) / (F.col("n") * mean + 1)) / unit).alias("z"),
        F.lit(0.0).alias("slope"), zeros.alias("steps"), zeros.alias("changes"))


def _met(rows: DataFrame, strengths: DataFrame, key: str) -> DataFrame:
    """An inner join on ``key`` that never broadcasts: every round would send all strengths through the driver again."""
    return rows.hint("merge").join(strengths.hint("merge"), key)


def _moved(state: DataFrame, sides: DataFrame, take: np.ndarray) -> DataFrame:
    """The strengths after a step, each with its expected goals ``at_home`` and ``away`` before the factors exp(m + g) and exp(m)."""
    moved = state.withColumn("move", _weighted(F.concat("steps", "changes", F.array("slope")), take)).withColumn("z", F.col("z") + F.col("move"))
    values = moved.select("key", (F.col("z") * F.col("unit")).alias("x"))
    joined = _met(_met(sides, values.select(F.col("key").alias("attack"), F.col("x").alias("a")), "attack"),
                  values.select(F.col("key").alias("defence"), F.col("x").alias("d")), "defence")
    expected = F.col("n") * F.exp(F.col("a") - F.col("d"))
    part = lambda key: F.struct(F.col(key).alias("key"), (expected * F.col("home")).alias("at_home"), (expected * (1 - F.col("home"))).alias("away"))
    sums = joined.select(F.inline(F.array(part("attack"), part("defence")))).groupBy("key").agg(F.sum("at_home").alias("at_home"), F.sum("away").alias("away"))
    pushed = F.slice(F.concat(F.array("move"), "steps"), 1, MEMORY)
    return _met(moved, sums, "key").select("key", "goals", "unit", "z", "slope", pushed.alias("steps"), "changes", "at_home", "away")


def shared_factors(at_home: float, away: float, home_goals: float, away_goals: float) -> tuple[float, float]:
    """The best m and g for sides that expect ``at_home`` and ``away`` goals without them."""
    p = np.zeros(2)
    for _ in range(500):
        h, w = at_home * np.exp(p[0] + p[1]), away * np.exp(p[0])
        slope = np.array([h + w - home_goals - away_goals + p[0], h - home_goals + p[1]])
        step = np.linalg.solve([[h + w + 1, h], [h, h + 1]], slope)
        p -= step / max(1.0, np.abs(step).max())  # no further than 1 at a time
        if np.abs(step).max() < 1e-14:
            break
    return float(p[0]), float(p[1])


def _with_slope(state: DataFrame, m: float, g: float) -> DataFrame:
    """``state`` with the slope of the loss in every strength, and its change since the step before."""
    expected = _weighted(F.array("at_home", "away"), [np.exp(m + g), np.exp(m)])
    now = (_sign() * (expected - F.col("goals")) + F.col("z") * F.col("unit")) * F.col("unit")
    return state.withColumn("now", now).select("key", "goals", "unit", "z", F.col("now").alias("slope"), "steps",
                                               F.slice(F.concat(F.array(F.col("now") - F.col("slope")), "changes"), 1, MEMORY).alias("changes"))


def _products(state: DataFrame, old: np.ndarray) -> tuple[np.ndarray, float]:
    """The products of all vectors with each other, and the largest move still due; ``old`` has those of the round before."""
    k, size = MEMORY, 2 * MEMORY + 1
    new = old.copy()
    for a in (0, k):
        for b in (0, k):
            new[a + 1 : a + k, b + 1 : b + k] = old[a : a + k - 1, b : b + k - 1]
    pairs = [(i, j) for i in (0, k, 2 * k) for j in range(size) if j not in (0, k, 2 * k) or j >= i]
    v = state.select(F.concat("steps", "changes", F.array("slope")).alias("v"), (F.col("slope") * F.col("unit")).alias("due"))
    *sums, due = v.agg(*[F.sum(F.get("v", F.lit(i)) * F.get("v", F.lit(j))) for i, j in pairs], F.max(F.abs("due"))).first()
    for (i, j), x in zip(pairs, sums, strict=True):
        new[i, j] = new[j, i] = x
    return new, due


def _combination(products: np.ndarray) -> np.ndarray:
    """How much of each vector (steps, changes of the slope, slope) the next step takes, from all their products."""
    k = MEMORY
    take = np.zeros(2 * k + 1)
    take[-1] = -1.0
    used = [i for i in range(k) if products[i, k + i] > 0]  # newest first
    share = {}
    for i in used:
        share[i] = take @ products[:, i] / products[i, k + i]
        take[k + i] -= share[i]
    if used:
        take *= products[used[0], k + used[0]] / products[k + used[0], k + used[0]]
    for i in reversed(used):
        take[i] += share[i] - take @ products[:, k + i] / products[i, k + i]
    return take


def fit_strengths(sides: DataFrame, max_rounds: int = 1000) -> tuple[DataFrame, float, float]:
    """(key, x) for every attack (``a`` and the club's id) and defence (``d`` and the id), and the values of m and g.

    ``max_rounds`` only guards against a runaway job: it raises rather than return an unfinished fit.
    """
    sides = stored(sides)
    home_goals, away_goals, n = sides.agg(F.sum(F.col("goals") * F.col("home")), F.sum(F.col("goals") * (1 - F.col("home"))), F.sum("n")).first()
    if not n:
        return sides.select(F.col("attack").alias("key"), F.col("n").alias("x")), 0.0, 0.0
    state = stored(_strengths(sides, max(home_goals + away_goals, 1.0) / n))
    take, products, size, accepted, rises = np.zeros(2 * MEMORY + 1), np.zeros((2 * MEMORY + 1,) * 2), 1.0, np.inf, 0.0
    x = F.col("z") * F.col("unit")
    for _ in range(max_rounds):
        moved = stored(_moved(state, sides, size * take))
        attack = F.when(F.col("key").startswith("a"), 1.0).otherwise(0.0)
        at_home, away, own = moved.agg(F.sum(attack * F.col("at_home")), F.sum(attack * F.col("away")), F.sum(x * x / 2 - _sign() * F.col("goals") * x)).first()
        m, g = shared_factors(at_home, away, home_goals, away_goals)
        loss = at_home * np.exp(m + g) + away * np.exp(m) - m * (home_goals + away_goals) - g * home_goals + (m * m + g * g) / 2 + own
        if not loss <= accepted + 1e-4 * size * rises + 1e-12 * abs(loss):  # too far: half the step from the same place
            size /= 2
            continue
        state, accepted, size = _with_slope(moved, m, g), loss, 1.0
        products, due = _products(state, products)
        if due <= TOLERANCE:
            return moved.select("key", x.alias("x")), m, g
        take = _combination(products)
        rises = float(take @ products[:, -1])
    raise RuntimeError(f"strengths did not settle in {max_rounds} rounds")


def outcome_chances(home: Column, away: Column) -> Column:
    """(home_win, draw, away_win) if both sides' goals are independent Poisson counts with these means."""
    most = F.greatest(home, away)
    counts = F.sequence(F.lit(0), F.ceil(most + 12 * F.sqrt(most) + 30).cast("int"))  # what lies beyond is below 1e-16
    names = ["p", "q", "below_p", "below_q", "home_win", "draw", "away_win"]

    def add(s: Column, k: Column) -> Column:
        p = F.when(k == 0, F.exp(-home)).otherwise(s["p"] * home / k)
        q = F.when(k == 0, F.exp(-away)).otherwise(s["q"] * away / k)
        values = [p, q, s["below_p"] + p, s["below_q"] + q, s["home_win"] + p * s["below_q"], s["draw"] + p * q, s["away_win"] + q * s["below_p"]]
        return F.struct(*[v.alias(n) for v, n in zip(values, names, strict=True)])

    return F.aggregate(counts, F.struct(*[F.lit(0.0).alias(n) for n in names]), add)


def fixture_forecast(current: DataFrame) -> DataFrame:
    """Expected goals and outcome chances of every match with two clubs but no full score.

    A club without results has average strength.
    """
    values, m, g = fit_strengths(scored_sides(current))
    club = values.groupBy(F.substring("key", 2, 1 << 30).alias("club")).agg(
        *[F.max(F.when(F.substring("key", 1, 1) == k, F.col("x"))).alias(k) for k in "ad"])
    strengths = lambda side: club.select(F.col("club").alias(side), *[F.col(k).alias(f"{side}_{k}") for k in "ad"])
    home, away = score_parts(F.col("score"))
    fixtures = current.where("home is not null and away is not null").where(home.isNull() | away.isNull())
    of = lambda name: F.coalesce(name, F.lit(0.0))
    return (fixtures.select(F.col("id").alias("match_id"), "week", "home", "away")
            .join(strengths("home"), "home", "left").join(strengths("away"), "away", "left")
            .select("match_id", "week", "home", "away", F.exp(F.lit(m + g) + of("home_a") - of("away_d")).alias("home_goals"),
                    F.exp(F.lit(m) + of("away_a") - of("home_d")).alias("away_goals"))
            .withColumn("c", outcome_chances(F.col("home_goals"), F.col("away_goals")))
            .select("match_id", "week", "home", "away", "home_goals", "away_goals", "c.home_win", "c.draw", "c.away_win"))
