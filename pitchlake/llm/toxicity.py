"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Non-negative positive-unlabelled learning: with the share ``prior`` of toxic
texts known, the risk on clean texts is the risk on unlabelled texts minus
what their toxic part adds; where that estimate falls below zero the model
fits noise, and the step goes the other way. The model is linear over the
distinct words of a text and trained in numpy on a bounded sample; the
executors then score every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.common import col, slices
from pitchlake.llm.words import split_words

BITS = 18  # words share 2**BITS weights


@dataclass
class ToxicityModel:
    """Weight of each hashed word, and the score's offset before the logistic function."""

    weights: np.ndarray
    offset: float

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        """Scores from 0 to 1 of texts given as their distinct word indexes."""
        sums = np.array([self.weights[r].sum(dtype=np.float64) for r in rows]) + self.offset
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def word_indexes(column: pa.Array) -> list[np.ndarray]:
    """For every text, the weight indexes of its distinct words."""
    w = split_words(column, alphanumeric=True)
    index = (w.hash >> np.uint64(64 - BITS)).astype(np.int32)
    return [np.unique(index[a:b]) for a, b in zip(w.first[:-1], w.first[1:], strict=True)]


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 600, batch: int = 512,
        rate: float = 0.05, decay: float = 1e-3, telling: float = 6.0, seed: int = 1) -> ToxicityModel:
    """Trains the weights by stochastic gradient steps on the non-negative risk estimate.

    Only words whose share among toxic texts differs from that among the
    unlabelled ones by ``telling`` standard errors get a weight. Without toxic
    or unlabelled texts, or with a prior of 0, every score is the prior.
    """
    size = 1 << BITS
    offset = float(np.log(max(prior, 1e-6) / (1 - min(prior, 1 - 1e-6))))
    weights = np.zeros(size)
    if not toxic or not unlabelled or prior <= 0:
        return ToxicityModel(weights.astype(np.float32), offset)
    n_toxic, n_other = len(toxic), len(unlabelled)
    in_toxic, in_other = (np.bincount(np.concatenate(rows), minlength=size) for rows in (toxic, unlabelled))
    share = (in_toxic + in_other + 1) / (n_toxic + n_other + 2)
    error = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_other))
    used = np.flatnonzero(np.abs(in_toxic / n_toxic - in_other / n_other) >= telling * error)
    place = np.full(size, -1)
    place[used] = np.arange(len(used))
    small = [[(p := place[r])[p >= 0] for r in rows] for rows in (toxic, unlabelled)]
    w, m, v = (np.zeros(len(used) + 1) for _ in range(3))
    w[-1] = offset
    rng = np.random.default_rng(seed)

    def risk(rows: list[np.ndarray], label: int) -> tuple[float, np.ndarray]:
        """Mean logistic loss against ``label`` (1 or -1), and its gradient."""
        lengths = [len(r) for r in rows]
        flat, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), lengths)
        z = np.bincount(owner, w[flat], minlength=len(rows)) + w[-1]
        slope = -label / (1 + np.exp(np.clip(label * z, -30, 30))) / len(rows)
        grad = np.bincount(flat, slope[owner], minlength=len(w))
        grad[-1] = slope.sum()
        return float(np.logaddexp(0, -label * z).mean()), grad

    for step in range(1, steps + 1):
        p, u = ([rows[i] for i in rng.integers(0, len(rows), batch)] for rows in small)
        _, up = risk(p, 1)
        as_clean, down = risk(p, -1)
        all_clean, rest = risk(u, -1)
        clean = all_clean - prior * as_clean
        grad = prior * up + (rest - prior * down) if clean >= 0 else prior * down - rest
        grad[:-1] += decay * w[:-1]
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    weights[used] = w[:-1]
    return ToxicityModel(weights.astype(np.float32), float(w[-1]))


def calibrated(model: ToxicityModel, toxic: list[np.ndarray], clean: list[np.ndarray], rounds: int = 50) -> ToxicityModel:
    """The model with its sums scaled and shifted so that scores are shares of toxic texts.

    A logistic fit of one slope and one offset to confirmed texts of both
    kinds. The slope never falls below 0, and both are held back slightly so
    that separable texts still give finite values.
    """
    if not toxic or not clean:
        return model
    z = np.array([model.weights[r].sum(dtype=np.float64) for r in toxic + clean]) + model.offset
    y = np.repeat([1.0, 0.0], [len(toxic), len(clean)])
    x = np.stack([z, np.ones(len(z))], axis=1)
    at, hold = np.array([1.0, 0.0]), np.array([1e-2, 1e-2])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (p - y) + hold * (at - [1.0, 0.0])
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(hold)
        step = np.linalg.solve(curve, slope)
        at -= step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-12))
    scale = max(at[0], 0.0)
    return ToxicityModel((model.weights * scale).astype(np.float32), float(model.offset * scale + at[1]))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", toxic: str = "toxic",
          max_texts: int = 10_000) -> ToxicityModel:
    """A model of the toxic texts among ``docs``, learned from ``labels`` (id, and 1 if toxic or 0 if not).

    Training takes at most ``max_texts`` texts of each kind: confirmed toxic,
    confirmed clean (for calibration only) and unlabelled, those with the
    smallest hashes of their ids. The share of toxic texts comes from all of
    ``labels``; null labels are left out, and of several for one id the
    highest counts. If fewer texts are unlabelled than confirmed toxic, or
    none, a sample of all texts takes their place, used without its labels.
    """
    known = (labels.where(col(id_column).isNotNull() & col(toxic).isNotNull())
             .groupBy(col(id_column).alias("id")).agg(F.max(col(toxic)).cast("int").alias("kind")))
    prior = known.agg(F.avg("kind")).first()[0] or 0.0
    ids = docs.where(col(id_column).isNotNull()).select(col(id_column).alias("id"))
    kinds = ids.join(known, "id", "left").select("id", F.coalesce("kind", F.lit(-1)).alias("kind"))
    chosen = None
    for kind in (1, 0, -1):
        few = kinds.where(F.col("kind") == kind).orderBy(F.xxhash64("id"), "id").limit(max_texts)
        chosen = few if chosen is None else chosen.unionByName(few)

    @F.arrow_udf("array<int>")
    def indexes(texts: pa.Array) -> pa.Array:
        return pa.array([r for part in slices(texts) for r in word_indexes(part)], pa.list_(pa.int32()))

    texts = docs.select(col(id_column).alias("id"), col(text).alias("text")).join(
        F.broadcast(chosen.distinct()), "id")  # 3 * max_texts rows at most
    table = texts.select("kind", "id", F.xxhash64("id").alias("hash"), indexes("text").alias("words")).toArrow().sort_by([("kind", "ascending"), ("id", "ascending")])
    kind = table["kind"].to_numpy()
    words = table["words"].combine_chunks()
    rows = np.split(words.flatten().to_numpy(), np.cumsum(pc.list_value_length(words).to_numpy())[:-1]) if len(kind) else []
    by_kind = {k: [r for r, own in zip(rows, kind, strict=True) if own == k] for k in (1, 0, -1)}
    unlabelled = by_kind[-1]
    if len(unlabelled) < len(by_kind[1]):  # the smallest hashes of all texts are among those of each kind
        unlabelled = [rows[i] for i in np.argsort(table["hash"].to_numpy(), kind="stable")[:max_texts]]
    return calibrated(fit(by_kind[1], unlabelled, prior), by_kind[1], by_kind[0])


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The score of each text from 0 to 1; a null or empty text gets the score of a text without words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(word_indexes(part)) for part in slices(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(text)
