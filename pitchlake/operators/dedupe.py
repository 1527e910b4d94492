"""Keeping one row per key: latest scrape or fetch wins, copies count once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest(df: DataFrame, key: list[str], order: str) -> DataFrame:
    """One row per key: the greatest ``order`` wins; ties go to the greatest row.

    Written as a max over a struct that leads with ``order``, so the
    aggregation is combined map-side before the shuffle (a key holding a
    large share of the rows is reduced in every task first) and the choice
    among tied rows is deterministic, which keeps retried tasks and reruns
    identical. Exact copies collapse to one row by construction.
    """
    others = [c for c in df.columns if c not in key and c != order]
    packed = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_latest")
    return df.groupBy(*key).agg(packed).select(
        *[F.col(k) for k in key],
        *[F.col(f"_latest.{c}").alias(c) for c in others],
        F.col(f"_latest.{order}").alias(order),
    )
