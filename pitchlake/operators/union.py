"""Stacking batches of rows by column name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def concat_batches(batches: list[DataFrame]) -> DataFrame | None:
    """Stack batches by column name; columns missing from a batch are NULL there.

    Empty batches (no columns at all) are skipped; None when nothing is left.
    """
    kept = [b for b in batches if b.columns]
    if not kept:
        return None
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), kept)
