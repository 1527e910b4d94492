"""Flattening nested event and lineup lists into one row per element.

All lists of one record are tagged and concatenated with higher-order
functions and then expanded by a single ``inline``, so the match table is
scanned once, whatever the number of lists. NULL lists count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _tagged(array_col: str, tag: int, fields: dict[str, str], tag_name: str) -> Column:
    src = F.coalesce(F.col(array_col), F.array())

    def make(e, i):
        parts = [e[src_field].alias(out) for out, src_field in fields.items()] if fields else [e.alias("value")]
        return F.struct(*parts, F.lit(tag).cast("int").alias(tag_name), i.alias("pos"))

    return F.transform(src, make)


def flatten_tagged(
    df: DataFrame,
    lists: list[tuple[str, int]],
    fields: dict[str, str],
    tag_name: str,
    carry: list[Column],
) -> DataFrame:
    """One row per element of the ``lists`` columns, each tagged with its int.

    ``fields`` maps output names to struct fields of the elements (empty for
    lists of plain strings, which come out as ``value``). ``carry`` columns
    of the record are repeated on every row. Each row also has ``pos``, the
    element's index within its list, which keeps (record, tag, pos) unique.
    """
    arrays = [_tagged(col, tag, fields, tag_name) for col, tag in lists]
    all_elements = F.concat(*arrays) if len(arrays) > 1 else arrays[0]
    return df.select(*carry, F.inline(all_elements))
