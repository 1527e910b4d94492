"""Names in the form in which they are compared."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(text: Column) -> Column:
    """``text`` without accents, in lower case, trimmed, with single spaces; NULL if nothing is left.

    Spark has no function for canonical decomposition, so each distinct
    value of a batch goes through Python once.
    """

    @F.arrow_udf("string")
    def fold(values: pa.Array) -> pa.Array:
        import unicodedata

        def one(value: str | None) -> str | None:
            if value is None:
                return None
            letters = (c for c in unicodedata.normalize("NFD", value) if unicodedata.category(c) != "Mn")
            return " ".join("".join(letters).lower().split()) or None

        known = values.dictionary_encode()
        return pa.array(map(one, known.dictionary.to_pylist()), pa.string()).take(known.indices)

    return fold(text)
