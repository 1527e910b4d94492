"""Data-quality checks: repeated key values and NULL counts per column.

Both checks are single aggregations per table: repeated keys are counted
with a partially aggregated ``groupBy`` (a hot value is combined map-side),
and NULL counts for every column come from one pass that is then unpivoted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key columns checked for repeats, per source table.
KEY_COLUMNS = [
    ("match_records", "id"),
    ("player_listings", "player_id"),
    ("team_profiles", "team_id"),
    ("stadium_rows", "team_id"),
    ("web_pages", "url"),
]


def repeated_keys(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")
    )


def check_unique_keys(tables: dict[str, DataFrame], keys: list[tuple[str, str]] = KEY_COLUMNS) -> DataFrame:
    parts = [repeated_keys(tables[t], t, c) for t, c in keys]
    return reduce(DataFrame.unionByName, parts)


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """Rows and NULLs of every top-level column, from one pass over the table."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(cols)
    ]))
    return agg.select(F.lit(table).alias("table_name"), F.col("_rows").alias("rows"), stacked).select(
        "table_name", "column_name", "rows", "nulls"
    )


def check_required_columns(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [null_counts(df, t) for t, df in tables.items()])


CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value,
       count(*) AS occurrences
FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"""
    for t, c in KEY_COLUMNS
)


def _required_columns_sql() -> str:
    from pitchlake import schemas

    parts = []
    for table in ["match_records", "player_listings", "team_profiles", "stadium_rows", "web_pages", "chat_turns"]:
        for col in schemas.SOURCES[table].fieldNames():
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE \"{col}\" IS NULL) AS nulls FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


CHECK_REQUIRED_COLUMNS_SQL = _required_columns_sql()
