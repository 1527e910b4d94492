"""The relational warehouse and the stadium database, reached over JDBC.

Credentials come from the caller in ``properties`` (user, password, driver)
and are never logged. Weekly gold tables are appended one load per table and
week; dimensions replace the table's content. Reads take a declared schema
and can be split into parallel range reads on a numeric column.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, url: str, table: str, schema: StructType, properties: dict,
               partition_column: str | None = None, bounds: tuple[int, int] | None = None,
               partitions: int = 1) -> DataFrame:
    """A whole database table with the declared column types.

    With ``partition_column`` and ``bounds`` the read is split into
    ``partitions`` range queries that run in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option(
        "customSchema", ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)
    )
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column and bounds:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", bounds[0]).option("upperBound", bounds[1])
            .option("numPartitions", partitions)
        )
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def append_weeks(df: DataFrame, url: str, table: str, properties: dict, weeks: list[int]) -> dict[int, int]:
    """Append each week of a weekly table as its own load; the table is created when missing.

    Appending never touches rows already there, so loading a week again
    adds its rows again. Returns the rows appended per week.
    """
    appended = {}
    for w in weeks:
        part = df.where(F.col("week") == F.lit(w))
        rows = part.count()
        if rows == 0:
            continue
        part.write.jdbc(url, table, mode="append", properties=properties)
        appended[w] = rows
        log.info("appended %d rows of week %d to %s", rows, w, table)
    return appended


def replace_table(df: DataFrame, url: str, table: str, properties: dict) -> int:
    """Replace a dimension table's content (truncate, keeping its definition, then insert)."""
    rows = df.count()
    df.write.option("truncate", "true").jdbc(url, table, mode="overwrite", properties=properties)
    log.info("replaced %s with %d rows", table, rows)
    return rows
