"""Every version of each match, with the time in which it was current."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake import schemas

STATE = [c for c in schemas.MATCH_RECORDS.fieldNames() if c != "scraped_at"]


def match_history(match_records: DataFrame) -> DataFrame:
    """One row per version of a match: its columns, ``valid_from`` and ``valid_to`` (NULL for the current one).

    A scrape starts a new version if it differs from the one before it in any
    column but the time. NULL equals NULL, a NULL list differs from an empty
    one, and the order of a list's elements counts. A state that comes back
    after a change is a new version.
    """
    by_time = Window.partitionBy("id").orderBy("scraped_at")
    state = F.struct(*[c for c in STATE if c != "id"])
    scrapes = match_records.dropDuplicates(["id", "scraped_at"])
    changed = scrapes.withColumn("_new", ~state.eqNullSafe(F.lag(state).over(by_time))).where("_new")
    return changed.select(*STATE, F.col("scraped_at").alias("valid_from"), F.lead("scraped_at").over(by_time).alias("valid_to"))


def matches_at(history: DataFrame, time: Column) -> DataFrame:
    """The match records as they stood at ``time``, without their scrape times."""
    return history.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))).select(*STATE)
