"""Points that clubs drop after leading and gain after trailing, from the running score of every match."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.columns import score_parts

#: ``45'``, or ``45+2'`` in added time.
MINUTE = r"^([0-9]+)(?:\+([0-9]+))?'\z"


def told_matches(current: DataFrame) -> DataFrame:
    """(match_id, home, away, home_goals, away_goals, goals): matches of two clubs whose goal list has as many goals as their score."""
    home, away = score_parts(F.col("score"))
    listed = F.coalesce(F.size(F.coalesce("goals", F.array())), F.lit(0))
    return current.select(F.col("id").alias("match_id"), "home", "away", home.cast("long").alias("home_goals"),
                          away.cast("long").alias("away_goals"), "goals", listed.alias("_listed")).where(
        "home != away and home_goals >= 0 and away_goals >= 0 and home_goals + away_goals = _listed").drop("_listed")


def running_scores(matches: DataFrame) -> DataFrame:
    """One row per goal in the order in which they fell, with the score after it.

    The list holds the home club's goals first. Goals without a proper minute come last, equal minutes keep the list's order.
    """
    part = lambda i: F.regexp_extract(F.col("goal.minute"), MINUTE, i).try_cast("decimal(38,0)")
    order = Window.partitionBy("match_id").orderBy(part(1).asc_nulls_last(), F.coalesce(part(2), F.lit(0)), "position")
    by_home = (F.col("position") < F.col("home_goals")).cast("long")
    goals = matches.select("match_id", "home", "away", "home_goals", F.posexplode("goals").alias("position", "goal"))
    return goals.select(
        "match_id", F.row_number().over(order).alias("number"), F.col("goal.minute").alias("minute"), F.col("goal.name").alias("name"),
        F.when(by_home == 1, F.col("home")).otherwise(F.col("away")).alias("team_id"),
        F.sum(by_home).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("home_score"),
        F.sum(1 - by_home).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("away_score"))


def comeback_table(matches: DataFrame, goals: DataFrame) -> DataFrame:
    """Per club of ``matches``: how often it led and trailed, points dropped after leading and gained after trailing."""
    ahead = goals.groupBy("match_id").agg(
        F.bool_or(F.col("home_score") > F.col("away_score")).alias("home_led"), F.bool_or(F.col("home_score") < F.col("away_score")).alias("away_led"))

    def side(team: str, own: str, other: str, led: str, trailed: str) -> F.Column:
        points = F.when(F.col(own) > F.col(other), 3).when(F.col(own) == F.col(other), 1).otherwise(0)
        return F.struct(F.col(team).alias("team_id"), points.alias("points"), F.coalesce(led, F.lit(False)).alias("led"),
                        F.coalesce(trailed, F.lit(False)).alias("trailed"))

    sides = matches.join(ahead, "match_id", "left").select(F.inline(F.array(
        side("home", "home_goals", "away_goals", "home_led", "away_led"), side("away", "away_goals", "home_goals", "away_led", "home_led"))))
    return sides.groupBy("team_id").agg(
        F.count("*").alias("matches"),
        F.count_if("led").alias("led"), F.sum(F.when(F.col("led"), 3 - F.col("points")).otherwise(0)).alias("points_dropped"),
        F.count_if("trailed").alias("trailed"), F.sum(F.when(F.col("trailed"), F.col("points")).otherwise(0)).alias("points_gained"))
