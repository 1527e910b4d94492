"""Match records that contradict themselves or the club and player lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.columns import score_parts


def match_record_faults(current: DataFrame, teams: DataFrame, listings: DataFrame) -> DataFrame:
    """One row per match and fault, with how often it was ``found``.

    ``score_goals``: the score doesn't add up to the listed goals (``found``
    counts those, and may be 0). ``missing_club`` and ``unknown_club``: sides
    without a club, or with one that has no profile. ``unknown_player`` and
    ``repeated_player``: lineup ids without a listing, and ids listed in the
    match more than once. ``motm_absent``: the player of the match didn't play.
    """
    key = [F.col("id").alias("match_id"), F.col("week")]
    ids = F.array_compact(F.concat(*[F.coalesce(c, F.array().cast("array<string>")) for c in ("startings", "subs")]))
    home, away = score_parts(F.col("score"))
    goals = F.coalesce(F.size("goals"), F.lit(0))
    fault = lambda name, found, holds=None: F.struct(F.lit(name).alias("fault"), found.cast("bigint").alias("found"),
                                                     F.coalesce(found > 0 if holds is None else holds, F.lit(False)).alias("holds"))
    missing = F.col("home").isNull().cast("int") + F.col("away").isNull().cast("int")
    absent = (F.col("motm").isNotNull() & ~F.array_contains(ids, F.col("motm"))).cast("int")
    inside = current.select(*key, F.inline(F.array(
        fault("score_goals", F.when(F.col("goals").isNull(), 0).otherwise(goals),
              home.cast("bigint") + away != F.when(F.col("goals").isNull(), 0).otherwise(goals)),
        fault("missing_club", missing), fault("motm_absent", F.coalesce(absent, F.lit(0))))))

    clubs = current.select(*key, F.explode(F.array_compact(F.array("home", "away"))).alias("team_id"))
    unknown_club = clubs.join(teams.select("team_id"), "team_id", "left_anti").select("match_id", "week", F.inline(F.array(fault("unknown_club", F.lit(1)))))
    players = current.select(*key, F.explode(ids).alias("player_id")).groupBy("match_id", "week", "player_id").agg(F.count("*").alias("n"))
    known = listings.select("player_id", F.lit(True).alias("known")).distinct()
    of_players = players.join(known, "player_id", "left").select("match_id", "week", F.inline(F.array(
        fault("unknown_player", F.col("known").isNull().cast("int")), fault("repeated_player", (F.col("n") > 1).cast("int")))))
    return inside.unionByName(unknown_club).unionByName(of_players).where("holds").groupBy("match_id", "week", "fault").agg(
        F.sum("found").alias("found"))
