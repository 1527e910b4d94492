"""Events credited to the one player of the match that they name.

The site shows a scorer by surname, or by any other ending of the full name. Each
player of a lineup is therefore listed under every ending of each of their names,
and an event only meets the endings of its own match. However common a surname
is, the players compared are those of one match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.names import folded
from pitchlake.operators.events import flatten_tagged
from pitchlake.plans.silver import lineup_rows

EVENT_KINDS = {"goals": "goal", "assists": "assist", "yellow_cards": "yellow", "red_cards": "red"}


def name_endings(listings: DataFrame) -> DataFrame:
    """(player_id, ending): each listed name, compared by ``folded``, and what follows each of its spaces."""
    names = listings.select("player_id", "name").distinct().select("player_id", folded(F.col("name")).alias("name"))
    words = F.split("name", " ")
    endings = F.transform(F.sequence(F.lit(1), F.size(words)), lambda i: F.array_join(F.slice(words, i, F.size(words)), " "))
    return names.where("name is not null").select("player_id", F.explode(endings).alias("ending")).distinct()


def resolve_event_players(current: DataFrame, listings: DataFrame) -> DataFrame:
    """Every goal, assist and card with the player it names, if exactly one of the match's players fits.

    ``candidates`` counts the lineup players with a listed name that equals
    the event's or ends in it after a space; accents and case don't matter.
    """
    tags = dict(enumerate(EVENT_KINDS.values()))
    kind = F.element_at(F.array(*map(F.lit, tags.values())), F.col("tag") + 1)
    events = flatten_tagged(current, [(c, i) for i, c in enumerate(EVENT_KINDS)], {"minute": "minute", "name": "name"}, "tag",
                            [F.col("id").alias("match_id"), "week"])
    events = events.select("match_id", "week", kind.alias("kind"), "minute", "name", folded(F.col("name")).alias("ending"))
    lineup = lineup_rows(current).select("match_id", "player_id").distinct()
    named = lineup.join(name_endings(listings), "player_id").groupBy("match_id", "ending").agg(
        F.count("*").alias("n"), F.min("player_id").alias("only"))
    return events.join(named, ["match_id", "ending"], "left").select(
        "match_id", "week", "kind", "minute", "name", F.when(F.col("n") == 1, F.col("only")).alias("player_id"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("candidates"))
