"""Gold layer: events credited to players by surname, and published tables.

The surname join credits an event to every player row with exactly that
last name, whatever the club, and an unmatched event keeps one row with
NULL player columns. A very common surname makes far more rows than it has
events or players, so both tables are stored in groups: a list of events beside
the list of players credited with all of them (``operators.skew``). ``Lake.read`` gives their
rows. The club-limited variant (``club_limited_goals``)
joins on (surname, club) instead, which has no hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.skew import grouped_left_join, paired_rows
from pitchlake.plans.silver import (
    CURRENT_MATCHES_CTE, PLAYER_INFO_CTE, SILVER_APPEARANCE_CTE, SILVER_CARDS_CTE,
    SILVER_GOALS_ASSISTS_CTE, SILVER_MATCH_SCORE_CTE, SILVER_TEAM_INFO_CTE,
)
from pitchlake.schemas import CREDITED_PLAYER

PLAYER_COLS = list(CREDITED_PLAYER)


def _players(silver_players: DataFrame) -> DataFrame:
    return silver_players.select(
        "player_id", "first_name", F.col("last_name").alias("player_last_name"),
        "club", "position", "nation", "img_url",
    )


def _credit_groups(events: DataFrame, silver_players: DataFrame, minute: str) -> DataFrame:
    listed = events.select("match_id", minute, F.col("cate").alias("category"), "last_name", "week")
    return grouped_left_join(listed, _players(silver_players), "last_name", "player_last_name", ("events", "players"),
                             by="week", keep=["match_id", minute, "category"])


def goal_groups(silver_events: DataFrame, silver_players: DataFrame) -> DataFrame:
    """``goals_assists`` in groups of one week, as it is stored."""
    return _credit_groups(silver_events, silver_players, "goal_minute")


def card_groups(silver_cards: DataFrame, silver_players: DataFrame) -> DataFrame:
    """``cards`` in groups of one week, as it is stored."""
    return _credit_groups(silver_cards.withColumnRenamed("card_minute", "minute"), silver_players, "minute")


def goals_assists(silver_events: DataFrame, silver_players: DataFrame) -> DataFrame:
    """Goal and assist rows left-joined to players on exact last name."""
    rows = paired_rows(goal_groups(silver_events, silver_players), "events", "players")
    return rows.select(*PLAYER_COLS, "match_id", "goal_minute", "category", "week")


def cards(silver_cards: DataFrame, silver_players: DataFrame) -> DataFrame:
    """Card rows left-joined to players on exact last name; ``card_minute`` becomes ``minute``."""
    rows = paired_rows(card_groups(silver_cards, silver_players), "events", "players")
    return rows.select(*PLAYER_COLS, "match_id", "minute", "category", "week")


EVENT_KEY = ["match_id", "cate", "pos"]


def _club_credits(current: DataFrame, events: DataFrame, silver_players: DataFrame) -> DataFrame:
    """The listing rows of each event's name at the match's clubs, with the event's key and week.

    Each event is paired with its match's distinct non-NULL clubs and joined
    on (last name, club), an equi-join with no pairs inside a surname.
    """
    clubs = current.select(
        F.col("id").alias("match_id"),
        F.array_distinct(F.array_compact(F.array("home", "away"))).alias("clubs"),
    )
    per_club = events.join(clubs, "match_id").select(*EVENT_KEY, "week", "last_name", F.explode("clubs").alias("club_id"))
    p = silver_players.select(
        F.col("team_id").alias("club_id"), F.col("last_name"),
        "player_id", "first_name", F.col("last_name").alias("player_last_name"),
        "club", "position", "nation", "img_url",
    )
    return per_club.join(p, ["last_name", "club_id"])


def club_limited_goals(current: DataFrame, silver_events_pos: DataFrame, silver_players: DataFrame) -> DataFrame:
    """Goal and assist rows credited only to same-surname players of the match's clubs.

    Events with no candidate keep one row with NULL player columns.
    """
    credited = _club_credits(current, silver_events_pos, silver_players).select(*EVENT_KEY, *PLAYER_COLS)
    return silver_events_pos.join(credited, EVENT_KEY, "left").select(
        *PLAYER_COLS, "match_id", "goal_minute", F.col("cate").alias("category"), "week",
    )


def credited_players(current: DataFrame, events: DataFrame, silver_players: DataFrame) -> DataFrame:
    """Each event once for every player it is credited to: ``player_id``, ``week``, ``category`` and the event's key.

    A player listed several times counts once. Namesakes at the same club
    cannot be told apart, so each of them is credited.
    """
    found = _club_credits(current, events, silver_players).select(*EVENT_KEY, "week", "player_id")
    return found.where(F.col("player_id").isNotNull()).distinct().withColumnRenamed("cate", "category")


# -- DuckDB statements of the gold tables (references for tests) --------------------


GOLD_GOALS_ASSISTS_CTE = """gold_goals_assists AS (
  SELECT p.player_id, p.first_name, p.last_name AS player_last_name, p.club, p.position,
         p.nation, p.img_url, e.match_id, e.goal_minute, e.cate AS category, e.week
  FROM silver_goals_assists e LEFT JOIN player_info p ON e.last_name = p.last_name
)"""

GOLD_CARDS_CTE = """gold_cards AS (
  SELECT p.player_id, p.first_name, p.last_name AS player_last_name, p.club, p.position,
         p.nation, p.img_url, e.match_id, e.card_minute AS minute, e.cate AS category, e.week
  FROM silver_cards e LEFT JOIN player_info p ON e.last_name = p.last_name
)"""

GOLD_GOALS_ASSISTS_SQL = f"""WITH {CURRENT_MATCHES_CTE}, {PLAYER_INFO_CTE},
{SILVER_GOALS_ASSISTS_CTE}, {GOLD_GOALS_ASSISTS_CTE}
SELECT * FROM gold_goals_assists"""

GOLD_CARDS_SQL = f"""WITH {CURRENT_MATCHES_CTE}, {PLAYER_INFO_CTE},
{SILVER_CARDS_CTE}, {GOLD_CARDS_CTE}
SELECT * FROM gold_cards"""

GOLD_APPEARANCE_SQL = f"""WITH {CURRENT_MATCHES_CTE}, {SILVER_APPEARANCE_CTE}
SELECT * FROM silver_appearance"""

GOLD_MATCH_SCORE_SQL = f"""WITH {CURRENT_MATCHES_CTE}, {SILVER_MATCH_SCORE_CTE}
SELECT * FROM silver_match_score"""

GOLD_PLAYER_INFO_SQL = f"""WITH {PLAYER_INFO_CTE}
SELECT * REPLACE (timezone('UTC', scraped_at) AS scraped_at) FROM player_info"""

GOLD_TEAM_INFO_SQL = f"""WITH {SILVER_TEAM_INFO_CTE}
SELECT * FROM silver_team_info"""

CLUB_LIMITED_GOALS_SQL = f"""WITH {CURRENT_MATCHES_CTE}, {PLAYER_INFO_CTE},
events AS (
  SELECT m.id AS match_id, m.home, m.away, e.minute AS goal_minute, e.name AS last_name,
         1 AS cate, m.week
  FROM (SELECT *, UNNEST(goals) AS e FROM current_matches) m
  UNION ALL
  SELECT m.id, m.home, m.away, e.minute, e.name, 0, m.week
  FROM (SELECT *, UNNEST(assists) AS e FROM current_matches) m
)
SELECT p.player_id, p.first_name, p.last_name AS player_last_name, p.club, p.position,
       p.nation, p.img_url, e.match_id, e.goal_minute, e.cate AS category, e.week
FROM events e
LEFT JOIN player_info p
  ON e.last_name = p.last_name AND (p.team_id = e.home OR p.team_id = e.away)"""
