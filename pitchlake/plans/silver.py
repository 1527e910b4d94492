"""Silver layer: events, lineups, names, scores and venues, one row per fact.

Inputs are the current match records (see ``bronze.merge_match_scrapes``)
and the dimension snapshots. Joins to dimensions are plain equi-joins; the
optimizer picks a broadcast only when its size estimate of the dimension is
below the session's threshold, and AQE splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.columns import first_last_name, parse_int, score_parts
from pitchlake.operators.events import flatten_tagged
from pitchlake.plans.bronze import CURRENT_MATCHES_CTE

EVENT_FIELDS_GOALS = {"goal_minute": "minute", "last_name": "name"}
EVENT_FIELDS_CARDS = {"card_minute": "minute", "last_name": "name"}


def goals_assists(current: DataFrame, keep_pos: bool = False) -> DataFrame:
    """One row per goal (cate 1) and assist (cate 0), names and minutes as scraped."""
    out = flatten_tagged(
        current,
        [("goals", 1), ("assists", 0)],
        EVENT_FIELDS_GOALS,
        "cate",
        [F.col("id").alias("match_id"), F.col("week")],
    )
    cols = ["match_id", "goal_minute", "last_name", "cate", "week"]
    return out.select(*cols, "pos") if keep_pos else out.select(*cols)


def cards(current: DataFrame, keep_pos: bool = False) -> DataFrame:
    """One row per yellow (cate 1) and red (cate 0) card."""
    out = flatten_tagged(
        current,
        [("yellow_cards", 1), ("red_cards", 0)],
        EVENT_FIELDS_CARDS,
        "cate",
        [F.col("id").alias("match_id"), F.col("week")],
    )
    cols = ["match_id", "card_minute", "last_name", "cate", "week"]
    return out.select(*cols, "pos") if keep_pos else out.select(*cols)


def lineup_rows(current: DataFrame) -> DataFrame:
    """One row per starter (flag 1) and used substitute (flag 0); repeats kept."""
    out = flatten_tagged(
        current,
        [("startings", 1), ("subs", 0)],
        {},
        "flag",
        [F.col("id").alias("match_id"), F.col("week")],
    )
    return out.select(F.col("value").alias("player_id"), "match_id", "flag", "week")


def distinct_listings(listings: DataFrame) -> DataFrame:
    """Listing rows with exact copies counted once."""
    return listings.distinct()


def appearance(current: DataFrame, listings: DataFrame) -> DataFrame:
    """Lineup rows with the listing attributes of every matching listing row."""
    players = distinct_listings(listings).select(
        "player_id", "team_id", "name", "club", "position", "nation", "img_url"
    )
    return lineup_rows(current).join(players, "player_id", "left").select(
        "player_id", "match_id", "flag", "team_id", "name", "club", "position", "nation",
        "img_url", "week",
    )


def player_info(listings: DataFrame) -> DataFrame:
    """Distinct listing rows with the name split into first and last name."""
    first, last = first_last_name(F.col("name"))
    return distinct_listings(listings).select(
        "team_id", "player_id", "name", "club", "position", "nation", "img_url", "scraped_at",
        first.alias("first_name"), last.alias("last_name"),
    )


def match_score(current: DataFrame, teams: DataFrame, listings: DataFrame) -> DataFrame:
    """Club names, integer scores and the player of the match's attributes."""
    home_score, away_score = score_parts(F.col("m.score"))
    home = teams.select(F.col("team_id").alias("h_id"), F.col("name").alias("home_name"))
    away = teams.select(F.col("team_id").alias("a_id"), F.col("name").alias("away_name"))
    motm = distinct_listings(listings).select(
        F.col("player_id").alias("p_id"), "name", "club", "nation", "position"
    )
    m = current.alias("m")
    return (
        m.join(home, F.col("m.home") == F.col("h_id"), "left")
        .join(away, F.col("m.away") == F.col("a_id"), "left")
        .join(motm, F.col("m.motm") == F.col("p_id"), "left")
        .select(
            F.col("m.id").alias("match_id"), "home_name", "away_name",
            home_score.alias("home_score"), away_score.alias("away_score"),
            "name", "club", "nation", "position", F.col("m.week").alias("week"),
        )
    )


def team_info(stadiums: DataFrame, teams: DataFrame) -> DataFrame:
    """Stadium rows joined to club profiles whose text id reads as the same integer."""
    t = teams.select(
        parse_int(F.col("team_id"), "bigint").alias("t_id"), "name", "link", "est"
    )
    return stadiums.join(t, stadiums["team_id"] == t["t_id"], "inner").select(
        stadiums["team_id"], "stadium", "capacity", "image_link", "location", "name", "link", "est"
    )


# -- DuckDB statements of the silver tables (references for tests) -----------------


PARSE_INT_SQL = (
    "CASE WHEN regexp_matches({x}, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim({x}) AS INTEGER) END"
)


def _score_sql(part: int) -> str:
    return PARSE_INT_SQL.format(x=f"list_extract(string_split(score, ' - '), {part})")


PLAYER_INFO_CTE = """player_info AS (
  SELECT team_id, player_id, name, club, position, nation, img_url, scraped_at,
    CASE WHEN name IS NULL OR len(string_split(name, ' ')) = 1 THEN ''
         ELSE string_split(name, ' ')[1] END AS first_name,
    CASE WHEN name IS NULL THEN NULL
         WHEN len(string_split(name, ' ')) >= 3
           THEN string_split(name, ' ')[len(string_split(name, ' ')) - 1] || ' '
                || string_split(name, ' ')[len(string_split(name, ' '))]
         WHEN len(string_split(name, ' ')) = 2 THEN string_split(name, ' ')[2]
         ELSE string_split(name, ' ')[1] END AS last_name
  FROM (SELECT DISTINCT * FROM player_listings)
)"""

SILVER_GOALS_ASSISTS_CTE = """silver_goals_assists AS (
  SELECT id AS match_id, e.minute AS goal_minute, e.name AS last_name, 1 AS cate, week
  FROM (SELECT id, week, UNNEST(goals) AS e FROM current_matches)
  UNION ALL
  SELECT id, e.minute, e.name, 0, week
  FROM (SELECT id, week, UNNEST(assists) AS e FROM current_matches)
)"""

SILVER_CARDS_CTE = """silver_cards AS (
  SELECT id AS match_id, e.minute AS card_minute, e.name AS last_name, 1 AS cate, week
  FROM (SELECT id, week, UNNEST(yellow_cards) AS e FROM current_matches)
  UNION ALL
  SELECT id, e.minute, e.name, 0, week
  FROM (SELECT id, week, UNNEST(red_cards) AS e FROM current_matches)
)"""

SILVER_APPEARANCE_CTE = """silver_appearance AS (
  SELECT l.player_id, l.match_id, l.flag, p.team_id, p.name, p.club, p.position, p.nation,
         p.img_url, l.week
  FROM (
    SELECT UNNEST(startings) AS player_id, id AS match_id, 1 AS flag, week FROM current_matches
    UNION ALL
    SELECT UNNEST(subs), id, 0, week FROM current_matches
  ) l
  LEFT JOIN (SELECT DISTINCT * FROM player_listings) p ON l.player_id = p.player_id
)"""

SILVER_MATCH_SCORE_CTE = f"""silver_match_score AS (
  SELECT m.id AS match_id, h.name AS home_name, a.name AS away_name,
         {_score_sql(1)} AS home_score, {_score_sql(2)} AS away_score,
         p.name, p.club, p.nation, p.position, m.week
  FROM current_matches m
  LEFT JOIN team_profiles h ON m.home = h.team_id
  LEFT JOIN team_profiles a ON m.away = a.team_id
  LEFT JOIN (SELECT DISTINCT * FROM player_listings) p ON m.motm = p.player_id
)"""

SILVER_TEAM_INFO_CTE = """silver_team_info AS (
  SELECT s.team_id, s.stadium, s.capacity, s.image_link, s.location, t.name, t.link, t.est
  FROM stadium_rows s
  JOIN team_profiles t
    ON s.team_id = CASE WHEN regexp_matches(t.team_id, '^\\s*[+-]?[0-9]+\\s*$')
                        THEN TRY_CAST(trim(t.team_id) AS BIGINT) END
)"""

SILVER_GOALS_ASSISTS_SQL = f"""WITH {CURRENT_MATCHES_CTE}, {SILVER_GOALS_ASSISTS_CTE}
SELECT * FROM silver_goals_assists"""
SILVER_CARDS_SQL = f"""WITH {CURRENT_MATCHES_CTE}, {SILVER_CARDS_CTE}
SELECT * FROM silver_cards"""
SILVER_APPEARANCE_SQL = f"""WITH {CURRENT_MATCHES_CTE}, {SILVER_APPEARANCE_CTE}
SELECT * FROM silver_appearance"""
SILVER_MATCH_SCORE_SQL = f"""WITH {CURRENT_MATCHES_CTE}, {SILVER_MATCH_SCORE_CTE}
SELECT * FROM silver_match_score"""
SILVER_PLAYER_INFO_SQL = f"""WITH {PLAYER_INFO_CTE}
SELECT * REPLACE (timezone('UTC', scraped_at) AS scraped_at) FROM player_info"""
SILVER_TEAM_INFO_SQL = f"""WITH {SILVER_TEAM_INFO_CTE}
SELECT * FROM silver_team_info"""
