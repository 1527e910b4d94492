"""Reports over current match records, listings and marts.

Each report aggregates before it joins, so a join only ever sees one row per
key of the aggregated side. Ranked reports number rows with a window over
the final, small result or per bounded partition (a week, a competition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.columns import MONTH_YEARS, SEASON_START, date_label_to_text, score_parts, season_week
from pitchlake.operators.dedupe import latest
from pitchlake.operators.graph import connected_components
from pitchlake.operators.ranking import group_row_number
from pitchlake.plans import marts
from pitchlake.plans.marts import MEASURES_SQL, SIDE_ROWS_CTE
from pitchlake.plans.silver import (
    CURRENT_MATCHES_CTE, PARSE_INT_SQL, PLAYER_INFO_CTE, SILVER_MATCH_SCORE_CTE, SILVER_TEAM_INFO_CTE,
)

EVENT_LISTS = ["goals", "assists", "yellow_cards", "red_cards"]


def _names(teams: DataFrame, side: str) -> DataFrame:
    return teams.select(F.col("team_id").alias(f"_{side}_id"), F.col("name").alias(f"{side}_name"))


def match_report(current: DataFrame, teams: DataFrame) -> DataFrame:
    """Every current match with club names, parsed score, result and event counts."""
    hs, as_ = score_parts(F.col("score"))
    m = current.select(
        F.col("id").alias("match_id"), "week", F.col("home").alias("home_id"),
        F.col("away").alias("away_id"), hs.alias("home_score"), as_.alias("away_score"),
        F.coalesce(F.size("goals"), F.lit(0)).cast("bigint").alias("goals"),
        (F.coalesce(F.size("yellow_cards"), F.lit(0)) + F.coalesce(F.size("red_cards"), F.lit(0)))
        .cast("bigint").alias("cards"),
    )
    h, a = _names(teams, "home"), _names(teams, "away")
    result = (
        F.when(F.col("home_score") > F.col("away_score"), F.lit("H"))
        .when(F.col("home_score") == F.col("away_score"), F.lit("D"))
        .when(F.col("home_score") < F.col("away_score"), F.lit("A"))
    )
    return (
        m.join(h, m["home_id"] == h["_home_id"], "left")
        .join(a, m["away_id"] == a["_away_id"], "left")
        .select("match_id", "week", "home_id", "away_id", "home_name", "away_name",
                "home_score", "away_score", result.alias("result"), "goals", "cards")
    )


def head_to_head(current: DataFrame) -> DataFrame:
    """Results between every pair of clubs that met, pair in text order."""
    hs, as_ = score_parts(F.col("score"))
    m = current.select("home", "away", hs.alias("hs"), as_.alias("as")).where(
        F.col("home").isNotNull() & F.col("away").isNotNull() & (F.col("home") != F.col("away"))
        & F.col("hs").isNotNull() & F.col("as").isNotNull()
    )
    home_is_a = F.col("home") < F.col("away")
    a_goals = F.when(home_is_a, F.col("hs")).otherwise(F.col("as"))
    b_goals = F.when(home_is_a, F.col("as")).otherwise(F.col("hs"))
    pairs = m.select(
        F.least("home", "away").alias("team_a"), F.greatest("home", "away").alias("team_b"),
        a_goals.alias("ag"), b_goals.alias("bg"),
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("ag") > F.col("bg")).alias("a_wins"),
        F.count_if(F.col("ag") == F.col("bg")).alias("draws"),
        F.count_if(F.col("ag") < F.col("bg")).alias("b_wins"),
        F.sum("ag").cast("bigint").alias("a_goals"),
        F.sum("bg").cast("bigint").alias("b_goals"),
    )


def motm_leaderboard(current: DataFrame, k: int = 20) -> DataFrame:
    """Players most often named player of the match, top ``k``."""
    awards = current.where(F.col("motm").isNotNull()).groupBy(F.col("motm").alias("player_id")).agg(
        F.count(F.lit(1)).alias("awards")
    )
    order = [F.col("awards").desc(), F.col("player_id").asc()]
    top = awards.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), "player_id", "awards"
    )


def player_appearances(current: DataFrame) -> DataFrame:
    """Starts, substitute appearances and distinct matches per lineup player id."""
    rows = current.select(
        F.col("id").alias("match_id"),
        F.inline(F.concat(
            F.transform(F.coalesce("startings", F.array()), lambda p: F.struct(p.alias("player_id"), F.lit(1).alias("flag"))),
            F.transform(F.coalesce("subs", F.array()), lambda p: F.struct(p.alias("player_id"), F.lit(0).alias("flag"))),
        )),
    ).where(F.col("player_id").isNotNull())
    # One row per (player, match) first, so the distinct count needs no extra shuffle.
    per_match = rows.groupBy("player_id", "match_id").agg(
        F.count_if(F.col("flag") == 1).alias("s"), F.count_if(F.col("flag") == 0).alias("u")
    )
    return per_match.groupBy("player_id").agg(
        F.sum("s").cast("bigint").alias("starts"),
        F.sum("u").cast("bigint").alias("sub_appearances"),
        F.count(F.lit(1)).alias("matches"),
    )


def event_name_counts(current: DataFrame) -> DataFrame:
    """Non-NULL event names over all four event lists, with their element counts."""
    names = F.flatten(F.array(*[
        F.transform(F.coalesce(c, F.array()), lambda e: e["name"]) for c in EVENT_LISTS
    ]))
    return (
        current.select(F.explode(names).alias("name"))
        .where(F.col("name").isNotNull())
        .groupBy("name").agg(F.count(F.lit(1)).alias("events"))
    )


def unmatched_event_names(current: DataFrame, player_info: DataFrame) -> DataFrame:
    """Event names equal to no listed last name, with how many events carry them."""
    surnames = player_info.where(F.col("last_name").isNotNull()).select(F.col("last_name").alias("name")).distinct()
    return event_name_counts(current).join(surnames, "name", "left_anti")


def ambiguous_surnames(current: DataFrame, player_info: DataFrame) -> DataFrame:
    """Last names held by several player ids, with the events that name would credit."""
    shared = (
        player_info.where(F.col("last_name").isNotNull())
        .groupBy("last_name").agg(F.count_distinct("player_id").alias("players"))
        .where(F.col("players") > 1)
    )
    counts = event_name_counts(current).withColumnRenamed("name", "last_name")
    return shared.join(counts, "last_name", "left").select(
        "last_name", "players", F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events")
    )


def multi_club_players(listings: DataFrame) -> DataFrame:
    """Players listed under more than one club, with those club ids sorted."""
    clubs = (
        listings.where(F.col("player_id").isNotNull() & F.col("team_id").isNotNull())
        .select("player_id", "team_id").distinct()
        .groupBy("player_id").agg(F.array_sort(F.collect_list("team_id")).alias("team_ids"))
    )
    return clubs.select("player_id", F.size("team_ids").cast("bigint").alias("clubs"), "team_ids").where(
        F.col("clubs") > 1
    )


def current_player_club(listings: DataFrame) -> DataFrame:
    """Each listed player's most recent listing row."""
    rows = listings.where(F.col("player_id").isNotNull()).select(
        "player_id", "scraped_at", "team_id", "club", "name"
    )
    return latest(rows, ["player_id"], "scraped_at").select(
        "player_id", "team_id", "club", "name", "scraped_at"
    )


def team_info_seats(team_info: DataFrame) -> DataFrame:
    """Team rows with capacity in whole seats (thousands times 1000, half up)."""
    seats = F.round(F.col("capacity").try_cast("decimal(30,10)") * F.lit(1000), 0).try_cast("bigint")
    return team_info.select("team_id", "stadium", seats.alias("capacity_seats"), "location", "name")


def season_weeks(current: DataFrame) -> DataFrame:
    """Calendar season week and weekday offset of every current match date."""
    text = date_label_to_text(F.col("date"))
    week_no, day_no = season_week(text)
    return current.select(
        F.col("id").alias("match_id"), "week", text.alias("date_text"),
        week_no.alias("week_no"), day_no.alias("day_no"),
    )


def competition_components(current: DataFrame) -> DataFrame:
    """Clubs grouped into competitions: connected components of the match graph."""
    nodes = current.select(F.explode(F.array_compact(F.array("home", "away"))).alias("v")).distinct()
    edges = current.where(F.col("home").isNotNull() & F.col("away").isNotNull()).select(
        F.col("home").alias("src"), F.col("away").alias("dst")
    )
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("n_clubs"))
    return comp.join(sizes, "label").select(
        F.col("v").alias("team_id"), F.col("label").alias("competition"), "n_clubs"
    )


def league_table_by_competition(current: DataFrame, teams: DataFrame, components: DataFrame) -> DataFrame:
    """A separate league table per competition, with positions."""
    hs, as_ = score_parts(F.col("score"))
    m = current.where(F.col("home").isNotNull() | F.col("away").isNotNull()).select(
        F.coalesce("home", "away").alias("_club"), "home", "away",
        hs.alias("home_score"), as_.alias("away_score"),
    )
    comp = components.select(F.col("team_id").alias("_club"), "competition")
    h, a = _names(teams, "home"), _names(teams, "away")
    scored = (
        m.join(comp, "_club", "left")
        .join(h, m["home"] == h["_home_id"], "left")
        .join(a, m["away"] == a["_away_id"], "left")
        .select("competition", "home_name", "away_name", "home_score", "away_score")
    )
    table = marts.standings(scored, ["competition"]).select("competition", "team", *marts.TABLE_MEASURES)
    # One competition may hold most clubs (cups link leagues), so positions are numbered
    # without putting a whole competition in one task.
    return group_row_number(table, ["competition"], marts.table_order(), "position")


def standings_by_week(match_score: DataFrame) -> DataFrame:
    """The table after each week 1..last, with positions; quiet weeks repeat.

    Measures are summed per (team, week) first; each team then gets one row
    per week from its first week to the last, and running sums over that
    short per-team sequence give the cumulative table.
    """
    per_week = marts.team_week_records(match_score)
    last_week = match_score.agg(F.max("week")).first()[0] or 0  # one value to the driver
    first = per_week.groupBy("team").agg(F.min("week").alias("first_week"))
    grid = first.select(
        "team", F.explode(F.sequence("first_week", F.lit(last_week))).alias("week")
    )
    filled = grid.join(
        per_week.withColumnRenamed("team", "_team").withColumnRenamed("week", "_week"),
        F.col("team").eqNullSafe(F.col("_team")) & (F.col("week") == F.col("_week")),
        "left",
    )
    running = Window.partitionBy("team").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = filled.select(
        "team", "week",
        *[F.sum(c).over(running).cast("bigint").alias(c) for c in ["played", "won", "drawn", "lost", "gs", "ga"]],
    )
    table = marts.with_points(cumulative).select(F.col("week").cast("int"), "team", *marts.TABLE_MEASURES)
    # Every club of a week is ranked together, so a week is numbered across many tasks.
    return group_row_number(table, ["week"], marts.table_order(), "position")


# -- DuckDB statements of the reports (references for tests) ------------------------

SCORED_MATCHES_CTE = f"""scored AS (
  SELECT *, {PARSE_INT_SQL.format(x="list_extract(string_split(score, ' - '), 1)")} AS hs,
            {PARSE_INT_SQL.format(x="list_extract(string_split(score, ' - '), 2)")} AS as_
  FROM current_matches
)"""

MATCH_REPORT_SQL = f"""WITH {CURRENT_MATCHES_CTE}, {SCORED_MATCHES_CTE}
SELECT m.id AS match_id, m.week, m.home AS home_id, m.away AS away_id,
       h.name AS home_name, a.name AS away_name, m.hs AS home_score, m.as_ AS away_score,
       CASE WHEN m.hs > m.as_ THEN 'H' WHEN m.hs = m.as_ THEN 'D' WHEN m.hs < m.as_ THEN 'A' END AS result,
       CAST(coalesce(len(m.goals), 0) AS BIGINT) AS goals,
       CAST(coalesce(len(m.yellow_cards), 0) + coalesce(len(m.red_cards), 0) AS BIGINT) AS cards
FROM scored m
LEFT JOIN team_profiles h ON m.home = h.team_id
LEFT JOIN team_profiles a ON m.away = a.team_id"""

HEAD_TO_HEAD_SQL = f"""WITH {CURRENT_MATCHES_CTE}, {SCORED_MATCHES_CTE},
pairs AS (
  SELECT least(home, away) AS team_a, greatest(home, away) AS team_b,
         CASE WHEN home < away THEN hs ELSE as_ END AS ag,
         CASE WHEN home < away THEN as_ ELSE hs END AS bg
  FROM scored
  WHERE home IS NOT NULL AND away IS NOT NULL AND home <> away AND hs IS NOT NULL AND as_ IS NOT NULL
)
SELECT team_a, team_b, count(*) AS matches,
       count(*) FILTER (WHERE ag > bg) AS a_wins, count(*) FILTER (WHERE ag = bg) AS draws,
       count(*) FILTER (WHERE ag < bg) AS b_wins,
       CAST(sum(ag) AS BIGINT) AS a_goals, CAST(sum(bg) AS BIGINT) AS b_goals
FROM pairs GROUP BY team_a, team_b"""

MOTM_LEADERBOARD_SQL = f"""WITH {CURRENT_MATCHES_CTE},
awards AS (SELECT motm AS player_id, count(*) AS awards FROM current_matches
           WHERE motm IS NOT NULL GROUP BY motm)
SELECT CAST(row_number() OVER (ORDER BY awards DESC, player_id) AS BIGINT) AS rank, player_id, awards
FROM awards ORDER BY rank LIMIT 20"""

PLAYER_APPEARANCES_SQL = f"""WITH {CURRENT_MATCHES_CTE},
l AS (
  SELECT UNNEST(startings) AS player_id, id AS match_id, 1 AS flag FROM current_matches
  UNION ALL
  SELECT UNNEST(subs), id, 0 FROM current_matches
)
SELECT player_id, count(*) FILTER (WHERE flag = 1) AS starts,
       count(*) FILTER (WHERE flag = 0) AS sub_appearances, count(DISTINCT match_id) AS matches
FROM l WHERE player_id IS NOT NULL GROUP BY player_id"""

EVENT_NAMES_CTE = """event_names AS (
  SELECT e.name FROM (
    SELECT UNNEST(goals) AS e FROM current_matches
    UNION ALL SELECT UNNEST(assists) FROM current_matches
    UNION ALL SELECT UNNEST(yellow_cards) FROM current_matches
    UNION ALL SELECT UNNEST(red_cards) FROM current_matches
  ) WHERE e.name IS NOT NULL
)"""

UNMATCHED_EVENT_NAMES_SQL = f"""WITH {CURRENT_MATCHES_CTE}, {PLAYER_INFO_CTE}, {EVENT_NAMES_CTE}
SELECT name, count(*) AS events FROM event_names
WHERE name NOT IN (SELECT last_name FROM player_info WHERE last_name IS NOT NULL)
GROUP BY name"""

AMBIGUOUS_SURNAMES_SQL = f"""WITH {CURRENT_MATCHES_CTE}, {PLAYER_INFO_CTE}, {EVENT_NAMES_CTE},
shared AS (
  SELECT last_name, count(DISTINCT player_id) AS players FROM player_info
  WHERE last_name IS NOT NULL GROUP BY last_name HAVING count(DISTINCT player_id) > 1
),
counts AS (SELECT name, count(*) AS events FROM event_names GROUP BY name)
SELECT s.last_name, s.players, CAST(coalesce(c.events, 0) AS BIGINT) AS events
FROM shared s LEFT JOIN counts c ON c.name = s.last_name"""

MULTI_CLUB_PLAYERS_SQL = """SELECT player_id, count(DISTINCT team_id) AS clubs,
       list_sort(list(DISTINCT team_id)) AS team_ids
FROM player_listings
WHERE player_id IS NOT NULL AND team_id IS NOT NULL
GROUP BY player_id HAVING count(DISTINCT team_id) > 1"""

CURRENT_PLAYER_CLUB_SQL = """SELECT player_id, team_id, club, name, timezone('UTC', scraped_at) AS scraped_at FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY scraped_at DESC,
         team_id DESC NULLS LAST, club DESC NULLS LAST, name DESC NULLS LAST) AS rn
  FROM player_listings WHERE player_id IS NOT NULL
) WHERE rn = 1"""

TEAM_INFO_SEATS_SQL = f"""WITH {SILVER_TEAM_INFO_CTE}
SELECT team_id, stadium,
       CAST(round(CAST(CAST(capacity AS VARCHAR) AS DECIMAL(30, 10)) * 1000) AS BIGINT) AS capacity_seats,
       location, name
FROM silver_team_info"""

_MONTHS_SQL = " ".join(
    f"WHEN '{abbr}' THEN '{mm}-{yy}'" for abbr, (mm, yy) in MONTH_YEARS.items()
)

SEASON_WEEK_SQL = f"""WITH {CURRENT_MATCHES_CTE},
parsed AS (
  SELECT id AS match_id, week,
         lpad(regexp_extract(date, '^\\S+ ([0-9]{{1,2}}) ([A-Z][a-z]{{2}})$', 1), 2, '0') || '-' ||
         CASE regexp_extract(date, '^\\S+ ([0-9]{{1,2}}) ([A-Z][a-z]{{2}})$', 2) {_MONTHS_SQL} END AS t
  FROM current_matches
),
dated AS (
  SELECT match_id, week, CASE WHEN try_strptime(t, '%d-%m-%Y') IS NOT NULL THEN t END AS date_text,
         date_diff('day', DATE '{SEASON_START}', CAST(try_strptime(t, '%d-%m-%Y') AS DATE)) AS days
  FROM parsed
)
SELECT match_id, week, date_text,
       CAST(floor(days / 7) + 1 AS INTEGER) AS week_no,
       CAST(days - 7 * floor(days / 7) AS INTEGER) AS day_no
FROM dated"""

STANDINGS_BY_WEEK_SQL = f"""WITH {CURRENT_MATCHES_CTE}, {SILVER_MATCH_SCORE_CTE},
{SIDE_ROWS_CTE.format(extra=", week", src="silver_match_score")},
per AS (SELECT team, week, {MEASURES_SQL} FROM sides GROUP BY team, week),
firsts AS (SELECT team, min(week) AS fw FROM per GROUP BY team),
weeks AS (SELECT UNNEST(generate_series(1, (SELECT max(week) FROM silver_match_score))) AS week),
grid AS (SELECT f.team, w.week FROM firsts f JOIN weeks w ON w.week >= f.fw),
cum AS (
  SELECT g.week, g.team, CAST(sum(p.played) AS BIGINT) AS played, CAST(sum(p.won) AS BIGINT) AS won,
         CAST(sum(p.drawn) AS BIGINT) AS drawn, CAST(sum(p.lost) AS BIGINT) AS lost,
         CAST(sum(p.gs) AS BIGINT) AS gs, CAST(sum(p.ga) AS BIGINT) AS ga
  FROM grid g JOIN per p ON p.team IS NOT DISTINCT FROM g.team AND p.week <= g.week
  GROUP BY g.week, g.team
)
SELECT CAST(week AS INTEGER) AS week, team, played, won, drawn, lost, gs, ga, gs - ga AS gd,
       3 * won + drawn AS points,
       CAST(row_number() OVER (PARTITION BY week ORDER BY 3 * won + drawn DESC NULLS FIRST,
            gs - ga DESC NULLS FIRST, gs DESC NULLS FIRST, team ASC NULLS FIRST) AS BIGINT) AS position
FROM cum"""

COMPONENTS_CTE = """edges AS (
  SELECT home AS a, away AS b FROM current_matches WHERE home IS NOT NULL AND away IS NOT NULL
  UNION SELECT away, home FROM current_matches WHERE home IS NOT NULL AND away IS NOT NULL
),
nodes AS (
  SELECT home AS v FROM current_matches WHERE home IS NOT NULL
  UNION SELECT away FROM current_matches WHERE away IS NOT NULL
),
reach(v, r) AS (
  SELECT v, v FROM nodes
  UNION SELECT reach.v, edges.b FROM reach JOIN edges ON reach.r = edges.a
),
labels AS (SELECT v, min(r) AS competition FROM reach GROUP BY v),
components AS (
  SELECT v AS team_id, competition, count(*) OVER (PARTITION BY competition) AS n_clubs FROM labels
)"""

COMPETITION_COMPONENTS_SQL = f"""WITH RECURSIVE {CURRENT_MATCHES_CTE}, {COMPONENTS_CTE}
SELECT team_id, competition, n_clubs FROM components"""

LEAGUE_TABLE_BY_COMPETITION_SQL = f"""WITH RECURSIVE {CURRENT_MATCHES_CTE}, {COMPONENTS_CTE},
{SCORED_MATCHES_CTE},
ms AS (
  SELECT c.competition, h.name AS home_name, a.name AS away_name, m.hs AS home_score, m.as_ AS away_score
  FROM scored m
  LEFT JOIN components c ON c.team_id = coalesce(m.home, m.away)
  LEFT JOIN team_profiles h ON m.home = h.team_id
  LEFT JOIN team_profiles a ON m.away = a.team_id
  WHERE m.home IS NOT NULL OR m.away IS NOT NULL
),
{SIDE_ROWS_CTE.format(extra=", competition", src="ms")},
t AS (SELECT competition, team, {MEASURES_SQL} FROM sides GROUP BY competition, team)
SELECT competition, team, played, won, drawn, lost, gs, ga, gs - ga AS gd, 3 * won + drawn AS points,
       CAST(row_number() OVER (PARTITION BY competition ORDER BY 3 * won + drawn DESC NULLS FIRST,
            gs - ga DESC NULLS FIRST, gs DESC NULLS FIRST, team ASC NULLS FIRST) AS BIGINT) AS position
FROM t"""


# -- discipline and scoring form -------------------------------------------------------

SUSPENSION_YELLOWS = 5


def suspension_watch(cards: DataFrame, yellows: int = SUSPENSION_YELLOWS) -> DataFrame:
    """Cards per player and week with running totals, flagging weeks that earn a ban.

    ``cards`` has each card once for every player it is credited to (see
    ``gold.credited_players``).

    A week earns a ban when the player sees a red card, or when the running
    yellow total passes a multiple of ``yellows``. The running totals are a window over one player's
    weeks (at most one row per week), so no group grows with the data.
    """
    per_week = (
        cards.groupBy("player_id", "week")
        .agg(
            F.count_if(F.col("category") == 1).alias("yellow"),
            F.count_if(F.col("category") == 0).alias("red"),
        )
    )
    upto = Window.partitionBy("player_id").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    totals = per_week.select(
        "player_id", "week", "yellow", "red",
        F.sum("yellow").over(upto).cast("bigint").alias("yellow_total"),
        F.sum("red").over(upto).cast("bigint").alias("red_total"),
    )
    before = F.col("yellow_total") - F.col("yellow")
    banned = (F.col("red") > 0) | (
        F.floor(F.col("yellow_total") / F.lit(yellows)) > F.floor(before / F.lit(yellows))
    )
    return totals.select(
        "player_id", F.col("week").cast("int"), "yellow", "red", "yellow_total", "red_total",
        banned.alias("banned_next"),
    )


def scorer_streaks(goals: DataFrame) -> DataFrame:
    """Each scorer's longest run of consecutive rounds with a goal.

    ``goals`` has each goal once for every player it is credited to.

    Rounds with a goal are numbered per player; within a run, round minus
    number is constant, so each run is one group. Ties go to the earliest run.
    """
    scored = (
        goals.where(F.col("category") == 1)
        .select("player_id", "week").distinct()
    )
    order = Window.partitionBy("player_id").orderBy("week")
    runs = scored.select(
        "player_id", "week", (F.col("week") - F.row_number().over(order)).alias("run")
    ).groupBy("player_id", "run").agg(
        F.count(F.lit(1)).alias("length"), F.min("week").alias("first_week"), F.max("week").alias("last_week")
    )
    best = runs.groupBy("player_id").agg(
        F.min(F.struct((-F.col("length")).alias("neg"), "first_week", "last_week")).alias("b")
    )
    return best.select(
        "player_id", (-F.col("b.neg")).cast("bigint").alias("longest_streak"),
        F.col("b.first_week").cast("int").alias("first_week"), F.col("b.last_week").cast("int").alias("last_week"),
    )
