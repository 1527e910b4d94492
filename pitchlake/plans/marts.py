"""Marts: the league table and player statistics, and queries over them.

Both marts read the gold tables. Aggregation happens before any join to a
dimension, and home and away sides are produced from one scan of the match
scores (two tagged rows per match, one ``groupBy``), so each mart needs a
single shuffle for its measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.plans.gold import CURRENT_MATCHES_CTE, SILVER_MATCH_SCORE_CTE, SILVER_TEAM_INFO_CTE

MEASURES = ["goals", "assists", "yellow_cards", "red_cards"]
ATTRS = ["player_id", "first_name", "player_last_name", "club", "position", "nation", "img_url"]
VENUE = ["stadium", "capacity", "location", "link", "est"]
TABLE_MEASURES = ["played", "won", "drawn", "lost", "gs", "ga", "gd", "points"]


def side_rows(match_score: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Two rows per match: the home side and the away side with own and opposing goals."""
    extra = extra or []
    sides = F.array(
        F.struct(F.col("home_name").alias("team"), F.lit("home").alias("side"),
                 F.col("home_score").alias("own"), F.col("away_score").alias("opp")),
        F.struct(F.col("away_name").alias("team"), F.lit("away").alias("side"),
                 F.col("away_score").alias("own"), F.col("home_score").alias("opp")),
    )
    return match_score.select(*extra, F.inline(sides))


def record_measures() -> list[Column]:
    """Played, won, drawn, lost, goals for and against over side rows."""
    own, opp = F.col("own"), F.col("opp")
    return [
        F.count(F.lit(1)).alias("played"),
        F.count_if(own > opp).alias("won"),
        F.count_if(own == opp).alias("drawn"),
        F.count_if(own < opp).alias("lost"),
        F.sum(own).cast("bigint").alias("gs"),
        F.sum(opp).cast("bigint").alias("ga"),
    ]


def with_points(df: DataFrame, win_points: int = 3, draw_points: int = 1) -> DataFrame:
    return df.withColumn("gd", F.col("gs") - F.col("ga")).withColumn(
        "points", (F.col("won") * win_points + F.col("drawn") * draw_points).cast("bigint")
    )


def standings(match_score: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per team (and optional extra keys): the eight table measures."""
    keys = keys or []
    agg = side_rows(match_score, keys).groupBy(*keys, "team").agg(*record_measures())
    return with_points(agg)


def table_order(team_nulls_first: bool = True) -> list[Column]:
    """Points, goal difference, goals scored descending with NULLs first, then team."""
    team = F.col("team").asc_nulls_first() if team_nulls_first else F.col("team").asc_nulls_last()
    return [
        F.col("points").desc_nulls_first(),
        F.col("gd").desc_nulls_first(),
        F.col("gs").desc_nulls_first(),
        team,
    ]


def league_table(match_score: DataFrame, team_info: DataFrame, completed_only: bool = False) -> DataFrame:
    """The league table mart: standings left-joined to venue rows by exact club name.

    ``completed_only`` counts only matches with both scores present.
    """
    if completed_only:
        match_score = match_score.where(
            F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
        )
    table = standings(match_score)
    venue = team_info.select(F.col("name").alias("_venue_name"), *VENUE)
    return (
        table.join(venue, table["team"] == venue["_venue_name"], "left")
        .select("team", *TABLE_MEASURES, *VENUE)
        .orderBy(*table_order())
    )


def team_week_records(match_score: DataFrame) -> DataFrame:
    """Played, won, drawn, lost, goals for and against per team and week.

    Summing these over weeks gives the league table's measures (a sum of
    NULL goals stays NULL), so a table can be kept current by rebuilding
    only the weeks that changed.
    """
    return side_rows(match_score, ["week"]).groupBy("team", "week").agg(*record_measures())


def league_table_from_records(records: DataFrame, team_info: DataFrame) -> DataFrame:
    """The league table mart from per-(team, week) records (``team_week_records``)."""
    totals = records.groupBy("team").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["played", "won", "drawn", "lost", "gs", "ga"]]
    )
    venue = team_info.select(F.col("name").alias("_venue_name"), *VENUE)
    table = with_points(totals)
    return (
        table.join(venue, table["team"] == venue["_venue_name"], "left")
        .select("team", *TABLE_MEASURES, *VENUE)
        .orderBy(*table_order())
    )


def home_away_table(match_score: DataFrame) -> DataFrame:
    """Each team's record separately at home and away."""
    return side_rows(match_score).groupBy("team", "side").agg(*record_measures())


def _event_totals(events: DataFrame, one: str, zero: str) -> DataFrame:
    named = events.where(F.col("first_name").isNotNull() | F.col("player_last_name").isNotNull())
    return named.groupBy(*ATTRS).agg(
        F.count_if(F.col("category") == 1).alias(one),
        F.count_if(F.col("category") == 0).alias(zero),
    )


def credit_counts(groups: DataFrame, one: str, zero: str) -> DataFrame:
    """(players, week, ``one``, ``zero``): events of category 1 and 0 in each stored group, with the players credited with all of them."""
    def events_of(category: int) -> Column:
        return F.size(F.filter("events", lambda e: e["category"] == category)).cast("bigint")

    return groups.where("players is not null").select("players", "week", events_of(1).alias(one), events_of(0).alias(zero))


def player_totals(counts: DataFrame, one: str, zero: str) -> DataFrame:
    """Per player attribute set: the sums over all lists that hold it, from ``credit_counts``.

    A list that comes several times, as it does in every week, is summed before its players are parted.
    """
    sums = [F.sum(c).cast("bigint").alias(c) for c in (one, zero)]
    players = counts.groupBy("players").agg(*sums).select(F.explode("players").alias("_player"), one, zero).select("_player.*", one, zero)
    # Attribute sets group NULLs together, like the mart's grouping.
    return players.where(F.col("first_name").isNotNull() | F.col("player_last_name").isNotNull()).groupBy(*ATTRS).agg(*sums)


def credit_totals(groups: DataFrame, one: str, zero: str) -> DataFrame:
    """Per player attribute set: counts of category 1 (``one``) and 0 (``zero``), from stored groups."""
    return player_totals(credit_counts(groups, one, zero), one, zero)


def player_statistics_from_weeks(goal_weeks: DataFrame, card_weeks: DataFrame) -> DataFrame:
    """The player statistics mart from per-week counts (``credit_counts``)."""
    return _join_totals(player_totals(goal_weeks, "goals", "assists"), player_totals(card_weeks, "yellow_cards", "red_cards"))


def player_statistics(gold_goals_assists: DataFrame, gold_cards: DataFrame) -> DataFrame:
    """Goals, assists, yellow and red cards per player attribute set.

    Totals are aggregated per side first, then fully outer joined on equal
    player id and (equal first name or equal last name); attributes come
    from the goals side, else the cards side, and missing counts are 0.
    """
    return _join_totals(
        _event_totals(gold_goals_assists, "goals", "assists"), _event_totals(gold_cards, "yellow_cards", "red_cards")
    )


def statistics_from_groups(goals: DataFrame, cards: DataFrame) -> DataFrame:
    """``player_statistics`` from the groups in which the gold tables are stored."""
    return _join_totals(credit_totals(goals, "goals", "assists"), credit_totals(cards, "yellow_cards", "red_cards"))


def statistics_by_surname(silver_goals_assists: DataFrame, silver_cards: DataFrame, silver_players: DataFrame) -> DataFrame:
    """The player statistics from silver events, counted per surname before they meet the players.

    Every player of a surname is credited with all its events, so their number
    is enough: no event is paired with a player, however common the surname.
    """
    players = silver_players.withColumnRenamed("last_name", "player_last_name").groupBy(*ATTRS).agg(F.count(F.lit(1)).alias("_listings"))

    def totals(events: DataFrame, one: str, zero: str) -> DataFrame:
        per_name = events.groupBy("last_name").agg(F.count_if(F.col("cate") == 1).alias(one), F.count_if(F.col("cate") == 0).alias(zero))
        return players.join(per_name, players["player_last_name"] == per_name["last_name"]).select(
            *ATTRS, *[(F.col(c) * F.col("_listings")).alias(c) for c in (one, zero)])

    return _join_totals(totals(silver_goals_assists, "goals", "assists"), totals(silver_cards, "yellow_cards", "red_cards"))


def _join_totals(goals: DataFrame, cards: DataFrame) -> DataFrame:
    g = goals.alias("g")
    c = cards.alias("c")
    cond = (F.col("g.player_id") == F.col("c.player_id")) & (
        (F.col("g.first_name") == F.col("c.first_name"))
        | (F.col("g.player_last_name") == F.col("c.player_last_name"))
    )
    joined = g.join(c, cond, "full")
    attrs = [F.coalesce(F.col(f"g.{a}"), F.col(f"c.{a}")).alias(a) for a in ATTRS[:-1]]
    img = F.coalesce(F.col("g.img_url"), F.col("c.img_url")).alias("link_img_player")
    counts = [
        F.coalesce(F.col("g.goals"), F.lit(0)).cast("bigint").alias("goals"),
        F.coalesce(F.col("g.assists"), F.lit(0)).cast("bigint").alias("assists"),
        F.coalesce(F.col("c.yellow_cards"), F.lit(0)).cast("bigint").alias("yellow_cards"),
        F.coalesce(F.col("c.red_cards"), F.lit(0)).cast("bigint").alias("red_cards"),
    ]
    return joined.select(*attrs, img, *counts)


STAT_KEYS = ["player_id", "first_name", "player_last_name", "club", "position", "nation", "link_img_player"]


def leaderboard(statistics: DataFrame, measure: str = "goals", k: int = 20) -> DataFrame:
    """Top ``k`` rows of the player statistics mart by ``measure``, ranked 1 to k.

    The ordering is total (every attribute breaks ties), so the top k is
    well defined; it runs as a per-partition top-k merged on one task, and
    only the k kept rows are numbered.
    """
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}")
    order = [F.col(measure).desc()] + [F.col(c).asc_nulls_first() for c in STAT_KEYS]
    top = statistics.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        *STAT_KEYS, *MEASURES,
    )


def club_totals(statistics: DataFrame) -> DataFrame:
    """Players and summed event counts per club of the player statistics mart."""
    return statistics.groupBy("club").agg(
        F.count(F.lit(1)).alias("players"),
        *[F.sum(m).cast("bigint").alias(m) for m in MEASURES],
    )


# -- DuckDB statements of the marts (references for tests) --------------------------

SIDE_ROWS_CTE = """sides AS (
  SELECT home_name AS team, 'home' AS side, home_score AS own, away_score AS opp{extra} FROM {src}
  UNION ALL
  SELECT away_name, 'away', away_score, home_score{extra} FROM {src}
)"""

MEASURES_SQL = """count(*) AS played,
  count(*) FILTER (WHERE own > opp) AS won,
  count(*) FILTER (WHERE own = opp) AS drawn,
  count(*) FILTER (WHERE own < opp) AS lost,
  CAST(sum(own) AS BIGINT) AS gs,
  CAST(sum(opp) AS BIGINT) AS ga"""


def _league_table_sql(where: str) -> str:
    return f"""WITH {CURRENT_MATCHES_CTE}, {SILVER_MATCH_SCORE_CTE}, {SILVER_TEAM_INFO_CTE},
scores AS (SELECT * FROM silver_match_score {where}),
{SIDE_ROWS_CTE.format(extra="", src="scores")},
standings AS (
  SELECT team, {MEASURES_SQL} FROM sides GROUP BY team
)
SELECT s.team, s.played, s.won, s.drawn, s.lost, s.gs, s.ga, s.gs - s.ga AS gd,
       3 * s.won + s.drawn AS points, t.stadium, t.capacity, t.location, t.link, t.est
FROM standings s LEFT JOIN silver_team_info t ON t.name = s.team
ORDER BY points DESC NULLS FIRST, gd DESC NULLS FIRST, gs DESC NULLS FIRST, team ASC NULLS FIRST"""


LEAGUE_TABLE_SQL = _league_table_sql("")
LEAGUE_TABLE_COMPLETED_ONLY_SQL = _league_table_sql(
    "WHERE home_score IS NOT NULL AND away_score IS NOT NULL"
)

HOME_AWAY_TABLE_SQL = f"""WITH {CURRENT_MATCHES_CTE}, {SILVER_MATCH_SCORE_CTE},
{SIDE_ROWS_CTE.format(extra="", src="silver_match_score")}
SELECT team, side, {MEASURES_SQL} FROM sides GROUP BY team, side"""


def query_marts(spark, sql: str, tables: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Run caller-written SQL with the given marts as temporary views.

    Values go through named parameters (``:name`` in the SQL, ``args``),
    never through string formatting.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or None)
