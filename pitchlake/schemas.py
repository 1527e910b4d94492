"""Declared schemas of the source tables and of every stored layer.

Reading with a declared schema means an empty or missing week still loads
with the right columns, and no job ever depends on schema inference.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, DataType, DoubleType, IntegerType, LongType, MapType, StringType, StructField, StructType, TimestampType,
)

STRING, INT, BIGINT, DOUBLE, TIMESTAMP = StringType(), IntegerType(), LongType(), DoubleType(), TimestampType()
STRINGS, TEXT_MAP = ArrayType(STRING), MapType(STRING, STRING)


def columns(**types: DataType) -> StructType:
    """A schema of nullable columns."""
    return StructType([StructField(name, kind) for name, kind in types.items()])


def strings(names: str) -> dict[str, DataType]:
    """String columns of these names, separated by spaces."""
    return dict.fromkeys(names.split(), STRING)


EVENTS = ArrayType(columns(minute=STRING, name=STRING))

MATCH_RECORDS = columns(
    **strings("id date home away score"), goals=EVENTS, assists=EVENTS, yellow_cards=EVENTS, red_cards=EVENTS,
    startings=STRINGS, subs=STRINGS, motm=STRING, week=INT, scraped_at=TIMESTAMP,
)

PLAYER_LISTINGS = columns(**strings("team_id player_id name club position nation img_url"), scraped_at=TIMESTAMP)

TEAM_PROFILES = columns(**strings("team_id name link est"))

STADIUM_ROWS = columns(team_id=BIGINT, stadium=STRING, capacity=DOUBLE, image_link=STRING, location=STRING)

WEB_PAGES = columns(url=STRING, html=STRING, week=INT, fetched_at=TIMESTAMP)

CHAT_TURNS = columns(conv_id=BIGINT, turn=BIGINT, role=STRING, text=STRING)

SOURCES = {
    "match_records": MATCH_RECORDS,
    "player_listings": PLAYER_LISTINGS,
    "team_profiles": TEAM_PROFILES,
    "stadium_rows": STADIUM_ROWS,
    "web_pages": WEB_PAGES,
    "chat_turns": CHAT_TURNS,
}

# -- stored layers ------------------------------------------------------------

BRONZE_TEAMS = TEAM_PROFILES
BRONZE_STADIUMS = STADIUM_ROWS
BRONZE_PLAYERS = PLAYER_LISTINGS

SILVER_GOALS_ASSISTS = columns(**strings("match_id goal_minute last_name"), cate=INT, week=INT)
SILVER_CARDS = columns(**strings("match_id card_minute last_name"), cate=INT, week=INT)
APPEARANCE = columns(
    player_id=STRING, match_id=STRING, flag=INT, **strings("team_id name club position nation img_url"), week=INT,
)
PLAYER_INFO = columns(
    **strings("team_id player_id name club position nation img_url"), scraped_at=TIMESTAMP, first_name=STRING, last_name=STRING,
)
MATCH_SCORE = columns(
    **strings("match_id home_name away_name"), home_score=INT, away_score=INT,
    **strings("name club nation position"), week=INT,
)
TEAM_INFO = columns(
    team_id=BIGINT, stadium=STRING, capacity=DOUBLE, **strings("image_link location name link est"),
)
CREDITED_PLAYER = strings("player_id first_name player_last_name club position nation img_url")
GOLD_GOALS_ASSISTS = columns(**CREDITED_PLAYER, **strings("match_id goal_minute"), category=INT, week=INT)
GOLD_CARDS = columns(**CREDITED_PLAYER, **strings("match_id minute"), category=INT, week=INT)
# Tables stored in groups: a list of events beside the list of players that each of them is credited to.
GROUPED = {("gold", "goals_assists"): GOLD_GOALS_ASSISTS, ("gold", "cards"): GOLD_CARDS}

LEAGUE_TABLE = columns(
    team=STRING, played=BIGINT, won=BIGINT, drawn=BIGINT, lost=BIGINT, gs=BIGINT, ga=BIGINT, gd=BIGINT,
    points=BIGINT, stadium=STRING, capacity=DOUBLE, **strings("location link est"),
)
PLAYER_STATISTICS = columns(
    **strings("player_id first_name player_last_name club position nation link_img_player"), goals=BIGINT,
    assists=BIGINT, yellow_cards=BIGINT, red_cards=BIGINT,
)

SQUAD_ROWS = columns(**strings("team_id name club position nation img_url"))

# -- notebook exports ----------------------------------------------------------------

FIXTURE_LIST = columns(**strings("id date home away score link"), week=INT)
PLAYER_BIOS = columns(**strings("player_id name club position nation img_url dob preferred_foot number"))
PLAYERS = ArrayType(columns(id=STRING, img=STRING))
SIDE = columns(name=STRING, goals=STRINGS, assists=STRINGS, yellow_cards=STRINGS, starting=PLAYERS, subs=PLAYERS)
NOTEBOOK_MATCH = columns(
    match_id=STRING, home=SIDE, away=SIDE, home_stats=TEXT_MAP, away_stats=TEXT_MAP, details=TEXT_MAP, motm=STRING,
)
