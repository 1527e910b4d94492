"""Runnable jobs: each takes a session and the folder holding the source tables.

A job reads ``<source_dir>/<table>.parquet`` with declared schemas, runs its
transformation and, where the table is part of the lake, writes it and
returns it as stored. The lake lives under ``lake_root`` or, by default,
under the shared folder of ``spark.checkpoint.dir``, one folder per job and
data set, so reruns replace their own output and jobs never collide.
"""

from __future__ import annotations

import hashlib
import logging
import os
from types import SimpleNamespace

from pyspark.sql import DataFrame, Observation, SparkSession

from pitchlake import schemas
from pitchlake.plans import (
    bronze, chat, comebacks, credits, extract, faults, forecast, gold, history, marts, notebook, quality, refresh, reports, silver, subjects)
from pitchlake.operators.union import concat_batches
from pitchlake.sources import files, warehouse
from pitchlake.sources.lake import Lake, default_work_dir, observed, stored
from pitchlake.sources.tables import Sources

log = logging.getLogger(__name__)


def job_lake(spark: SparkSession, source_dir: str, job: str, lake_root: str | None = None) -> Lake:
    if lake_root:
        return Lake(spark, lake_root)
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return Lake(spark, os.path.join(default_work_dir(spark), "pitchlake", tag, job))


def _current(src: Sources, columns: list[str] | None = None) -> DataFrame:
    return bronze.merge_match_scrapes(src.match_records, columns)


# -- bronze -------------------------------------------------------------------

def merge_match_scrapes(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Current match table (latest scrape per id), written by week."""
    lake = job_lake(spark, source_dir, "merge_match_scrapes", lake_root)
    src = Sources(spark, source_dir)
    lake.write_weekly(_current(src), "bronze", "matches")
    return lake.read("bronze", "matches", schemas.MATCH_RECORDS)


def bronze_stadiums(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """The stadium table copied unchanged into the bronze lake."""
    lake = job_lake(spark, source_dir, "bronze_stadiums", lake_root)
    lake.write_table(Sources(spark, source_dir).stadium_rows, "bronze", "stadiums")
    return lake.read("bronze", "stadiums", schemas.STADIUM_ROWS)


# -- silver -------------------------------------------------------------------

def _weekly(spark, source_dir, lake_root, job, names, dimensions=None):
    lake = job_lake(spark, source_dir, job, lake_root)
    refresh.weekly_refresh(spark, Sources(spark, source_dir), lake, tables=names, dimensions=dimensions)
    return lake


def silver_goals_assists(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Goal and assist events of the current match records, written by week."""
    lake = _weekly(spark, source_dir, lake_root, "silver_goals_assists", ["bronze_matches", "silver_goals_assists"])
    return lake.read("silver", "goals_assists", schemas.SILVER_GOALS_ASSISTS)


def silver_cards(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Yellow and red cards of the current match records, written by week."""
    lake = _weekly(spark, source_dir, lake_root, "silver_cards", ["bronze_matches", "silver_cards"])
    return lake.read("silver", "cards", schemas.SILVER_CARDS)


def silver_appearance(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Starters and used substitutes with their listing attributes, written by week."""
    lake = _weekly(spark, source_dir, lake_root, "silver_appearance", ["bronze_matches", "silver_appearance"])
    return lake.read("silver", "appearance", schemas.APPEARANCE)


def silver_match_score(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Club names, integer scores and the player of the match per match, written by week."""
    lake = _weekly(spark, source_dir, lake_root, "silver_match_score", ["bronze_matches", "silver_match_score"])
    return lake.read("silver", "match_score", schemas.MATCH_SCORE)


def silver_player_info(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Distinct listing rows with first and last name, written as the silver player table."""
    lake = job_lake(spark, source_dir, "silver_player_info", lake_root)
    lake.write_table(silver.player_info(Sources(spark, source_dir).player_listings), "silver", "player_info")
    return lake.read("silver", "player_info", schemas.PLAYER_INFO)


def silver_team_info(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Stadium rows joined to club profiles, written as the silver team table."""
    lake = job_lake(spark, source_dir, "silver_team_info", lake_root)
    src = Sources(spark, source_dir)
    lake.write_table(silver.team_info(src.stadium_rows, src.team_profiles), "silver", "team_info")
    return lake.read("silver", "team_info", schemas.TEAM_INFO)


# -- gold ---------------------------------------------------------------------

GOLD_CHAIN = {
    "goals_assists": ["bronze_matches", "silver_goals_assists", "gold_goals_assists"],
    "cards": ["bronze_matches", "silver_cards", "gold_cards"],
    "appearance": ["bronze_matches", "silver_appearance", "gold_appearance"],
    "match_score": ["bronze_matches", "silver_match_score", "gold_match_score"],
}


def _gold(spark, source_dir, lake_root, table, schema):
    lake = _weekly(spark, source_dir, lake_root, f"gold_{table}", GOLD_CHAIN[table])
    return lake.read("gold", table, schema)


def gold_goals_assists(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Goal and assist events credited to players by surname, written by week."""
    return _gold(spark, source_dir, lake_root, "goals_assists", schemas.GOLD_GOALS_ASSISTS)


def gold_cards(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Cards credited to players by surname, written by week."""
    return _gold(spark, source_dir, lake_root, "cards", schemas.GOLD_CARDS)


def gold_appearance(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """The silver appearance table published unchanged as gold, by week."""
    return _gold(spark, source_dir, lake_root, "appearance", schemas.APPEARANCE)


def gold_match_score(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """The silver match score table published unchanged as gold, by week."""
    return _gold(spark, source_dir, lake_root, "match_score", schemas.MATCH_SCORE)


def gold_player_info(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """The silver player table published unchanged as gold."""
    lake = job_lake(spark, source_dir, "gold_player_info", lake_root)
    refresh.build_dimensions(lake, Sources(spark, source_dir), ["gold_player_info"])
    return lake.read("gold", "player_info", schemas.PLAYER_INFO)


def gold_team_info(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """The silver team table published unchanged as gold."""
    lake = job_lake(spark, source_dir, "gold_team_info", lake_root)
    refresh.build_dimensions(lake, Sources(spark, source_dir), ["gold_team_info"])
    return lake.read("gold", "team_info", schemas.TEAM_INFO)


# -- marts --------------------------------------------------------------------

def _league_mart(spark, source_dir, lake_root, job, completed_only, mart_name):
    lake = _weekly(spark, source_dir, lake_root, job, GOLD_CHAIN["match_score"], ["gold_team_info"])
    g = refresh.gold_tables(lake)
    table = marts.league_table(g["match_score"], g["team_info"], completed_only=completed_only)
    lake.write_table(table, "marts", mart_name)
    return lake.read("marts", mart_name, schemas.LEAGUE_TABLE).orderBy(*marts.table_order())


def league_table(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """The league table mart, built from the gold lake and stored as ``league_table``."""
    return _league_mart(spark, source_dir, lake_root, "league_table", False, "league_table")


def league_table_completed_only(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """The league table counting only matches with a complete score."""
    return _league_mart(
        spark, source_dir, lake_root, "league_table_completed_only", True, "league_table_completed"
    )


def player_statistics(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """The player statistics mart, built from the gold lake and stored as ``statistic_player``."""
    lake = _weekly(spark, source_dir, lake_root, "player_statistics", GOLD_CHAIN["goals_assists"] + GOLD_CHAIN["cards"][1:])
    lake.write_table(marts.statistics_from_groups(*refresh.credit_groups(lake)), "marts", "statistic_player")
    return lake.read("marts", "statistic_player", schemas.PLAYER_STATISTICS)


def build_marts(lake: Lake) -> dict[str, DataFrame]:
    """Both marts from the gold tables stored in ``lake``, replacing earlier ones; no other layer is read."""
    g = refresh.gold_tables(lake)
    refresh.run_concurrently({
        "league_table": lambda: lake.write_table(marts.league_table(g["match_score"], g["team_info"]), "marts", "league_table"),
        "statistic_player": lambda: lake.write_table(marts.statistics_from_groups(*refresh.credit_groups(lake)), "marts", "statistic_player"),
    })
    return {"league_table": lake.read("marts", "league_table", schemas.LEAGUE_TABLE),
            "statistic_player": lake.read("marts", "statistic_player", schemas.PLAYER_STATISTICS)}


def pages_to_marts(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """The whole season from fetched pages: all lake layers, then both marts; returns the league table.

    Every layer is built from the stored one below it. ``reports/page_rejects``
    counts blank and unusable pages by kind, ``reports/rows_written`` the rows
    of each weekly table and week. Matches without a week form a week of their own.
    """
    lake = job_lake(spark, source_dir, "pages_to_marts", lake_root)
    pages = _pages(spark, source_dir)
    found = SimpleNamespace(
        match_records=extract.bronze_match_records(pages), player_listings=extract.bronze_player_info(pages),
        team_profiles=extract.bronze_teams(pages), stadium_rows=Sources(spark, source_dir).stadium_rows)
    rejects = extract.page_reject_counts(pages)
    lake.write_table(rejects, "reports", "page_rejects")
    lake.write_table(refresh.weekly_refresh(spark, found, lake), "reports", "rows_written")
    return build_marts(lake)["league_table"].orderBy(*marts.table_order())


# -- reports over the marts, computed straight from the source tables ----------------

def _statistics(src: Sources) -> DataFrame:
    """The player statistics, not stored."""
    current = _current(src, ["week", "goals", "assists", "yellow_cards", "red_cards"])
    players = silver.player_info(src.player_listings)
    return marts.statistics_by_surname(silver.goals_assists(current), silver.cards(current), players)


def _match_scores(src: Sources) -> DataFrame:
    """Club names and scores of the current matches, not stored."""
    current = _current(src, ["week", "home", "away", "score", "motm"])
    return silver.match_score(current, src.team_profiles, src.player_listings)


def leaderboard(spark: SparkSession, source_dir: str, measure: str = "goals", k: int = 20) -> DataFrame:
    """Top ``k`` players of the player statistics by ``measure``."""
    return marts.leaderboard(_statistics(Sources(spark, source_dir)), measure, k)


def club_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player count and summed goals, assists and cards per club of the player statistics."""
    return marts.club_totals(_statistics(Sources(spark, source_dir)))


def home_away_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each club's record at home and away."""
    return marts.home_away_table(_match_scores(Sources(spark, source_dir)))


def standings_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table as it stood after each week, with positions."""
    return reports.standings_by_week(_match_scores(Sources(spark, source_dir)))


# -- reports over the current match records -----------------------------------------

def match_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current match with club names, parsed score, result and event counts."""
    src = Sources(spark, source_dir)
    return reports.match_report(
        _current(src, ["week", "home", "away", "score", "goals", "yellow_cards", "red_cards"]), src.team_profiles
    )


def head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results between every pair of clubs that met."""
    return reports.head_to_head(_current(Sources(spark, source_dir), ["home", "away", "score"]))


def motm_leaderboard(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """Players most often named player of the match, top ``k``."""
    return reports.motm_leaderboard(_current(Sources(spark, source_dir), ["motm"]), k)


def player_appearances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Starts, substitute appearances and matches per lineup player id."""
    return reports.player_appearances(_current(Sources(spark, source_dir), ["startings", "subs"]))


def unmatched_event_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event names that credit no listed player, with their event counts."""
    src = Sources(spark, source_dir)
    events = _current(src, reports.EVENT_LISTS)
    return reports.unmatched_event_names(events, silver.player_info(src.player_listings))


def ambiguous_surnames(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surnames shared by several players, with the events they would credit."""
    src = Sources(spark, source_dir)
    events = _current(src, reports.EVENT_LISTS)
    return reports.ambiguous_surnames(events, silver.player_info(src.player_listings))


def multi_club_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players listed under more than one club."""
    return reports.multi_club_players(Sources(spark, source_dir).player_listings)


def current_player_club(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each listed player's most recent club."""
    return reports.current_player_club(Sources(spark, source_dir).player_listings)


def club_limited_goals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goal and assist events credited by surname to players of the match's clubs only."""
    src = Sources(spark, source_dir)
    current = _current(src, ["home", "away", "goals", "assists", "week"])
    return gold.club_limited_goals(
        current, silver.goals_assists(current, keep_pos=True), silver.player_info(src.player_listings)
    )


def team_info_seats(spark: SparkSession, source_dir: str) -> DataFrame:
    """The team table with stadium capacity in whole seats."""
    src = Sources(spark, source_dir)
    return reports.team_info_seats(silver.team_info(src.stadium_rows, src.team_profiles))


def season_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar season week and weekday offset of every current match date."""
    return reports.season_weeks(_current(Sources(spark, source_dir), ["date", "week"]))


def competition_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clubs grouped into competitions by the matches between them."""
    return reports.competition_components(_current(Sources(spark, source_dir), ["home", "away"]))


def league_table_by_competition(spark: SparkSession, source_dir: str) -> DataFrame:
    """A league table per competition, with positions."""
    src = Sources(spark, source_dir)
    current = _current(src, ["home", "away", "score"])
    return reports.league_table_by_competition(
        current, src.team_profiles, reports.competition_components(current)
    )



# -- extraction from fetched pages -------------------------------------------------

def _pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).web_pages


def stats_tab_events(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Goal, assist and card lists of every match from its latest stats tab.

    The stored table ``match_events`` also has ``skipped``, each match's number of malformed items.
    """
    lake = job_lake(spark, source_dir, "stats_tab_events", lake_root)
    events = extract.stats_tab_events(_pages(spark, source_dir), with_skipped=True)
    lake.write_table(events, "bronze", "match_events")
    return lake.read("bronze", "match_events", events.schema).drop("skipped")


def lineup_tab_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Starters and used substitutes of every match from its latest lineups tab."""
    return extract.lineup_tab_players(_pages(spark, source_dir))


def recap_motm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player of the match of every match from its latest recap tab."""
    return extract.recap_motm(_pages(spark, source_dir))


def extract_team_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home and away team statistics of every match, long form."""
    return extract.extract_team_stats(_pages(spark, source_dir))


def extract_match_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key and value pairs of every match information tab."""
    return extract.extract_match_details(_pages(spark, source_dir))


def html_select(spark: SparkSession, source_dir: str) -> DataFrame:
    """Title, first heading and navigation link texts of every fetched page."""
    return extract.html_select(_pages(spark, source_dir))


def page_reject_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetched, blank and unusable pages per page kind."""
    return extract.page_reject_counts(_pages(spark, source_dir))


def crawl_frontier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Addresses the fixture lists call for, and whether each was fetched."""
    return extract.crawl_frontier(_pages(spark, source_dir))


def bronze_match_records(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Bronze match rows built from fetched pages, written by week."""
    lake = job_lake(spark, source_dir, "bronze_match_records", lake_root)
    pages_seen = Observation("bronze_match_pages")
    lake.write_weekly(extract.bronze_match_records(_pages(spark, source_dir), observation=pages_seen),
                      "bronze", "matches")
    log.info("bronze match pages: %s", observed(pages_seen))
    return lake.read("bronze", "matches", schemas.MATCH_RECORDS)


def bronze_player_info(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Bronze player table built from fetched squad pages."""
    lake = job_lake(spark, source_dir, "bronze_player_info", lake_root)
    lake.write_table(extract.bronze_player_info(_pages(spark, source_dir)), "bronze", "players")
    return lake.read("bronze", "players", schemas.PLAYER_LISTINGS)


def bronze_teams(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Bronze club table built from fetched club pages."""
    lake = job_lake(spark, source_dir, "bronze_teams", lake_root)
    pages_seen = Observation("club_pages")
    lake.write_table(extract.bronze_teams(_pages(spark, source_dir), observation=pages_seen), "bronze", "teams")
    log.info("club pages without a name or link: %s", observed(pages_seen))
    return lake.read("bronze", "teams", schemas.TEAM_PROFILES)


# -- quality and chat -------------------------------------------------------------

def _source_tables(spark: SparkSession, source_dir: str, names: list[str]) -> dict[str, DataFrame]:
    src = Sources(spark, source_dir)
    return {n: getattr(src, n) for n in names}


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values held by more than one row of the source tables."""
    names = sorted({t for t, _ in quality.KEY_COLUMNS})
    return quality.check_unique_keys(_source_tables(spark, source_dir, names))


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every top-level column of every source table."""
    names = ["match_records", "player_listings", "team_profiles", "stadium_rows", "web_pages", "chat_turns"]
    return quality.check_required_columns(_source_tables(spark, source_dir, names))


def chat_prompts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prompt text for every user turn of the chat log."""
    return chat.chat_prompts(Sources(spark, source_dir).chat_turns)


# -- stored squads ------------------------------------------------------------------------

def append_squads(spark: SparkSession, path: str, batches: list[DataFrame]) -> DataFrame:
    """Adds newly scraped squads to the player CSV at ``path``; returns the whole CSV.

    Batches are stacked by column name, whatever their column order. Files already stored are not touched.
    """
    rows = concat_batches(batches)
    if rows is not None:
        files.append_csv(rows.select(*schemas.SQUAD_ROWS.fieldNames()), path)
    return files.read_csv_parts(spark, path, schemas.SQUAD_ROWS)


# -- refresh runs ---------------------------------------------------------------------

def weekly_refresh(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                   weeks: list[int] | None = None) -> DataFrame:
    """Rebuild the chosen weeks (default 1 to 38) from bronze to gold; other weeks stay."""
    lake = job_lake(spark, source_dir, "weekly_refresh", lake_root)
    return refresh.weekly_refresh(spark, Sources(spark, source_dir), lake, refresh.SEASON_WEEKS if weeks is None else weeks)


def season_backfill(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Every week of the season in one run: each weekly table written once, by week."""
    lake = job_lake(spark, source_dir, "season_backfill", lake_root)
    return refresh.weekly_refresh(spark, Sources(spark, source_dir), lake, refresh.SEASON_WEEKS)


def resumable_refresh(spark: SparkSession, source_dir: str, run_id: str, lake_root: str | None = None,
                      weeks: list[int] | None = None, after_commit=None) -> DataFrame:
    """A weekly refresh that records its progress under ``run_id`` and resumes from it."""
    lake = job_lake(spark, source_dir, "resume_refresh", lake_root)
    return refresh.weekly_refresh(
        spark, Sources(spark, source_dir), lake, refresh.SEASON_WEEKS if weeks is None else weeks,
        run_id=run_id, after_commit=after_commit
    )


# -- files --------------------------------------------------------------------

def load_stadium_csv(spark: SparkSession, path: str) -> DataFrame:
    """The stadium seed CSV read with its declared schema (malformed lines are counted)."""
    rows, _malformed = files.read_csv(spark, path, schemas.STADIUM_ROWS)
    return rows


def load_match_json(spark: SparkSession, path: str, record_sep: str | None = None) -> DataFrame:
    """Nested match records saved as one JSON array, read with the declared schema; by many tasks if ``record_sep`` is known."""
    return files.read_json_array(spark, path, schemas.MATCH_RECORDS, record_sep)


def import_week_files(spark: SparkSession, folder: str, lake: Lake) -> DataFrame:
    """The bronze match table from a season stored as one file ``week_<number>.parquet`` per week; replaces what the table held."""
    kept = schemas.StructType([f for f in schemas.MATCH_RECORDS.fields if f.name != "scraped_at"])
    lake.write_weekly(files.read_week_files(spark, folder, kept), "bronze", "matches")
    return lake.read("bronze", "matches", kept)


# -- notebook exports ---------------------------------------------------------------

def notebook_fixture_list(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Fixture cards with short club names, saved as a UTF-8 CSV file with a header."""
    lake = job_lake(spark, source_dir, "notebook_fixture_list", lake_root)
    path = lake.path("exports", "fixture_list_csv")
    files.write_csv_file(notebook.fixture_list(_pages(spark, source_dir)), path, header=True, order=["id"])
    rows, _ = files.read_csv(spark, path, schemas.FIXTURE_LIST)
    return rows


def notebook_player_bios(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Squad rows with profile details, saved as a UTF-8 CSV file without a header."""
    lake = job_lake(spark, source_dir, "notebook_player_bios", lake_root)
    path = lake.path("exports", "player_bios_csv")
    files.write_csv_file(notebook.player_bios(_pages(spark, source_dir)), path, header=False,
                         order=["player_id", "club", "name"])
    rows, _ = files.read_csv(spark, path, schemas.PLAYER_BIOS, header=False)
    return rows


def notebook_team_stadiums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clubs matched to stadium rows by stadium name."""
    src = Sources(spark, source_dir)
    return notebook.team_stadiums(src.web_pages, src.stadium_rows)


def notebook_match_json(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Nested match records saved as one JSON array, plus a flattened Parquet copy."""
    lake = job_lake(spark, source_dir, "notebook_match_json", lake_root)
    records = notebook.match_json(_pages(spark, source_dir))
    path = lake.path("exports", "match_records_json")
    files.write_json_array(records, path, order=["match_id"])
    saved = files.read_json_array(spark, path, schemas.NOTEBOOK_MATCH, files.RECORD_SEP)
    files.flatten_columns(saved).write.mode("overwrite").parquet(lake.path("exports", "match_records_flat"))
    return saved


# -- warehouse and ad hoc queries ----------------------------------------------------------

WAREHOUSE_WEEKLY = ["goals_assists", "cards", "appearance", "match_score"]


def warehouse_weekly_append(spark: SparkSession, source_dir: str, url: str, properties: dict,
                            lake_root: str | None = None, schema: str = "gold") -> DataFrame:
    """Append the four weekly gold tables to ``<schema>.<table>``, one load per table and week."""
    lake = _weekly(spark, source_dir, lake_root, "warehouse_weekly_append", list(refresh.WEEKLY_NAMES))
    g = refresh.gold_tables(lake)
    rows = []
    for table in WAREHOUSE_WEEKLY:
        appended = warehouse.append_weeks(g[table], url, f"{schema}.{table}", properties, list(lake.week_counts("gold", table, g[table].schema)))
        rows.extend((table, w, n) for w, n in sorted(appended.items()))
    return spark.createDataFrame(rows, "table_name string, week int, rows bigint")


def warehouse_dimension_load(spark: SparkSession, source_dir: str, url: str, properties: dict,
                             lake_root: str | None = None, schema: str = "gold") -> DataFrame:
    """Replace ``<schema>.player_info`` and ``<schema>.team_info`` with the gold dimensions."""
    lake = job_lake(spark, source_dir, "warehouse_dimension_load", lake_root)
    refresh.build_dimensions(lake, Sources(spark, source_dir), ["gold_player_info", "gold_team_info"])
    g = refresh.gold_tables(lake)
    rows = [
        (t, warehouse.replace_table(g[t], url, f"{schema}.{t}", properties)) for t in ["player_info", "team_info"]
    ]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def load_stadiums_from_database(spark: SparkSession, url: str, properties: dict, lake: Lake,
                                table: str = "stadium") -> DataFrame:
    """Copy the whole stadium table from the relational database into the bronze lake."""
    df = warehouse.read_table(spark, url, table, schemas.STADIUM_ROWS, properties)
    lake.write_table(df, "bronze", "stadiums")
    return lake.read("bronze", "stadiums", schemas.STADIUM_ROWS)


# Example lookup over both marts: scorers with their club's points and website.
SCORERS_WITH_CLUB_SQL = """
SELECT s.player_id, s.first_name, s.player_last_name, s.club, s.goals, s.assists,
       t.points AS club_points, t.link AS club_link
FROM statistic_player s LEFT JOIN league_table t ON t.team = s.club
WHERE s.goals >= :min_goals
"""


def query_marts(spark: SparkSession, source_dir: str, sql: str = SCORERS_WITH_CLUB_SQL,
                args: dict | None = None, lake_root: str | None = None) -> DataFrame:
    """Caller-written SQL over the two marts, registered as ``league_table`` and ``statistic_player``."""
    lake = _weekly(spark, source_dir, lake_root, "query_marts", list(refresh.WEEKLY_NAMES), ["gold_team_info"])
    return marts.query_marts(
        spark, sql, build_marts(lake),
        {"min_goals": 1} if args is None and sql is SCORERS_WITH_CLUB_SQL else args,
    )


# -- discipline and form ---------------------------------------------------------------

def suspension_watch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cards per player and week with running totals and the weeks that earn a ban."""
    src = Sources(spark, source_dir)
    current = _current(src, ["home", "away", "yellow_cards", "red_cards", "week"])
    cards = silver.cards(current, keep_pos=True)
    return reports.suspension_watch(gold.credited_players(current, cards, silver.player_info(src.player_listings)))


def scorer_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each scorer's longest run of consecutive rounds with a goal."""
    src = Sources(spark, source_dir)
    current = _current(src, ["home", "away", "goals", "assists", "week"])
    goals = silver.goals_assists(current, keep_pos=True)
    return reports.scorer_streaks(gold.credited_players(current, goals, silver.player_info(src.player_listings)))


def referee_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches, cards and cards per match per referee, from match information and stats tabs."""
    return extract.referee_report(_pages(spark, source_dir))


def venue_attendance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches and attendance figures per venue, from match information tabs."""
    return extract.venue_attendance(_pages(spark, source_dir))


# -- credits, history, forecasts and faults of match records ----------------------------

def resolve_event_players(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Every goal, assist and card with the lineup player it names; unresolved ones also go to a table of their own."""
    lake = job_lake(spark, source_dir, "resolve_event_players", lake_root)
    src = Sources(spark, source_dir)
    current = _current(src, ["week", *credits.EVENT_KINDS, "startings", "subs"])
    events = credits.resolve_event_players(current, src.player_listings)
    lake.write_table(events, "gold", "event_players")
    found = lake.read("gold", "event_players", events.schema)
    unresolved = lake.write_table(found.where("player_id is null"), "gold", "unresolved_events")
    log.info("events without a single player: %d", unresolved)
    return found


def match_history(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Every version of each match with the time in which it was current, stored as ``match_history``."""
    lake = job_lake(spark, source_dir, "match_history", lake_root)
    versions = history.match_history(Sources(spark, source_dir).match_records)
    lake.write_table(versions, "bronze", "match_history")
    return lake.read("bronze", "match_history", versions.schema)


def fixture_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected goals and outcome chances of every match still to be played."""
    return forecast.fixture_forecast(_current(Sources(spark, source_dir), ["week", "home", "away", "score"]))


def match_record_faults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current match records that contradict themselves or the club and player lists."""
    src = Sources(spark, source_dir)
    current = _current(src, ["week", "home", "away", "score", "goals", "startings", "subs", "motm"])
    return faults.match_record_faults(current, src.team_profiles, src.player_listings)


def chat_question_subjects(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clubs and players that each chat question names."""
    src = Sources(spark, source_dir)
    return subjects.question_subjects(src.chat_turns, src.team_profiles, src.player_listings)


def chat_question_forms(spark: SparkSession, source_dir: str) -> DataFrame:
    """What users ask, with questions that differ only in the club or player named counted as one."""
    src = Sources(spark, source_dir)
    return subjects.question_forms(src.chat_turns, src.team_profiles, src.player_listings)


def comeback_table(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Points that every club dropped after leading and gained after trailing; the running scores are stored as ``goal_scores``."""
    lake = job_lake(spark, source_dir, "comeback_table", lake_root)
    matches = stored(comebacks.told_matches(_current(Sources(spark, source_dir), ["home", "away", "score", "goals"])))
    goals = comebacks.running_scores(matches)
    lake.write_table(goals, "gold", "goal_scores")
    return comebacks.comeback_table(matches, lake.read("gold", "goal_scores", goals.schema))
