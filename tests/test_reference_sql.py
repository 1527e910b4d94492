"""Jobs give the same rows as their DuckDB reference statements, on the sf0.01 and odd tables."""

import os

import pytest

from pitchlake import jobs
from pitchlake.plans import bronze, chat, gold, quality, reports, silver
from tests.conftest import SOURCE_TABLES
from tests.oracle import assert_same_rows, duckdb_views

CASES = {
    "merge_match_scrapes": (jobs.merge_match_scrapes, bronze.MERGE_MATCH_SCRAPES_SQL),
    "silver_player_info": (jobs.silver_player_info, silver.SILVER_PLAYER_INFO_SQL),
    "silver_team_info": (jobs.silver_team_info, silver.SILVER_TEAM_INFO_SQL),
    "gold_goals_assists": (jobs.gold_goals_assists, gold.GOLD_GOALS_ASSISTS_SQL),
    "gold_cards": (jobs.gold_cards, gold.GOLD_CARDS_SQL),
    "gold_appearance": (jobs.gold_appearance, gold.GOLD_APPEARANCE_SQL),
    "gold_match_score": (jobs.gold_match_score, gold.GOLD_MATCH_SCORE_SQL),
    "club_limited_goals": (jobs.club_limited_goals, gold.CLUB_LIMITED_GOALS_SQL),
    "match_report": (jobs.match_report, reports.MATCH_REPORT_SQL),
    "head_to_head": (jobs.head_to_head, reports.HEAD_TO_HEAD_SQL),
    "player_appearances": (jobs.player_appearances, reports.PLAYER_APPEARANCES_SQL),
    "unmatched_event_names": (jobs.unmatched_event_names, reports.UNMATCHED_EVENT_NAMES_SQL),
    "ambiguous_surnames": (jobs.ambiguous_surnames, reports.AMBIGUOUS_SURNAMES_SQL),
    "multi_club_players": (jobs.multi_club_players, reports.MULTI_CLUB_PLAYERS_SQL),
    "current_player_club": (jobs.current_player_club, reports.CURRENT_PLAYER_CLUB_SQL),
    "team_info_seats": (jobs.team_info_seats, reports.TEAM_INFO_SEATS_SQL),
    "season_week": (jobs.season_week, reports.SEASON_WEEK_SQL),
    "standings_by_week": (jobs.standings_by_week, reports.STANDINGS_BY_WEEK_SQL),
    "competition_components": (jobs.competition_components, reports.COMPETITION_COMPONENTS_SQL),
    "league_table_by_competition": (jobs.league_table_by_competition, reports.LEAGUE_TABLE_BY_COMPETITION_SQL),
    "check_unique_keys": (jobs.check_unique_keys, quality.CHECK_UNIQUE_KEYS_SQL),
    "check_required_columns": (jobs.check_required_columns, quality.CHECK_REQUIRED_COLUMNS_SQL),
    "chat_prompts": (jobs.chat_prompts, chat.CHAT_PROMPTS_SQL),
}
ORDERED = {"motm_leaderboard"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return folder, duckdb_views(folder, SOURCE_TABLES)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), con, sql, ordered=name in ORDERED)
