"""Reports over the small made-up league, with results worked out by hand."""

import tempfile

import pytest

from pitchlake import jobs, schemas
from pitchlake.plans import extract
from pitchlake.sources.pages import SITE
from tests import golden


@pytest.fixture(scope="module")
def folder(spark):
    return golden.write_sources(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_standings_after_each_week(spark, folder):
    assert rows(jobs.standings_by_week(spark, folder), "week", "position", "team", "won", "gd", "points") == [
        (1, 1, "Alder", 1, 1, 3), (1, 2, "Cedar", 0, 0, 1), (1, 3, "Dune", 0, 0, 1), (1, 4, "Birch", 0, -1, 0),
        (2, 1, "Alder", 1, 1, 3), (2, 2, "Birch", 1, 0, 3), (2, 3, "Dune", 0, 0, 1), (2, 4, "Cedar", 0, -1, 1)]


def test_head_to_head_leaves_out_matches_without_a_score(spark, folder):
    found = rows(jobs.head_to_head(spark, folder), "team_a", "team_b", "matches", "a_wins", "draws", "b_wins", "a_goals", "b_goals")
    assert found == [("1", "2", 1, 1, 0, 0, 2, 1), ("2", "3", 1, 1, 0, 0, 1, 0), ("3", "4", 1, 0, 1, 0, 0, 0)]


def test_match_report(spark, folder):
    found = rows(jobs.match_report(spark, folder), "match_id", "home_name", "away_name", "home_score", "away_score", "result", "goals", "cards")
    assert found == [
        ("101", "Alder", "Birch", 2, 1, "H", 3, 1), ("102", "Cedar", "Dune", 0, 0, "D", 0, 2),
        ("103", "Birch", "Cedar", 1, 0, "H", 1, 0), ("104", "Dune", "Alder", None, None, None, 0, 0)]


def test_players_of_the_match(spark, folder):
    assert rows(jobs.motm_leaderboard(spark, folder), "player_id", "awards") == [("11", 1), ("20", 1)]


def test_scorers_with_their_club_from_both_marts(spark, folder):
    lake_root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    found = jobs.query_marts(spark, folder, lake_root=lake_root)
    assert rows(found, "player_id", "goals", "assists", "club_points", "club_link") == [
        ("10", 1, 0, 3, "https://alder.test/"), ("11", 1, 1, 3, "https://alder.test/"),
        ("20", 1, 0, 3, "https://birch.test/"), ("21", 1, 0, 3, "https://birch.test/")]


def test_addresses_that_a_fixture_list_calls_for(spark):
    badge = '<span data-testid="matchCardTeamBadge"><img src="https://img.test/b/{}.png"></span>'
    card = f'<a data-testid="matchCard" href="/en/match/7/a-vs-b">{badge.format(1)}{badge.format(2)}</a>'
    match, clubs = f"{SITE}/en/match/7/a-vs-b?tab=", f"{SITE}/en/clubs/"
    fetched = {match + "stats": "<p>x</p>", match + "recap": " ", clubs + "1/overview": "<p>x</p>"}
    pages = [(f"{SITE}/en/matches", card, 1, golden.T0)] + [(u, html, None, golden.T0) for u, html in fetched.items()]
    found = extract.crawl_frontier(spark.createDataFrame(pages, schemas.WEB_PAGES))
    squads = f"{SITE}/en/players?season=2025&team=".replace("season=2025&team=", "team={}&season=2025")
    assert rows(found, "url", "kind", "fetched") == sorted([
        (match + "stats", "stats", True), (match + "lineups", "lineups", False), (match + "recap", "recap", False),
        (clubs + "1/overview", "club", True), (clubs + "2/overview", "club", False),
        (squads.format(1), "squad", False), (squads.format(2), "squad", False)])
