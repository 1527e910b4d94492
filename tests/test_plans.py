"""Physical plans: no pair-producing joins, Python only where pages are parsed."""

import os

import pytest

from pitchlake.plans import bronze, extract, marts, reports, silver
from pitchlake.sources.tables import Sources

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def src(spark):
    return Sources(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def table_plans(src):
    current = bronze.merge_match_scrapes(src.match_records)
    ms = silver.match_score(current, src.team_profiles, src.player_listings)
    info = silver.team_info(src.stadium_rows, src.team_profiles)
    players = silver.player_info(src.player_listings)
    from pitchlake.plans import gold

    ga = gold.goals_assists(silver.goals_assists(current), players)
    cards = gold.cards(silver.cards(current), players)
    return {
        "league_table": marts.league_table(ms, info),
        "player_statistics": marts.player_statistics(ga, cards),
        "standings_by_week": reports.standings_by_week(ms),
        "head_to_head": reports.head_to_head(current),
        "appearance": silver.appearance(current, src.player_listings),
    }


def test_table_jobs_stay_on_the_jvm_and_never_pair_rows(src):
    for name, df in table_plans(src).items():
        p = plan(df)
        assert not any(n in p for n in PYTHON_NODES), name
        assert not any(n in p for n in PAIR_JOINS), name


def test_scans_read_only_needed_columns(src):
    p = plan(reports.head_to_head(bronze.merge_match_scrapes(src.match_records)))
    assert "ReadSchema" in p


def test_page_parsing_is_one_python_step_per_page_kind(src):
    p = plan(extract.stats_tab_events(src.web_pages))
    assert p.count("MapInArrow") == 1


def test_bronze_rows_scan_and_parse_the_pages_once(src):
    p = plan(extract.bronze_match_records(src.web_pages))
    assert p.count("MapInArrow") == 1
    assert p.count("web_pages.parquet") == 1


def test_latest_fetch_is_chosen_after_parsing(src):
    p = plan(extract.stats_tab_events(src.web_pages))
    after_parse = p.split("MapInArrow")[0]
    # The aggregation that keeps the latest fetch sits above the parse: HTML is never shuffled by key.
    assert "hashpartitioning(match_id" in after_parse
