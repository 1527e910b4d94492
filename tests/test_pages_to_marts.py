"""From fetched pages to both marts, also when fixture lists lack their week."""

import pytest
from pyspark.sql import functions as F

from pitchlake import jobs, schemas
from pitchlake.plans import extract, gold, marts, silver
from pitchlake.sources.lake import Lake
from pitchlake.sources.tables import Sources
from pitchlake.streaming import upkeep
from tests.conftest import data_dir


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Pages whose fixture lists of the first weeks don't say which week they show."""
    folder = str(tmp_path_factory.mktemp("pages"))
    src = Sources(spark, data_dir("sf0.001"))
    src.web_pages.withColumn("week", F.when(F.col("week") > 3, F.col("week"))).coalesce(1).write.parquet(f"{folder}/web_pages.parquet")
    src.stadium_rows.write.parquet(f"{folder}/stadium_rows.parquet")
    return folder


def test_pages_to_marts(spark, source, tmp_path):
    pages = Sources(spark, source).web_pages
    matches, players, teams = (f(pages).cache() for f in (extract.bronze_match_records, extract.bronze_player_info, extract.bronze_teams))
    assert matches.where("week is null").count() > 0
    expected = marts.league_table(silver.match_score(matches, teams, players), silver.team_info(Sources(spark, source).stadium_rows, teams))
    for _ in range(2):  # a second run doubles nothing
        found = jobs.pages_to_marts(spark, source, str(tmp_path))
        assert found.agg(F.sum("played")).first()[0] == 2 * matches.count()
        assert rows(found) == rows(expected)
    lake = Lake(spark, str(tmp_path))
    again = jobs.build_marts(lake)
    assert rows(again["league_table"]) == rows(expected)
    written = lake.read("reports", "rows_written", schemas.columns(table_name=schemas.STRING, week=schemas.INT, rows=schemas.BIGINT))
    assert written.where("table_name = 'gold_match_score'").agg(F.sum("rows")).first()[0] == matches.count()
    assert written.where("table_name = 'bronze_matches' and week is null").first().rows == matches.where("week is null").count()


def test_streamed_pages_keep_matches_without_a_week(spark, source, tmp_path):
    lake = Lake(spark, f"{tmp_path}/lake")
    streamed = upkeep.match_pages_stream(spark, lake, f"{source}/web_pages.parquet", f"{tmp_path}/progress")
    assert rows(streamed) == rows(extract.bronze_match_records(Sources(spark, source).web_pages))


def test_a_match_that_loses_its_week_moves(spark, tmp_path):
    from pitchlake.plans import bronze
    from tests.golden import T0, match

    import datetime as dt

    lake = Lake(spark, str(tmp_path))
    first = [match("1", 1, "1", "2", None), match("2", None, "1", "2", None)]
    later = [match("1", None, "1", "2", "1 - 0", at=T0 + dt.timedelta(days=1)), match("2", 2, "1", "2", "0 - 0", at=T0 + dt.timedelta(days=1))]
    for batch in (first, later, later):
        bronze.upsert_match_table(lake, spark.createDataFrame(batch, schemas.MATCH_RECORDS))
    found = lake.read("bronze", "matches", schemas.MATCH_RECORDS)
    assert sorted((r.id, r.week, r.score) for r in found.collect()) == [("1", None, "1 - 0"), ("2", 2, "0 - 0")]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_statistics_counted_by_surname(spark, data):
    src = Sources(spark, data_dir(data))
    current, players = src.match_records, silver.player_info(src.player_listings)
    events, cards = silver.goals_assists(current), silver.cards(current)
    paired = marts.player_statistics(gold.goals_assists(events, players), gold.cards(cards, players))
    assert rows(marts.statistics_by_surname(events, cards, players)) == rows(paired)
