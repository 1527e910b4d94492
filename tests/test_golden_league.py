import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitchlake import jobs, schemas
from pitchlake.plans import bronze, gold, marts, silver
from pitchlake.sources.lake import Lake
from tests import golden


@pytest.fixture(scope="module")
def src(spark):
    return golden.frames(spark)


@pytest.fixture(scope="module")
def current(src):
    return bronze.merge_match_scrapes(src["match_records"])


def test_row_counts_of_each_layer(src, current):
    players = silver.player_info(src["player_listings"])
    ga = silver.goals_assists(current)
    assert ga.count() == 5
    assert gold.goals_assists(ga, players).count() == 6
    cards = silver.cards(current)
    assert cards.count() == 3
    assert gold.cards(cards, players).count() == 3
    assert silver.appearance(current, src["player_listings"]).count() == 9
    assert silver.match_score(current, src["team_profiles"], src["player_listings"]).count() == 4
    assert silver.team_info(src["stadium_rows"], src["team_profiles"]).count() == 3


def test_surname_join_credits_every_namesake_and_keeps_unmatched(src, current):
    players = silver.player_info(src["player_listings"])
    rows = gold.goals_assists(silver.goals_assists(current), players).collect()
    silva = sorted(r.player_id for r in rows if r.goal_minute == "12'" and r.category == 1)
    assert silva == ["10", "20"]
    nobody = [r for r in rows if r.goal_minute == "9'"]
    assert len(nobody) == 1 and nobody[0].player_id is None


def test_unknown_lineup_player_keeps_null_attributes(src, current):
    rows = silver.appearance(current, src["player_listings"]).where("player_id = '99'").collect()
    assert len(rows) == 1 and rows[0].name is None and rows[0].flag == 0


def test_league_table_in_order(src, current):
    ms = silver.match_score(current, src["team_profiles"], src["player_listings"])
    info = silver.team_info(src["stadium_rows"], src["team_profiles"])
    rows = marts.league_table(ms, info).collect()
    assert [tuple(r)[:9] for r in rows] == golden.LEAGUE_TABLE
    dune = [r for r in rows if r.team == "Dune"][0]
    assert dune.stadium is None and dune.link is None


def test_player_statistics(src, current):
    players = silver.player_info(src["player_listings"])
    g = gold.goals_assists(silver.goals_assists(current), players)
    c = gold.cards(silver.cards(current), players)
    rows = marts.player_statistics(g, c).collect()
    got = {(r.player_id, r.goals, r.assists, r.yellow_cards, r.red_cards) for r in rows}
    assert got == golden.PLAYER_STATISTICS


def test_completed_only_table_counts_no_unplayed_match(src, current):
    ms = silver.match_score(current, src["team_profiles"], src["player_listings"])
    info = silver.team_info(src["stadium_rows"], src["team_profiles"])
    for r in marts.league_table(ms, info, completed_only=True).collect():
        assert r.won + r.drawn + r.lost == r.played
        assert r.gs is not None and r.gd is not None


def test_whole_pipeline_through_the_lake(spark):
    folder = golden.write_sources(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    lake_root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = jobs.league_table(spark, folder, lake_root=lake_root).collect()
    assert [tuple(r)[:9] for r in rows] == golden.LEAGUE_TABLE
    stats = jobs.player_statistics(spark, folder, lake_root=lake_root).collect()
    assert {(r.player_id, r.goals, r.assists, r.yellow_cards, r.red_cards) for r in stats} == golden.PLAYER_STATISTICS


def test_chat_prompts_over_chunk_borders(spark):
    from pitchlake.plans import chat

    # Made-up chat log; turn 2 is logged twice and one text is missing.
    rows = [(1, 1, "user", "a"), (1, 2, "assistant", "b"), (1, 2, "assistant", "b"), (1, 3, "user", None),
            (1, 4, "assistant", "d"), (1, 5, "user", "e"), (2, 1, "user", "x")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    for size in (1, 2, 64):
        got = {(r.conv_id, r.turn): r.prompt for r in chat.chat_prompts(df, chunk=size).collect()}
        assert got == {
            (1, 1): "Ngữ cảnh trước đó:\nuser: a\nCâu hỏi hiện tại: a",
            (1, 3): "Ngữ cảnh trước đó:\nuser: a\nassistant: b\nuser: \nCâu hỏi hiện tại: ",
            (1, 5): "Ngữ cảnh trước đó:\nuser: a\nassistant: b\nuser: \nassistant: d\nuser: e\nCâu hỏi hiện tại: e",
            (2, 1): "Ngữ cảnh trước đó:\nuser: x\nCâu hỏi hiện tại: x",
        }


def test_salted_join_equals_plain_left_join(spark):
    from pitchlake.operators.skew import salted_left_join

    # Made-up rows: surname "Hot" is shared by many players and carried by many events.
    players = [(f"p{i}", "Hot" if i < 12 else f"S{i}") for i in range(20)] + [("px", None)]
    events = [(f"e{i}", "Hot" if i % 3 else f"S{i % 25}") for i in range(60)] + [("en", None), ("ez", "Zed")]
    right = spark.createDataFrame(players, "player_id string, surname string")
    left = spark.createDataFrame(events, "event_id string, last_name string")
    salted = salted_left_join(left, right, "last_name", "surname", tasks=4)
    plain = left.join(right, left["last_name"] == right["surname"], "left")
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))


def test_rows_of_a_common_surname_are_made_after_the_last_shuffle(spark):
    # Made-up rows: 1,300 players and 700 cards in two weeks share a surname, so each side has several blocks.
    players = spark.range(1300).selectExpr("concat('p', id) player_id", "'Ada' first_name", "'Hot' last_name", "'C' club",
                                           "'Defender' position", "'N' nation", "'i' img_url")
    cards = spark.range(1400).selectExpr("concat('m', id) match_id", "'5' card_minute", "if(id % 700 = 0, null, 'Hot') last_name",
                                         "1 cate", "cast(id % 2 as int) week")
    credited = gold.cards(cards, players)
    assert credited.groupBy("week").agg(F.count("player_id").alias("n"), F.count_distinct("player_id", "match_id").alias("d"),
                                        F.count("*").alias("rows")).sort("week").collect() == [
        (0, 698 * 1300, 698 * 1300, 698 * 1300 + 2), (1, 700 * 1300, 700 * 1300, 700 * 1300)]
    plan = credited._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan[:plan.index("Repartition")]


def test_goals_of_a_common_surname_meet_its_players_after_the_last_shuffle(spark):
    # Made-up rows: 600 players and 550 goals of one week share a surname.
    players = spark.range(600).selectExpr("concat('p', id) player_id", "'Ada' first_name", "'Hot' last_name", "'C' club",
                                          "'Forward' position", "'N' nation", "'i' img_url")
    goals = spark.range(550).selectExpr("concat('m', id) match_id", "'5' goal_minute", "'Hot' last_name", "1 cate", "3 week")
    credited = gold.goals_assists(goals, players)
    assert credited.select("player_id", "match_id").distinct().count() == credited.count() == 550 * 600
    plan = credited._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan[:plan.index("Repartition")]


def test_goals_of_a_common_surname_take_little_space(spark):
    # Made-up rows: 1,200 players and 601 goals of one week share a surname.
    players = spark.range(1200).selectExpr("concat('p', id) player_id", "'Ada' first_name", "'Hot' last_name", "'C' club",
                                           "'Forward' position", "'N' nation", "'i' img_url")
    goals = spark.range(601).selectExpr("concat('m', id) match_id", "string(id % 90) goal_minute", "'Hot' last_name", "1 cate", "3 week")
    lake = Lake(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert lake.write_weekly(gold.goals_assists(goals, players), "gold", "goals_assists", dealt=True) == {3: 601 * 1200}
    stored = sum(f.stat().st_size for f in Path(lake.root).rglob("*.parquet"))
    assert stored < 0.15 * 601 * 1200, stored


def test_credited_goals_are_stored_as_events_beside_players(spark):
    # Made-up rows: 1,500 players share the surname of 1,500 goals in one match; another goal is nobody's.
    hot = [("9", f"p{i}", "Ada Hot", "Club 9", "Forward", "N", "i", golden.T0) for i in range(1500)]
    match = golden.match("1", 1, "1", "2", "1 - 0", goals=[("Hot", f"{i}'") for i in range(1500)] + [("Nobody", "5'")])
    tables = golden.frames(spark) | {"match_records": spark.createDataFrame([match], schemas.MATCH_RECORDS),
                                     "player_listings": spark.createDataFrame(hot, schemas.PLAYER_LISTINGS)}
    folder, root = golden.write_sources(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), tables), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stats = jobs.player_statistics(spark, folder, lake_root=root)
    assert stats.agg(F.count("*"), F.min("goals"), F.max("goals")).first() == (1500, 1500, 1500)
    goals = Lake(spark, root).read("gold", "goals_assists", schemas.GOLD_GOALS_ASSISTS)
    assert goals.agg(F.count("*"), F.count("player_id"), F.count_distinct("goal_minute", "player_id")).first() == (1500**2 + 1, 1500**2, 1500**2)
    assert sum(f.stat().st_size for f in Path(f"{root}/gold/goals_assists").rglob("*.parquet")) < 20 * 3000


def test_rows_stored_one_by_one_are_read_beside_groups(spark):
    players = spark.createDataFrame([("p1", "Ada", "Moss", "C", "Forward", "N", "i")], "player_id string, first_name string, last_name string, club string, position string, nation string, img_url string")
    events = lambda week: spark.createDataFrame([("m1", "5'", "Moss", 1, week), ("m1", "6'", "Nobody", 0, week)], schemas.SILVER_GOALS_ASSISTS)
    lake = Lake(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert lake.write_weekly(gold.goals_assists(events(1), players), "gold", "goals_assists", [1]) == {1: 2}
    assert lake.write_weekly(gold.goal_groups(events(2), players), "gold", "goals_assists", [2, 3]) == {2: 2, 3: 0}
    rows = lake.read("gold", "goals_assists", schemas.GOLD_GOALS_ASSISTS).select("player_id", "goal_minute", "category", "week").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(
        [r for week in (1, 2) for r in (("p1", "5'", 1, week), (None, "6'", 0, week))], key=repr)
    stats = marts.credit_totals(lake.read_groups("gold", "goals_assists"), "goals", "assists").select("player_id", "goals", "assists")
    assert stats.collect() == [("p1", 2, 0)]


def test_cards_and_streaks_count_each_player_of_the_match_once(spark):
    # Made-up players: p1 is listed under both clubs of a match, p2 and p3 share a surname at different clubs.
    listing = lambda club, player, name: (club, player, name, f"Club {club}", None, None, None, golden.T0)
    players = [listing("1", "p1", "Ada Moss"), listing("2", "p1", "Ada Moss"), listing("1", "p2", "Bo Reed"),
               listing("3", "p3", "Cy Reed")]
    matches = [
        golden.match("1", 1, "1", "2", "1 - 0", goals=[("Reed", "3'")], yellow=[("Moss", "9'"), ("Reed", "10'")]),
        golden.match("2", 2, "2", "1", "0 - 2", goals=[("Reed", "3'"), ("Reed", "5'")], red=[("Reed", "80'")]),
        golden.match("3", 4, "3", "4", "1 - 0", goals=[("Reed", "3'")], yellow=[("Reed", "8'"), ("Reed", "8'")]),
    ]
    tables = golden.frames(spark) | {"match_records": spark.createDataFrame(matches, schemas.MATCH_RECORDS),
                                     "player_listings": spark.createDataFrame(players, schemas.PLAYER_LISTINGS)}
    folder = golden.write_sources(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), tables)
    assert sorted(map(tuple, jobs.suspension_watch(spark, folder).collect())) == [
        ("p1", 1, 1, 0, 1, 0, False), ("p2", 1, 1, 0, 1, 0, False), ("p2", 2, 0, 1, 1, 1, True),
        ("p3", 4, 2, 0, 2, 0, False)]
    assert sorted(map(tuple, jobs.scorer_streaks(spark, folder).collect())) == [("p2", 2, 1, 2), ("p3", 1, 4, 4)]
