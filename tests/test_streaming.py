"""Streams over made-up arrivals end where the batch jobs over all rows end."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pitchlake import schemas
from pitchlake.plans import bronze, chat, extract, marts, silver
from pitchlake.sources.lake import Lake
from pitchlake.sources.tables import Sources
from pitchlake.streaming import upkeep
from tests import golden
from tests.test_html import FIXTURES_PAGE


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def arrivals(spark, rows, schema, folder, waves):
    """Write rows as separate files, wave after wave (each wave one stream run)."""
    for wave in waves:
        spark.createDataFrame([rows[i] for i in wave], schema).coalesce(1).write.mode("append").parquet(folder)
        yield


def test_league_table_stream_takes_late_corrections(spark):
    src = Sources(spark, golden.write_sources(spark, scratch()))
    later = golden.T0 + dt.timedelta(days=3)
    # A rescrape of match 101 with the score corrected to a draw arrives first; the original
    # scrape arrives late and must not replace it. Match 103 comes twice (copies).
    corrected = list(golden.MATCHES[0])
    corrected[4], corrected[-1] = "1 - 1", later
    rows = golden.MATCHES + [tuple(corrected), golden.MATCHES[2]]
    lake = Lake(spark, scratch())
    folder, checkpoint = os.path.join(scratch(), "in"), os.path.join(scratch(), "ck")
    waves = [[4, 1], [2, 5], [0, 3]]
    for _ in arrivals(spark, rows, schemas.MATCH_RECORDS, folder, waves):
        streamed = upkeep.league_table_stream(spark, src, lake, folder, checkpoint)
    everything = spark.createDataFrame(rows, schemas.MATCH_RECORDS)
    current = bronze.merge_match_scrapes(everything)
    expected = marts.league_table(
        silver.match_score(current, src.team_profiles, src.player_listings),
        silver.team_info(src.stadium_rows, src.team_profiles),
    )
    assert [tuple(r) for r in streamed.collect()] == [tuple(r) for r in expected.collect()]
    alder = [r for r in streamed.collect() if r.team == "Alder"][0]
    assert (alder.won, alder.drawn) == (0, 1)


def test_player_statistics_stream_keeps_counts_per_surname(spark):
    # Made-up players who share a surname, and a correction that takes a goal away.
    listings = [("1", f"p{i}", f"N{i} Moss", "Alder", None, None, None, golden.T0) for i in range(300)]
    rows = [golden.match(str(w), w, "1", "2", "1 - 0", goals=[("Moss", "3'")], yellow=[("Moss", "9'")]) for w in range(1, 5)]
    corrected = list(golden.match("4", 4, "1", "2", "0 - 0"))
    corrected[-1] = golden.T0 + dt.timedelta(days=3)
    rows.append(tuple(corrected))
    tables = golden.frames(spark) | {"player_listings": spark.createDataFrame(listings, schemas.PLAYER_LISTINGS)}
    src, lake = Sources(spark, golden.write_sources(spark, scratch(), tables)), Lake(spark, scratch())
    # Counts of week 30 as they were stored before, player by player.
    stored = "'p7' player_id, 'N7' first_name, 'Moss' player_last_name, 'Alder' club, '' position, '' nation, '' img_url, 30 week"
    lake.write_weekly(spark.sql(f"select {stored}, 5L goals, 1L assists"), "marts", "goal_weeks", [30])
    folder, checkpoint = os.path.join(scratch(), "in"), os.path.join(scratch(), "ck")
    for _ in arrivals(spark, rows, schemas.MATCH_RECORDS, folder, [[4, 0], [1, 2, 3]]):
        streamed = upkeep.player_statistics_stream(spark, src, lake, folder, checkpoint)
    found = sorted((r.player_id, r.goals, r.assists, r.yellow_cards, r.red_cards) for r in streamed.collect())
    assert found == sorted([(f"p{i}", 3, 0, 3, 0) for i in range(300)] + [("p7", 5, 1, 3, 0)])
    # One row for all of them in each week, not one for each.
    assert spark.read.parquet(lake.path("marts", "card_weeks")).count() == 3


def test_chat_prompt_stream_with_late_turn(spark):
    # Made-up chat turns; turn 2 arrives after turn 3 and changes its prompt.
    rows = [(1, 1, "user", "hi"), (1, 3, "user", "again"), (1, 2, "assistant", "hello"), (2, 1, "user", "x"),
            (1, 3, "user", "again")]
    lake = Lake(spark, scratch())
    folder, checkpoint = os.path.join(scratch(), "in"), os.path.join(scratch(), "ck")
    for _ in arrivals(spark, rows, schemas.CHAT_TURNS, folder, [[0, 1], [2], [3, 4]]):
        streamed = upkeep.chat_prompts_stream(spark, lake, folder, checkpoint)
    expected = chat.chat_prompts(spark.createDataFrame(rows, schemas.CHAT_TURNS))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, expected.collect()))


class StoppingLake(Lake):
    """A lake whose process ends after so many writes of a batch (None: never)."""

    writes_left = None

    def _stop(self, result):
        if self.writes_left is not None:
            self.writes_left -= 1
            if self.writes_left == 0:
                raise RuntimeError("stopped between two writes")
        return result

    def write_weekly(self, *args, **kwargs):
        return self._stop(super().write_weekly(*args, **kwargs))

    def write_buckets(self, *args, **kwargs):
        return self._stop(super().write_buckets(*args, **kwargs))


def run_with_stops(lake, start):
    """Starts the stream again and again; each run gets one write further than the last, until one ends."""
    for writes in range(1, 20):
        lake.writes_left = writes
        try:
            return writes, start()
        except StreamingQueryException:
            pass
    raise AssertionError("the stream never ended")


def test_league_table_stream_stopped_after_each_write(spark):
    src = Sources(spark, golden.write_sources(spark, scratch()))
    lake, folder, checkpoint = StoppingLake(spark, scratch()), os.path.join(scratch(), "in"), os.path.join(scratch(), "ck")
    start = lambda: upkeep.league_table_stream(spark, src, lake, folder, checkpoint)
    for _ in arrivals(spark, golden.MATCHES, schemas.MATCH_RECORDS, folder, [range(len(golden.MATCHES))]):
        runs, table = run_with_stops(lake, start)
    assert runs > 3
    assert [tuple(r)[:9] for r in table.collect()] == golden.LEAGUE_TABLE


def test_page_stream_stopped_after_each_write_moves_matches_once(spark):
    # Made-up fixture lists: the matches of round 1 are shown under round 2 a day later.
    url = "https://www.footy-data.test/en/matches"
    rows = [(url, FIXTURES_PAGE, 1, golden.T0), (url, FIXTURES_PAGE, 2, golden.T0 + dt.timedelta(days=1))]
    lake, folder, checkpoint = StoppingLake(spark, scratch()), os.path.join(scratch(), "in"), os.path.join(scratch(), "ck")
    for _ in arrivals(spark, rows, schemas.WEB_PAGES, folder, [[0], [1]]):
        runs, matches = run_with_stops(lake, lambda: upkeep.match_pages_stream(spark, lake, folder, checkpoint))
        assert runs > 2
    assert sorted((r.id, r.week) for r in matches.collect()) == [("101", 2), ("102", 2)]


def test_page_stream_parses_one_file_in_many_tasks(spark, monkeypatch):
    tasks, match_parts = [], extract.match_parts

    def counted(pages, kinds):
        tasks.append(pages.select(F.spark_partition_id()).distinct().count())
        return match_parts(pages, kinds)

    monkeypatch.setattr(extract, "match_parts", counted)
    # The same made-up page, fetched many times.
    pages = [("https://www.footy-data.test/en/matches?week=1", FIXTURES_PAGE, 1, golden.T0 + dt.timedelta(hours=h)) for h in range(60)]
    folder = os.path.join(scratch(), "in")
    for _ in arrivals(spark, pages, schemas.WEB_PAGES, folder, [range(60)]):
        upkeep.match_pages_stream(spark, Lake(spark, scratch()), folder, os.path.join(scratch(), "ck"))
    assert len(tasks) == 1 and tasks[0] >= spark.sparkContext.defaultParallelism
