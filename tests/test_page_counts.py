"""What page jobs count and how they treat pages that cannot be used. All pages are made up for the tests."""

import datetime as dt
import tempfile

from pyspark.sql import Observation

from pitchlake import jobs, schemas
from pitchlake.functions import page_elements
from pitchlake.plans import extract
from pitchlake.sources.lake import Lake

SITE = "https://www.footy-data.test/en"
EARLY, LATE = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def club(link: str) -> str:
    return f'<h1 class="club-profile-header__title">Town</h1><div class="analytics-link">{link}</div>'


def stats(*cards: str) -> str:
    items = "".join(f'<li data-testid="scoreboardCardEvent">{c}</li>' for c in cards)
    return f'<ul data-testid="homeTeamGoals"></ul><ul data-testid="homeTeamYellowCards">{items}</ul>'


def pages(spark, *rows):
    return spark.createDataFrame([(f"{SITE}/{url}", html, None, at) for url, html, at in rows], schemas.WEB_PAGES)


def test_club_pages_without_a_link_are_counted(spark):
    table = pages(spark, ("clubs/1/overview", club('<a href="x">x</a>'), EARLY), ("clubs/2/overview", club(""), EARLY))
    seen = Observation("clubs")
    assert [r.team_id for r in extract.bronze_teams(table, observation=seen).collect()] == ["1"]
    assert seen.get == {"dropped": 1}


def test_skipped_items_are_stored_for_each_match(spark):
    source, root = scratch(), scratch()
    pages(spark, ("match/7/a-vs-b?tab=stats", stats("Silva 12'", "Nospace"), EARLY),
          ("match/8/c-vs-d?tab=stats", stats("Lee 3'"), EARLY)).write.parquet(f"{source}/web_pages.parquet")
    found = {r.match_id: [tuple(c) for c in r.yellow_cards] for r in jobs.stats_tab_events(spark, source, root).collect()}
    assert found == {"7": [("12'", "Silva")], "8": [("3'", "Lee")]}
    stored = spark.read.parquet(Lake(spark, root).path("bronze", "match_events"))
    assert {r.match_id: r.skipped for r in stored.collect()} == {"7": 1, "8": 0}


def test_a_page_that_cannot_be_parsed_gives_way_to_an_older_one(spark, monkeypatch):
    elements = page_elements.elements

    def fails_on_broken_pages(page, *kind):
        if "broken" in page:
            raise ValueError(page)
        return elements(page, *kind)

    monkeypatch.setattr(page_elements, "elements", fails_on_broken_pages)
    table = pages(spark, ("match/7/a-vs-b?tab=stats", stats("Silva 12'"), EARLY), ("match/7/a-vs-b?tab=stats", "broken", LATE))
    (row,) = extract.stats_tab_events(table).collect()
    assert [c.name for c in row.yellow_cards] == ["Silva"]
