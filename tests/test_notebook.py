"""Notebook exports over a handful of made-up pages."""

import datetime as dt

from pitchlake import schemas
from pitchlake.plans import extract
from tests.golden import write_sources
from tests.test_html import FIXTURES_PAGE, LINEUPS_PAGE, STATS_PAGE

SITE = "https://www.footy-data.test"
T = dt.datetime(2025, 8, 20)

SQUAD = ('<table><tr class="player-listings-row"><td><a class="player-listings-row__player" '
         'href="/en/players/10/ana-silva/overview"><img src="https://img.test/players/40x40/10.png">'
         '<p class="player-listings-row__player-name">Ana Silva</p></a></td>'
         '<td class="player-listings-row__data--club">Alder, FC</td></tr>'
         '<tr class="player-listings-row"><td><a class="player-listings-row__player" '
         'href="/en/players/11/rio/overview"><p class="player-listings-row__player-name">Rio</p></a></td></tr></table>')
PROFILE = ('<p class="player-profile-header__shirt-number">9</p>'
           '<p class="player-profile-bio__item-value">Left</p><p class="player-profile-bio__item-value">01/02/2000</p>')
CLUB = ('<h1 class="club-profile-header__title">Alder</h1><div class="analytics-link"><a href="https://alder.test/">x</a>'
        '</div><p class="club-profile-bio__metadata-value">1901</p><p class="club-profile-bio__metadata-value">Alder Park</p>')
INFO = ('<div data-testid="matchDetailsEntry"><span class="match-details__key">Attendance</span>'
        '<span class="match-details__value">52,113</span></div>'
        '<div data-testid="matchDetailsEntry"><span class="match-details__key">Attendance</span>'
        '<span class="match-details__value">52,114</span></div>'
        '<div data-testid="matchDetailsEntry"><span class="match-details__key">Referee</span></div>')


def pages(spark):
    base = f"{SITE}/en/match/101/alder-vs-birch"
    rows = [
        (f"{SITE}/en/matches", FIXTURES_PAGE, 1, T),
        (f"{base}?tab=stats", STATS_PAGE, None, T),
        (f"{base}?tab=lineups", LINEUPS_PAGE, None, T),
        (f"{base}?tab=match+info", INFO, None, T),
        (f"{SITE}/en/players?team=1&season=2025", SQUAD, None, T),
        (f"{SITE}/en/players/10/ana-silva/overview", PROFILE, None, T),
        (f"{SITE}/en/players/11/rio/overview", "", None, T),
        (f"{SITE}/en/clubs/1/overview", CLUB, None, T),
    ]
    return spark.createDataFrame(rows, schemas.WEB_PAGES)


def test_referee_and_venue_reports(spark):
    from pyspark.sql import functions as F

    # Made-up information tabs: two matches with one referee, one tab without a referee.
    def info(ref, venue, att):
        parts = [("Referee", ref), ("Venue", venue), ("Attendance", att)]
        return "".join(
            f'<div data-testid="matchDetailsEntry"><span class="match-details__key">{k}</span>'
            f'<span class="match-details__value">{v}</span></div>' for k, v in parts if v is not None
        )

    rows = [
        (f"{SITE}/en/match/1/a-vs-b?tab=match+info", info("Ref One", "Park", "1,000"), None, T),
        (f"{SITE}/en/match/1/a-vs-b?tab=stats", STATS_PAGE, None, T),
        (f"{SITE}/en/match/2/c-vs-d?tab=match+info", info("Ref One", "Park", "n/a"), None, T),
        (f"{SITE}/en/match/3/e-vs-f?tab=match+info", info(None, "Lane", "3,000"), None, T),
    ]
    p = spark.createDataFrame(rows, schemas.WEB_PAGES)
    refs = [tuple(r) for r in extract.referee_report(p).collect()]
    assert refs == [("Ref One", 2, 1, 0, 0.5)]
    venues = {r.venue: (r.matches, r.avg_attendance, r.max_attendance) for r in extract.venue_attendance(p).collect()}
    assert venues == {"Park": (2, 1000.0, 1000), "Lane": (1, 3000.0, 3000)}
