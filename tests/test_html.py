"""Extraction from hand-written pages; every page here is made up for the test."""

import datetime as dt

from pitchlake import schemas
from pitchlake.functions.html import parse
from pitchlake.functions.page_elements import elements
from pitchlake.plans import extract

SITE = "https://www.footy-data.test"

FIXTURES_PAGE = """
<div class="match-list__day-matches">
  <span class="match-list__day-date">Sat 16 Aug</span>
  <a data-testid="matchCard" href="/en/match/101/alder-vs-birch">
    <span class="match-card__team-name match-card__team-name--short">Alder</span>
    <span data-testid="matchCardTeamBadge"><img src="/badges/1.svg"></span>
    <span class="match-card__score-label"> 2 - 1 </span>
    <span data-testid="matchCardTeamBadge"><img src="/badges/2.svg"></span>
  </a>
  <a data-testid="matchCard" href="/en/match/102/c-vs-d">
    <span data-testid="matchCardTeamBadge"><img src="/badges/3.svg"></span>
  </a>
</div>
"""

STATS_PAGE = """
<ul data-testid="homeTeamGoals"><li>
  <span data-testid="scoreboardEventScorer">Silva <span>12'</span></span>
  <span data-testid="scoreboardEventAssists">Rio 12' (Assist)</span>
  <span data-testid="scoreboardEventScorer"><b>x</b> <span>13'</span></span>
</li></ul>
<ul data-testid="awayTeamYellowCards">
  <li data-testid="scoreboardCardEvent">van Dam 30'</li>
  <li data-testid="scoreboardCardEvent">Broken</li>
</ul>
<div class="match-stats__table-cell match-stats__table-cell--home match-stats__stat-value">5</div>
<div class="match-stats__table-cell match-stats__stat-name">Shots</div>
<div class="match-stats__table-cell match-stats__table-cell--away match-stats__stat-value">1</div>
<div class="match-stats__table-cell match-stats__table-cell--home match-stats__stat-value">6</div>
<div class="match-stats__table-cell match-stats__stat-name">Shots</div>
<div class="match-stats__table-cell match-stats__table-cell--away match-stats__stat-value">2</div>
<div class="match-stats__table-cell match-stats__stat-name">Corners</div>
"""

LINEUPS_PAGE = """
<div data-testid="lineupsTeamFormation">
  <div class="lineups-player__headshot"><img src="/p/40x40/10.png"></div>
  <div class="lineups-player__headshot"></div>
</div>
<div data-testid="lineupsTeamFormation">
  <div class="lineups-player__headshot"><img src="/p/40x40/30.png"></div>
</div>
<ul data-testid="squadList">
  <li><a class="squad-list__item-link"><img src="/p/40x40/21.png"><div data-testid="lineupsPlayerSubOnBadge"></div></a></li>
  <li><a class="squad-list__item-link"><img src="/p/40x40/22.png"></a></li>
</ul>
"""


def test_broken_markup_never_fails():
    root = parse("<html><head><title>A &amp; B</title><script>var s='</p><h1>no</h1>';</script></head>"
                 "<body><nav><a>One</a> <br><a> Two </a></nav><p>x<p>y<h1>Real &mdash; h1</h1>")
    assert root.find("title").text() == "A & B"
    assert root.find("h1").text() == "Real — h1"
    assert [a.text() for a in root.find("nav").find_all("a")] == ["One", "Two"]
    assert parse("").find("title") is None


def found(page, kind):
    return elements(page, kind)[0]


def test_outline_of_blank_and_normal_pages():
    assert found("", "outline") == {"title": None, "h1": None, "nav_links": []}
    out = found("<title> T </title><a>outside</a><nav><a>x</a><nav><a>y</a></nav></nav>", "outline")
    assert out == {"title": "T", "h1": None, "nav_links": ["x", "y"]}


def test_fixture_cards():
    cards = found(FIXTURES_PAGE, "fixture_list")["cards"]
    assert cards[0] == {
        "href": "/en/match/101/alder-vs-birch", "date": "Sat 16 Aug", "badges": ["/badges/1.svg", "/badges/2.svg"],
        "score": "2 - 1", "short_names": ["Alder"],
    }
    assert cards[1]["badges"] == ["/badges/3.svg"] and cards[1]["score"] is None


def test_elements_of_the_stats_tab():
    out = found(STATS_PAGE, "stats")
    assert out["home_goals"] == [{"label": "Silva12'", "name": "Silva", "minute": "12'"}, {"label": "x13'", "name": None, "minute": "13'"}]
    assert out["home_assists"] == [{"label": "Rio 12' (Assist)"}]
    assert out["away_yellow_cards"] == [{"label": "van Dam 30'"}, {"label": "Broken"}]
    assert (out["stat_names"], out["home_values"], out["away_values"]) == (["Shots", "Shots", "Corners"], ["5", "6"], ["1", "2"])


def test_lineups_and_player_of_the_match():
    out = found(LINEUPS_PAGE, "lineups")
    assert out["formations"] == [{"players": ["/p/40x40/10.png", None]}, {"players": ["/p/40x40/30.png"]}]
    assert out["squads"] == [{"players": ["/p/40x40/21.png"]}]
    assert found('<div data-testid="playerHeadshot"><img src="/p/9.png"></div>', "recap")["motm_src"] == "/p/9.png"
    assert found("<div></div>", "recap") == {"motm_src": None, "first_name": None, "last_name": None}


def test_club_and_profile_pages():
    club = found('<h1 class="club-profile-header__title">A &#39;B&#39;</h1>'
                 '<div class="analytics-link"><a href="https://a.test/?x=1">s</a></div>'
                 '<p class="club-profile-bio__metadata-value">1947</p>', "club")
    assert club == {"name": "A 'B'", "link": "https://a.test/?x=1", "facts": ["1947"]}
    profile = found('<p class="player-profile-header__shirt-number">9</p>'
                    '<p class="player-profile-bio__item-value">Left</p>', "profile")
    assert profile == {"number": "9", "facts": ["Left"]}


def match_pages(spark, *tabs):
    t = dt.datetime(2025, 8, 16)
    return spark.createDataFrame([(f"{SITE}/en/match/7/a-vs-b?tab={tab}", html, None, t) for tab, html in tabs], schemas.WEB_PAGES)


def test_labels_are_split_and_malformed_items_counted(spark):
    odd = STATS_PAGE + """<ul data-testid="awayTeamGoals"><li>
      <span data-testid="scoreboardEventAssists">\u00a0De la\u2003Cruz 90' +2 (Assist) \u00a0</span>
      <span data-testid="scoreboardEventAssists">(Assist)</span></li></ul>"""
    (row,) = extract.stats_tab_events(match_pages(spark, ("stats", odd)), with_skipped=True).collect()
    assert [tuple(g) for g in row.goals] == [("12'", "Silva")]
    assert [tuple(a) for a in row.assists] == [("12'", "Rio"), ("+2", "De la\u2003Cruz 90'")]
    assert [tuple(c) for c in row.yellow_cards] == [("30'", "van Dam")] and row.red_cards == []
    assert row.skipped == 3  # a goal without a name, and an assist and a card without a minute


def test_a_repeated_statistic_keeps_its_last_pair(spark):
    rows = extract.extract_team_stats(match_pages(spark, ("stats", STATS_PAGE))).collect()
    assert [tuple(r) for r in rows] == [("7", "Shots", "6", "2")]


def test_spark_extraction_of_rendered_pages(spark):
    t = dt.datetime(2025, 8, 16)
    pages = spark.createDataFrame([
        (f"{SITE}/en/matches", FIXTURES_PAGE, 1, t),
        (f"{SITE}/en/match/101/alder-vs-birch?tab=stats", STATS_PAGE, None, t),
        (f"{SITE}/en/match/101/alder-vs-birch?tab=stats", "", None, t + dt.timedelta(days=1)),
        (f"{SITE}/en/match/101/alder-vs-birch?tab=lineups", LINEUPS_PAGE, None, t),
    ], schemas.WEB_PAGES)
    rows = {r.id: r for r in extract.bronze_match_records(pages).collect()}
    m = rows["101"]
    assert (m.home, m.away, m.score, m.week, m.date) == ("1", "2", "2 - 1", 1, "Sat 16 Aug")
    assert [tuple(g) for g in m.goals] == [("12'", "Silva")]
    assert m.startings == ["10", "30"] and m.subs == ["21"] and m.motm is None
    assert rows["102"].goals == [] and rows["102"].home is None
    counts = {r.kind: tuple(r)[1:] for r in extract.page_reject_counts(pages).collect()}
    assert counts["stats"] == (2, 1, 0)


def test_player_of_the_match_name_needs_both_parts(spark):
    page = ('<div data-testid="playerHeadshot"><img src="/p/9.png"></div>'
            '<span class="motm__player-name--first-name">Ana</span>'
            '<span class="motm__player-name--last-name"> Silva </span>')
    first_only = page.split('<span class="motm__player-name--last-name">')[0]
    for html, name in [(page, "Ana Silva"), (first_only, None)]:
        assert [tuple(r) for r in extract.recap_motm_names(match_pages(spark, ("recap", html))).collect()] == [("7", "9", name)]


def test_page_checks_read_the_whole_page():
    # Made-up page whose needed element comes late.
    filler = "<p>" + "x" * 9000 + "</p>"
    page = "<html><body>" + filler + '<div data-testid="playerHeadshot"><img src="/p/7.png"></div>' + filler
    assert elements(page, "recap", wanted=False) == (None, True)
    assert found(page, "recap")["motm_src"] == "/p/7.png"
    assert elements(filler * 3, "recap", wanted=False) == (None, False)
