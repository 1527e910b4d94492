"""Pages rendered from known match rows extract back to the same rows.

The markup follows the site's selectors; the pages are made up for the test
from the sf0.01 match rows, keeping rows whose texts survive rendering
(no surrounding white space, no markup characters, minutes without spaces).
"""

import os

from pyspark.sql import functions as F

from pitchlake import schemas
from pitchlake.plans import bronze, extract
from pitchlake.sources.tables import Sources

SITE = "https://www.footy-data.test"


def clean_text(c):
    return c.isNotNull() & (c == F.trim(c)) & (F.length(c) > 0) & ~c.rlike("[<>&\\s]{2,}|[<>&]|\\(Assist\\)")


def clean_events(col):
    return F.forall(F.coalesce(F.col(col), F.array()), lambda e: clean_text(e["name"]) & clean_text(e["minute"])
                    & ~e["minute"].contains(" "))


def clean_ids(col):
    return F.forall(F.coalesce(F.col(col), F.array()), lambda p: p.isNotNull() & p.rlike("^[0-9A-Za-z-]+$"))


def render(m):
    def items(col, testid, fmt):
        return F.array_join(F.transform(F.coalesce(F.col(col), F.array()), fmt), "")

    goals = items("goals", None, lambda e: F.concat(
        F.lit('<li><span data-testid="scoreboardEventScorer">'), e["name"], F.lit(" <span>"), e["minute"],
        F.lit("</span></span></li>")))
    assists = items("assists", None, lambda e: F.concat(
        F.lit('<li><span data-testid="scoreboardEventAssists">'), e["name"], F.lit(" "), e["minute"],
        F.lit(" (Assist)</span></li>")))

    def cards(col):
        return items(col, None, lambda e: F.concat(
            F.lit('<li data-testid="scoreboardCardEvent">'), e["name"], F.lit(" "), e["minute"], F.lit("</li>")))

    heads = items("startings", None, lambda p: F.concat(
        F.lit('<div class="lineups-player__headshot"><img src="https://img.test/p/40x40/'), p, F.lit('.png"></div>')))
    subs = items("subs", None, lambda p: F.concat(
        F.lit('<li><a class="squad-list__item-link"><img src="https://img.test/p/40x40/'), p,
        F.lit('.png"><div data-testid="lineupsPlayerSubOnBadge"></div></a></li>')))
    base = F.concat(F.lit(f"{SITE}/en/match/"), F.col("id"), F.lit("/a-vs-b"))
    fixture = F.concat(
        F.lit('<html><title>Matches</title><div class="match-list__day-matches"><span class="match-list__day-date">'),
        F.col("date"), F.lit('</span><a data-testid="matchCard" href="/en/match/'), F.col("id"),
        F.lit('/a-vs-b"><span data-testid="matchCardTeamBadge"><img src="https://img.test/b/'), F.col("home"),
        F.lit('.svg"></span><span class="match-card__score-label">'), F.col("score"),
        F.lit('</span><span data-testid="matchCardTeamBadge"><img src="https://img.test/b/'), F.col("away"),
        F.lit('.svg"></span></a></div>'))
    stats = F.concat(F.lit('<ul data-testid="homeTeamGoals">'), goals, assists,
                     F.lit('</ul><ul data-testid="homeTeamYellowCards">'), cards("yellow_cards"),
                     F.lit('</ul><ul data-testid="awayTeamRedCards">'), cards("red_cards"), F.lit("</ul>"))
    lineups = F.concat(F.lit('<div data-testid="lineupsTeamFormation">'), heads,
                       F.lit('</div><ul data-testid="squadList">'), subs, F.lit("</ul>"))
    recap = F.when(F.col("motm").isNull(), F.lit("<p>no award</p>")).otherwise(F.concat(
        F.lit('<div data-testid="playerHeadshot"><img src="https://img.test/p/110x140/'), F.col("motm"),
        F.lit('.png"></div>')))
    pages = F.array(
        F.struct(F.lit(f"{SITE}/en/matches").alias("url"), fixture.alias("html"), F.col("week")),
        F.struct(F.concat(base, F.lit("?tab=stats")).alias("url"), stats.alias("html"),
                 F.lit(None).cast("int").alias("week")),
        F.struct(F.concat(base, F.lit("?tab=lineups")).alias("url"), lineups.alias("html"),
                 F.lit(None).cast("int").alias("week")),
        F.struct(F.concat(base, F.lit("?tab=recap")).alias("url"), recap.alias("html"),
                 F.lit(None).cast("int").alias("week")),
    )
    return m.select(F.inline(pages), F.col("scraped_at").alias("fetched_at")).select(*schemas.WEB_PAGES.fieldNames())


def test_rendered_match_pages_extract_to_the_source_rows(spark):
    src = Sources(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    current = bronze.merge_match_scrapes(src.match_records)
    ok = (
        clean_text(F.col("date")) & clean_text(F.col("score")) & F.col("home").rlike("^[0-9A-Za-z-]+$")
        & F.col("away").rlike("^[0-9A-Za-z-]+$") & F.col("id").rlike("^[0-9]+$")
        & (F.col("motm").isNull() | F.col("motm").rlike("^[0-9A-Za-z-]+$"))
    )
    for c in ["goals", "assists", "yellow_cards", "red_cards"]:
        ok = ok & clean_events(c)
    for c in ["startings", "subs"]:
        ok = ok & clean_ids(c)
    chosen = current.where(ok)
    got = extract.bronze_match_records(render(chosen))
    expected = chosen.select(
        "id", "date", "home", "away", "score",
        *[F.coalesce(F.col(c), F.array().cast(schemas.EVENTS)).alias(c) for c in ["goals", "assists", "yellow_cards", "red_cards"]],
        *[F.coalesce(F.col(c), F.array().cast("array<string>")).alias(c) for c in ["startings", "subs"]],
        "motm", "week", "scraped_at",
    )
    n = expected.count()
    assert n > 100
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))


def html_safe(c):
    return c.isNull() | (clean_text(c))


def test_rendered_squad_pages_extract_to_the_listing_rows(spark):
    src = Sources(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    rows = src.player_listings.where(
        F.col("team_id").rlike("^[0-9A-Za-z-]+$") & F.col("player_id").rlike("^[0-9A-Za-z-]+$")
        & html_safe(F.col("name")) & html_safe(F.col("club")) & html_safe(F.col("position"))
        & html_safe(F.col("nation"))
    ).select(
        "team_id", "player_id", "name", "club", "position", "nation", "scraped_at",
        F.concat(F.lit("https://img.test/players/40x40/"), F.col("player_id"), F.lit(".png")).alias("src"),
    )

    def cell(cls, col):
        return F.when(F.col(col).isNull(), F.lit("")).otherwise(
            F.concat(F.lit(f'<td class="player-listings-row__data--{cls}">'), F.col(col), F.lit("</td>")))

    tr = F.concat(
        F.lit('<tr class="player-listings-row"><td><a class="player-listings-row__player" href="/x">'
              '<img src="'), F.col("src"), F.lit('">'),
        F.when(F.col("name").isNull(), F.lit("")).otherwise(
            F.concat(F.lit('<p class="player-listings-row__player-name">'), F.col("name"), F.lit("</p>"))),
        F.lit("</a></td>"), cell("club", "club"), cell("position", "position"), cell("nationality", "nation"),
        F.lit("</tr>"),
    )
    # One squad page per club holding its distinct listing rows, fetched at the club's last scrape time.
    rows = rows.distinct()
    pages = rows.groupBy("team_id").agg(
        F.concat(F.lit('<table class="player-listings"><tbody>'),
                 F.array_join(F.array_sort(F.collect_list(F.struct("player_id", tr.alias("tr")))).getField("tr"), ""),
                 F.lit("</tbody></table>")).alias("html"),
        F.max("scraped_at").alias("fetched_at"),
    ).select(
        F.concat(F.lit(f"{SITE}/en/players?team="), F.col("team_id"), F.lit("&season=2025")).alias("url"),
        "html", F.lit(None).cast("int").alias("week"), "fetched_at",
    )
    fetched = pages.select(F.regexp_extract("url", "team=([^&]+)", 1).alias("team_id"), "fetched_at")
    expected = rows.join(fetched, "team_id").select(
        "team_id", "player_id", "name", "club", "position", "nation",
        F.regexp_replace("src", "40x40", "110x140").alias("img_url"), F.col("fetched_at").alias("scraped_at"),
    )
    got = extract.bronze_player_info(pages)
    assert expected.count() > 100
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))


def test_rendered_club_pages_extract_to_the_profiles(spark):
    src = Sources(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    teams = src.team_profiles.where(
        F.col("team_id").rlike("^[0-9A-Za-z-]+$") & clean_text(F.col("name")) & clean_text(F.col("link"))
        & html_safe(F.col("est"))
    )
    html = F.concat(
        F.lit('<h1 class="club-profile-header__title">'), F.col("name"),
        F.lit('</h1><div class="analytics-link"><a href="'), F.col("link"), F.lit('">site</a></div>'),
        F.when(F.col("est").isNull(), F.lit("")).otherwise(
            F.concat(F.lit('<p class="club-profile-bio__metadata-value">'), F.col("est"), F.lit("</p>"))),
    )
    pages = teams.select(
        F.concat(F.lit(f"{SITE}/en/clubs/"), F.col("team_id"), F.lit("/overview")).alias("url"), html.alias("html"),
        F.lit(None).cast("int").alias("week"), F.current_timestamp().alias("fetched_at"),
    )
    got = extract.bronze_teams(pages)
    assert teams.count() > 5
    assert sorted(map(repr, got.collect())) == sorted(map(repr, teams.collect()))
