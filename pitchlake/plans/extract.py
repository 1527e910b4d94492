"""Extraction jobs over fetched pages: match tabs, fixture lists, squads, clubs.

Each job keeps one page kind (a JVM-side filter on the address), drops
blank fetches, parses every remaining page on the executors, and only then
keeps the latest fetch per page key. Shuffles therefore carry extracted
values, never HTML. The fixture-list address is shared by every round of
every competition, so fixture cards are de-duplicated per match id after
parsing, never per address, which would put a tenth of all pages in one
task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.columns import fill_url, image_id, link_id, page_url, resize_image_url
from pitchlake.functions.page_elements import NEEDED
from pitchlake.operators.dedupe import latest
from pitchlake.sources.pages import (
    SITE, is_blank, is_kind, page_elements_of, page_kind, pages_of_kind, path_segment_from_end, with_kind,
)

EVENTS_TYPE = "array<struct<minute:string,name:string>>"
MATCH_KINDS = ["fixture_list", "stats", "lineups", "recap", "match_info"]


# -- values of the elements found on a page ----------------------------------------

def _minute_last(label: Column) -> Column:
    """An event from a ``name minute`` label, split at its last space; NULL without a space."""
    minute = F.substring_index(label, " ", -1)
    name = F.left(label, F.length(label) - F.length(minute) - 1)
    return F.when(label.contains(" "), F.struct(minute.alias("minute"), name.alias("name")))


def _goal(item: Column) -> Column:
    event = F.struct(item["minute"].alias("minute"), item["name"].alias("name"))
    return F.when(item["minute"].isNotNull() & item["name"].isNotNull(), event)


def _assist(item: Column) -> Column:
    label = F.replace(item["label"], F.lit("(Assist)"), F.lit(""))
    return _minute_last(F.regexp_replace(label, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", ""))


def _card(item: Column) -> Column:
    return _minute_last(item["label"])


EVENT_READERS = {"goals": _goal, "assists": _assist, "yellow_cards": _card, "red_cards": _card}


def _event_list(name: str) -> Column:
    """The events of both sides, home first; NULL for an item that is no event."""
    return F.transform(F.concat(f"stats.home_{name}", f"stats.away_{name}"), EVENT_READERS[name])


def _labels(name: str) -> Column:
    return F.transform(f"stats.{name}", lambda item: item["label"])


def _last_of_each(pairs: Column, key: str) -> Column:
    """``pairs`` without those whose key comes again later in the list."""
    keys = F.reverse(F.transform(pairs, lambda p: p[key]))
    return F.filter(pairs, lambda p, i: F.array_position(keys, p[key]) == F.size(pairs) - i)


def _team_stats() -> Column:
    """Name, home value and away value of each row of the statistics table, as far as all three go."""
    rows = F.arrays_zip("stats.stat_names", "stats.home_values", "stats.away_values")
    named = F.transform(rows, lambda r: F.struct(
        r["stat_names"].alias("stat"), r["home_values"].alias("home_value"), r["away_values"].alias("away_value")))
    whole = F.filter(named, lambda r: r["stat"].isNotNull() & r["home_value"].isNotNull() & r["away_value"].isNotNull())
    return _last_of_each(whole, "stat")


def _details() -> Column:
    whole = F.filter("match_info.entries", lambda e: e["detail"].isNotNull() & e["value"].isNotNull())
    return _last_of_each(whole, "detail")


def _blocks(name: str) -> Column:
    """Per formation or squad list, the image addresses of its players."""
    return F.transform(f"lineups.{name}", lambda b: F.array_compact(b["players"]))


def _badge(card: Column, side: int) -> Column:
    """Badge image of the home (0) or away (1) club; NULL for both unless the card shows two."""
    return F.when(F.size(card["badges"]) >= 2, F.get(card["badges"], side))


def tab_columns() -> dict[str, Column]:
    """What the jobs read from the elements of a match tab; NULL on pages of another kind."""
    return {
        **{name: F.array_compact(_event_list(name)) for name in EVENT_READERS},
        **{f"{side}_{what}_texts": _labels(f"{side}_{items}") for side in ("home", "away")
           for what, items in [("goal", "goals"), ("assist", "assists"), ("yellow", "yellow_cards")]},
        "team_stats": _team_stats(),
        "starting_blocks": _blocks("formations"),
        "sub_blocks": _blocks("squads"),
        "skipped": sum((F.size(F.filter(_event_list(name), F.isnull)) for name in EVENT_READERS), F.lit(0)),
        "motm_src": F.col("recap.motm_src"),
        "motm_name": F.concat("recap.first_name", F.lit(" "), "recap.last_name"),
        "details": _details(),
    }


# -- match tabs --------------------------------------------------------------------

def match_tab(pages: DataFrame, kind: str, columns: list[str], site: str = SITE) -> DataFrame:
    """The named ``tab_columns`` of every match, from the latest readable fetch of its tab of ``kind``."""
    tabs = pages_of_kind(pages, kind, site).withColumn("match_id", path_segment_from_end(F.col("url"), 2))
    read = page_elements_of(tabs, [kind], ["match_id", "fetched_at"]).where(F.col(kind).isNotNull())
    values = tab_columns()
    return latest(read.select("match_id", "fetched_at", *[values[c].alias(c) for c in columns]), ["match_id"], "fetched_at")


def stats_tab_events(pages: DataFrame, site: str = SITE, with_skipped: bool = False) -> DataFrame:
    """Goal, assist and card lists from the latest stats tab of every match."""
    cur = match_tab(pages, "stats", [*EVENT_READERS, "skipped"], site)
    return cur.select("match_id", *EVENT_READERS, *["skipped"] * with_skipped)


def _ids(blocks: str) -> Column:
    return F.transform(F.flatten(F.col(blocks)), image_id)


def lineup_tab_players(pages: DataFrame, site: str = SITE) -> DataFrame:
    """Starters and used substitutes from the latest lineups tab of every match."""
    cur = match_tab(pages, "lineups", ["starting_blocks", "sub_blocks"], site)
    return cur.select("match_id", _ids("starting_blocks").alias("startings"), _ids("sub_blocks").alias("subs"))


def recap_motm(pages: DataFrame, site: str = SITE) -> DataFrame:
    """Player of the match id from the latest recap tab of every match."""
    cur = match_tab(pages, "recap", ["motm_src"], site)
    return cur.select("match_id", image_id(F.col("motm_src")).alias("motm"))


def recap_motm_names(pages: DataFrame, site: str = SITE) -> DataFrame:
    """Player of the match of every match's latest recap tab, by id and by shown name (NULL unless it has both parts)."""
    cur = match_tab(pages, "recap", ["motm_src", "motm_name"], site)
    return cur.select("match_id", image_id(F.col("motm_src")).alias("motm"), "motm_name")


def extract_team_stats(pages: DataFrame, site: str = SITE) -> DataFrame:
    """Home and away team statistics of every match's latest stats tab, long form."""
    return match_tab(pages, "stats", ["team_stats"], site).select("match_id", F.inline("team_stats"))


def extract_match_details(pages: DataFrame, site: str = SITE) -> DataFrame:
    """Key and value pairs of every match's latest match information tab."""
    return match_tab(pages, "match_info", ["details"], site).select("match_id", F.inline("details"))


def card_columns(card: Column) -> dict[str, Column]:
    """What the jobs read from a fixture card."""
    return {
        "href": card["href"], "date": card["date"], "home_src": _badge(card, 0), "away_src": _badge(card, 1),
        "score": card["score"], "home_short": F.get(card["short_names"], 0), "away_short": F.get(card["short_names"], 1),
    }


def fixture_cards(pages: DataFrame, site: str = SITE) -> DataFrame:
    """Every fixture card of every fixture-list fetch, one row per card and fetch."""
    lists = page_elements_of(pages_of_kind(pages, "fixture_list", site), ["fixture_list"], ["week", "fetched_at"])
    cards = lists.select("week", "fetched_at", F.explode("fixture_list.cards").alias("card"))
    c = card_columns(F.col("card"))
    return cards.select(
        link_id(c["href"]).alias("id"), c["href"].alias("href"), c["date"].alias("date"),
        image_id(c["home_src"]).alias("home"), image_id(c["away_src"]).alias("away"), c["score"].alias("score"),
        c["home_short"].alias("home_short"), c["away_short"].alias("away_short"), "week", "fetched_at",
    )


def latest_fixtures(pages: DataFrame, site: str = SITE) -> DataFrame:
    """Per fixture id, the card from the latest fetch (ties: the greatest card)."""
    return latest(fixture_cards(pages, site), ["id"], "fetched_at")


def match_parts(pages: DataFrame, kinds: list[str], site: str = SITE, observation=None) -> DataFrame:
    """One scan and one parse of the pages of ``kinds``: a row per fixture card or match tab.

    ``part`` names what a row holds (``card``, ``stats``, ``lineups``,
    ``recap``, ``match_info``) and ``id`` is its match id. With an
    ``Observation``, the blank pages and the pages lacking the element their
    extraction needs are counted per kind while the rows are produced
    (``blank_<kind>``, ``unusable_<kind>``); such pages never fail the job.
    """
    wanted = pages.where(reduce(or_, [is_kind(F.col("url"), k, site) for k in kinds])).select(
        "url", "html", "week", "fetched_at", page_kind(F.col("url"), site).alias("kind"), is_blank(F.col("html")).alias("blank"),
    )
    read = page_elements_of(wanted, MATCH_KINDS, ["url", "week", "fetched_at", "kind", "blank"])
    if observation is not None:
        read = read.observe(observation, *[
            F.count_if((F.col("kind") == F.lit(k)) & bad).alias(f"{name}_{k}")
            for k in kinds for name, bad in [("blank", F.col("blank")), ("unusable", ~F.col("blank") & ~F.col("usable"))]
        ])
    is_list = F.col("kind") == F.lit("fixture_list")
    found = read.where(~F.col("blank") & reduce(or_, [F.col(k).isNotNull() for k in MATCH_KINDS]))
    # Fixture lists give a row per card, the other pages one row without a card.
    rows = found.withColumn("card", F.explode(F.when(is_list, F.col("fixture_list.cards")).otherwise(F.array(F.lit(None)))))
    values = {**card_columns(F.col("card")), **tab_columns()}
    match_id = F.when(is_list, link_id(F.col("card.href"))).otherwise(path_segment_from_end(F.col("url"), 2))
    return rows.select(
        match_id.alias("id"), F.when(is_list, F.lit("card")).otherwise(F.col("kind")).alias("part"), "week", "fetched_at",
        *[c.alias(name) for name, c in values.items()],
    ).where(F.col("id").isNotNull())


def newest(part: str, *cols: str) -> F.Column:
    """Within a group by match id: the latest fetch of one part, as a struct."""
    return F.max(F.when(F.col("part") == F.lit(part), F.struct("fetched_at", *cols))).alias(part)


def bronze_match_records(pages: DataFrame, site: str = SITE, observation=None) -> DataFrame:
    """The nested bronze match rows: latest fixture card plus its three tabs.

    One scan of the pages and one parse per page: fixture lists give a row
    per card, match tabs a row each, all keyed by match id. A single
    aggregation by id then keeps, for each part (card, stats, lineups,
    recap), the latest fetch, so the whole build costs one shuffle. With an
    ``Observation``, blank and unusable pages are counted per kind.
    """
    kinds = ["fixture_list", "stats", "lineups", "recap"]
    return assemble_matches(match_parts(pages, kinds, site, observation))


def assemble_matches(keyed: DataFrame) -> DataFrame:
    """Bronze match rows from part rows (``match_parts``): latest fetch of each part per id.

    Ids with no fixture card give no row; missing tabs give empty lists and
    a NULL player of the match.
    """
    per_match = keyed.groupBy("id").agg(
        newest("card", "href", "date", "home_src", "away_src", "score", "week"),
        newest("stats", "goals", "assists", "yellow_cards", "red_cards"),
        newest("lineups", "starting_blocks", "sub_blocks"),
        newest("recap", "motm_src"),
    ).where(F.col("card").isNotNull())
    return per_match.select(
        "id", F.col("card.date").alias("date"),
        image_id(F.col("card.home_src")).alias("home"), image_id(F.col("card.away_src")).alias("away"),
        F.col("card.score").alias("score"),
        *[F.coalesce(F.col(f"stats.{c}"), F.array().cast(EVENTS_TYPE)).alias(c)
          for c in ["goals", "assists", "yellow_cards", "red_cards"]],
        *[F.coalesce(F.transform(F.flatten(F.col(f"lineups.{b}")), lambda s: image_id(s)),
                     F.array().cast("array<string>")).alias(c)
          for b, c in [("starting_blocks", "startings"), ("sub_blocks", "subs")]],
        image_id(F.col("recap.motm_src")).alias("motm"),
        F.col("card.week").alias("week"), F.col("card.fetched_at").alias("scraped_at"),
    )


def _detail(name: str) -> F.Column:
    """Value of one named detail of a match information tab (NULL when absent)."""
    hits = F.filter(F.coalesce(F.col("match_info.details"), F.array()), lambda d: d["detail"] == F.lit(name))
    return F.get(hits, 0)["value"]


def match_information(pages: DataFrame, site: str = SITE) -> DataFrame:
    """Per match with an information tab: referee, venue, attendance and its card counts.

    Attendance such as ``52,113`` is read as a whole number (NULL when it is
    not one); cards come from the match's latest stats tab, 0 without one.
    """
    keyed = match_parts(pages, ["stats", "match_info"], site)
    m = keyed.groupBy("id").agg(
        newest("stats", "yellow_cards", "red_cards"), newest("match_info", "details")
    ).where(F.col("match_info").isNotNull())
    attendance = F.regexp_replace(_detail("Attendance"), ",", "")
    return m.select(
        F.col("id").alias("match_id"), _detail("Referee").alias("referee"), _detail("Venue").alias("venue"),
        F.when(attendance.rlike("^[0-9]+$"), attendance.try_cast("bigint")).alias("attendance"),
        F.coalesce(F.size("stats.yellow_cards"), F.lit(0)).cast("bigint").alias("yellow_cards"),
        F.coalesce(F.size("stats.red_cards"), F.lit(0)).cast("bigint").alias("red_cards"),
    )


def referee_report(pages: DataFrame, site: str = SITE) -> DataFrame:
    """Matches, cards and cards per match for every referee named on match information tabs."""
    info = match_information(pages, site).where(F.col("referee").isNotNull())
    return info.groupBy("referee").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("yellow_cards").cast("bigint").alias("yellow_cards"),
        F.sum("red_cards").cast("bigint").alias("red_cards"),
    ).withColumn("cards_per_match", (F.col("yellow_cards") + F.col("red_cards")) / F.col("matches"))


def venue_attendance(pages: DataFrame, site: str = SITE) -> DataFrame:
    """Matches and average, highest and lowest attendance per venue named on match information tabs."""
    info = match_information(pages, site).where(F.col("venue").isNotNull())
    return info.groupBy("venue").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("attendance").alias("avg_attendance"),
        F.max("attendance").alias("max_attendance"),
        F.min("attendance").alias("min_attendance"),
    )


def squad_listing_rows(pages: DataFrame, site: str = SITE) -> DataFrame:
    """Player rows of the latest non-blank fetch of every squad page."""
    squads = pages_of_kind(pages, "squad", site)
    read = page_elements_of(squads, ["squad"], ["url", "fetched_at"]).where(F.col("squad").isNotNull())
    cur = latest(read.select("url", "fetched_at", "squad.rows"), ["url"], "fetched_at")
    return cur.select(
        F.try_parse_url(F.col("url"), F.lit("QUERY"), F.lit("team")).alias("team_id"),
        "fetched_at", F.inline("rows"),
    )


def bronze_player_info(pages: DataFrame, site: str = SITE) -> DataFrame:
    """The bronze player table from squad pages."""
    rows = squad_listing_rows(pages, site)
    return rows.select(
        "team_id", image_id(F.col("img_src")).alias("player_id"), "name", "club", "position",
        "nation", resize_image_url(F.col("img_src")).alias("img_url"),
        F.col("fetched_at").alias("scraped_at"),
    )


def club_pages(pages: DataFrame, site: str = SITE) -> DataFrame:
    """Latest non-blank fetch of every club page, parsed."""
    clubs = pages_of_kind(pages, "club", site)
    read = page_elements_of(clubs, ["club"], ["url", "fetched_at"]).where(F.col("club").isNotNull())
    cur = latest(read.select(
        "url", "fetched_at", "club.name", "club.link",
        F.get("club.facts", 0).alias("est"), F.get("club.facts", 1).alias("stadium"),
    ), ["url"], "fetched_at")
    return cur.withColumn("team_id", path_segment_from_end(F.col("url"), 2))


def bronze_teams(pages: DataFrame, site: str = SITE, observation=None) -> DataFrame:
    """The bronze club table; pages lacking a name or link give no row.

    An ``Observation`` counts those pages as ``dropped``.
    """
    clubs = club_pages(pages, site)
    complete = F.col("name").isNotNull() & F.col("link").isNotNull()
    if observation is not None:
        clubs = clubs.observe(observation, F.count_if(~complete).alias("dropped"))
    return clubs.where(complete).select("team_id", "name", "link", "est")


def html_select(pages: DataFrame) -> DataFrame:
    """Title, first heading and navigation link texts of every fetched page."""
    return page_elements_of(pages.withColumn("kind", F.lit("outline")), ["outline"], ["url", "fetched_at"]).select(
        "url", "fetched_at", "outline.*")


def page_reject_counts(pages: DataFrame, site: str = SITE) -> DataFrame:
    """Per page kind: fetches, blank fetches, and non-blank fetches lacking their key element."""
    blank = is_blank(F.col("html"))
    known = F.col("kind").isin(list(NEEDED))
    kinds = with_kind(pages, site).select("kind", F.when(~blank & known, F.col("html")).alias("html"), blank.alias("blank"))
    checked = page_elements_of(kinds, [], ["kind", "blank"])
    unusable = known & ~F.col("blank") & ~F.col("usable")
    return checked.groupBy("kind").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("blank")).alias("blank"), F.count_if(unusable).alias("unusable"),
    )


def crawl_frontier(pages: DataFrame, site: str = SITE, season: int = 2025) -> DataFrame:
    """Match tab, club and squad addresses the fixture lists call for, and whether fetched."""
    cards = fixture_cards(pages, site)
    match_urls = cards.where(F.col("href").isNotNull()).select(
        F.explode(F.array(*[
            F.struct(page_url(site, F.col("href"), t).alias("url"), F.lit(t).alias("kind"))
            for t in ["stats", "lineups", "recap"]
        ])).alias("u")
    ).select("u.*")
    clubs = cards.select(F.explode(F.array_compact(F.array("home", "away"))).alias("club"))
    club_urls = clubs.select(F.explode(F.array(
        F.struct(fill_url(f"{site}/en/clubs/{{}}/overview", F.col("club")).alias("url"), F.lit("club").alias("kind")),
        F.struct(fill_url(f"{site}/en/players?team={{}}&season={season}", F.col("club")).alias("url"),
                 F.lit("squad").alias("kind")),
    )).alias("u")).select("u.*")
    wanted = match_urls.unionByName(club_urls).distinct()
    fetched = pages.where(~is_blank(F.col("html"))).select("url").distinct().withColumn("fetched", F.lit(True))
    return wanted.join(fetched, "url", "left").select(
        "url", "kind", F.coalesce(F.col("fetched"), F.lit(False)).alias("fetched")
    )
