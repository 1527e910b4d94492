"""Which elements of each kind of page the jobs read.

``PAGES`` names, for every page kind, the texts and attributes to pick out, and
``elements`` picks them from one page. Nothing is interpreted here: labels are
split, sides kept apart and lists built by DataFrame functions in the plans.

Like ``html``, this module needs only the standard library, so both can be
shipped to Python workers by value.
"""

from __future__ import annotations

from typing import NamedTuple

from pitchlake.functions.html import Node, parse


def el(tag: str, cls: str | None = None, testid: str | None = None, **more) -> dict:
    """An element to look for: by tag, one of its classes, its ``data-testid``, or any other argument of ``Node.find``."""
    return {"tag": tag, "cls": cls, "attrs": {"data-testid": testid} if testid else None, **more}


class Field(NamedTuple):
    """A value to pick: ``path`` leads to its element, each step to the first match within the one before.

    ``value`` is ``text``, ``lead`` (the text before the first child element) or
    an attribute. With ``every``, the first step takes all matches, and the
    field is a list. ``above`` starts the path at an ancestor instead.
    """

    path: tuple[dict, ...] = ()
    value: str = "text"
    every: bool = False
    above: dict | None = None


class Items(NamedTuple):
    """A list with one item per element at the end of ``path``, where each step takes all matches."""

    path: tuple[dict, ...]
    fields: dict[str, Field]


IMG = el("img")


def _events(side: str) -> dict[str, Items]:
    """Goals, assists and cards of one side of the stats tab."""
    goals = el("ul", testid=f"{side}TeamGoals")
    scorer = {"label": Field(), "name": Field(value="lead"), "minute": Field((el("span"),))}
    card = el("li", testid="scoreboardCardEvent")
    return {
        f"{side}_goals": Items((goals, el("span", testid="scoreboardEventScorer")), scorer),
        f"{side}_assists": Items((goals, el("span", testid="scoreboardEventAssists")), {"label": Field()}),
        f"{side}_yellow_cards": Items((el("ul", testid=f"{side}TeamYellowCards"), card), {"label": Field()}),
        f"{side}_red_cards": Items((el("ul", testid=f"{side}TeamRedCards"), card), {"label": Field()}),
    }


PAGES: dict[str, dict[str, Field | Items]] = {
    "fixture_list": {
        "cards": Items((el("a", testid="matchCard"),), {
            "href": Field(value="href"),
            "date": Field((el("span", "match-list__day-date"),), above=el("div", "match-list__day-matches")),
            "badges": Field((el("span", testid="matchCardTeamBadge"), IMG), "src", every=True),
            "score": Field((el("span", "match-card__score-label"),)),
            "short_names": Field((el("span", class_exact="match-card__team-name match-card__team-name--short"),), every=True),
        }),
    },
    "stats": {
        **_events("home"),
        **_events("away"),
        "stat_names": Field((el("div", class_exact="match-stats__table-cell match-stats__stat-name"),), every=True),
        "home_values": Field((el("div", class_regex=r"match-stats__table-cell.*--home.*stat-value"),), every=True),
        "away_values": Field((el("div", class_regex=r"match-stats__table-cell.*--away.*stat-value"),), every=True),
    },
    "lineups": {
        "formations": Items((el("div", testid="lineupsTeamFormation"),), {
            "players": Field((el("div", "lineups-player__headshot"), IMG), "src", every=True),
        }),
        "squads": Items((el("ul", testid="squadList"),), {
            "players": Field((el("a", "squad-list__item-link", having=el("div", testid="lineupsPlayerSubOnBadge")), IMG), "src", every=True),
        }),
    },
    "recap": {
        "motm_src": Field((el("div", testid="playerHeadshot"), IMG), "src"),
        "first_name": Field((el("span", "motm__player-name--first-name"),)),
        "last_name": Field((el("span", "motm__player-name--last-name"),)),
    },
    "match_info": {
        "entries": Items((el("div", testid="matchDetailsEntry"),), {
            "detail": Field((el("span", "match-details__key"),)),
            "value": Field((el("span", "match-details__value"),)),
        }),
    },
    "squad": {
        "rows": Items((el("tr", "player-listings-row"),), {
            "name": Field((el("p", "player-listings-row__player-name"),)),
            "club": Field((el("td", "player-listings-row__data--club"),)),
            "position": Field((el("td", "player-listings-row__data--position"),)),
            "nation": Field((el("td", "player-listings-row__data--nationality"),)),
            "img_src": Field((IMG,), "src"),
            "profile_href": Field((el("a", "player-listings-row__player"),), "href"),
        }),
    },
    "club": {
        "name": Field((el("h1", "club-profile-header__title"),)),
        "link": Field((el("div", "analytics-link"), el("a")), "href"),
        "facts": Field((el("p", "club-profile-bio__metadata-value"),), every=True),
    },
    "profile": {
        "number": Field((el("p", "player-profile-header__shirt-number"),)),
        "facts": Field((el("p", "player-profile-bio__item-value"),), every=True),
    },
    "outline": {  # of any page
        "title": Field((el("title"),)),
        "h1": Field((el("h1"),)),
        "nav_links": Field((el("a", inside=el("nav")),), every=True),
    },
}

# What a page of each kind must hold to be of use, as paths of first matches.
NEEDED: dict[str, list[tuple[dict, ...]]] = {
    "fixture_list": [(el("a", testid="matchCard"),)],
    "stats": [(el("ul", testid="homeTeamGoals"),)],
    "lineups": [(el("div", testid="lineupsTeamFormation"),)],
    "recap": [(el("div", testid="playerHeadshot"),)],
    "match_info": [(el("div", testid="matchDetailsEntry"),)],
    "squad": [(el("tr", "player-listings-row"),)],
    "club": [(el("h1", "club-profile-header__title"),), (el("div", "analytics-link"), el("a"))],
    "profile": [(el("p", "player-profile-header__shirt-number"),)],
}


def _follow(node: Node | None, path: tuple[dict, ...]) -> Node | None:
    for step in path:
        if node is None:
            return None
        node = node.find(**step)
    return node


def _value(node: Node | None, kind: str) -> str | None:
    if node is None:
        return None
    if kind == "text":
        return node.text()
    if kind == "lead":
        first = node.children[0] if node.children else None
        return first.strip() if isinstance(first, str) else None
    return node.get(kind)


def _pick(node: Node | None, field: Field) -> str | list[str | None] | None:
    if field.above:
        node = node.closest(**field.above)
    if field.every:
        return [_value(_follow(n, field.path[1:]), field.value) for n in node.find_all(**field.path[0])]
    return _value(_follow(node, field.path), field.value)


def elements(page: str | None, kind: str | None, wanted: bool = True) -> tuple[dict | None, bool]:
    """The values that ``PAGES`` names for ``kind`` (only if ``wanted``), and whether the page holds what it needs."""
    root = parse(page)
    usable = all(_follow(root, path) is not None for path in NEEDED.get(kind, []))
    if not wanted:
        return None, usable
    found = {}
    for name, what in PAGES[kind].items():
        if isinstance(what, Field):
            found[name] = _pick(root, what)
            continue
        nodes = [root]
        for step in what.path:
            nodes = [n for parent in nodes for n in parent.find_all(**step)]
        found[name] = [{f: _pick(n, field) for f, field in what.fields.items()} for n in nodes]
    return found, usable
