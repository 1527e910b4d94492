"""Column expressions shared by the jobs; all JVM-side built-ins.

None of these throws under ANSI mode: indexing uses ``get`` and
``try_element_at``, casts use ``try_cast``, so malformed input becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size segment that replaces the one in a headshot address.
HEADSHOT_SIZE = "110x140"

# Matches start on this day; season weeks count from it.
SEASON_START = "2025-08-16"

# Month abbreviations of day labels such as "Sat 16 Aug", and the season
# year of each: August to December fall in 2025, January to July in 2026.
MONTH_YEARS = {
    "Aug": ("08", 2025), "Sep": ("09", 2025), "Oct": ("10", 2025), "Nov": ("11", 2025),
    "Dec": ("12", 2025), "Jan": ("01", 2026), "Feb": ("02", 2026), "Mar": ("03", 2026),
    "Apr": ("04", 2026), "May": ("05", 2026), "Jun": ("06", 2026), "Jul": ("07", 2026),
}


def image_id(url: Column) -> Column:
    """Last path segment of an image address, up to its first dot."""
    return F.substring_index(F.substring_index(url, "/", -1), ".", 1)


def link_id(url: Column) -> Column:
    """Second-to-last path segment of an address (query and fragment ignored)."""
    path = F.regexp_replace(url, r"[?#].*$", "")
    return F.try_element_at(F.split(path, "/"), F.lit(-2))


def resize_image_url(url: Column, size: str = HEADSHOT_SIZE) -> Column:
    """Replace the second-to-last path segment with ``size``; NULL stays NULL."""
    return F.regexp_replace(url, r"[^/]*(/[^/]*)$", f"{size}$1")


def parse_int(text: Column, kind: str = "int") -> Column:
    """Optional sign and decimal digits, surrounding white space ignored.

    Anything else, and values out of range of ``kind``, give NULL.
    """
    digits = F.regexp_extract(text, r"(?U)^\s*([+-]?[0-9]+)\s*$", 1)
    return F.when(digits != F.lit(""), digits.try_cast(kind))


def score_parts(score: Column) -> tuple[Column, Column]:
    """Home and away goals of a ``"2 - 1"`` score split at the exact text ``' - '``."""
    parts = F.split(score, " - ", -1)
    return parse_int(F.get(parts, 0)), parse_int(F.get(parts, 1))


def first_last_name(name: Column) -> tuple[Column, Column]:
    """Split a full name at single spaces, keeping empty tokens.

    One token: first name ``''``, last name the token. Two: one each. Three
    or more: the first token, and the last two joined by a space (middle
    tokens are dropped). A NULL name gives ``''`` and NULL.
    """
    tokens = F.split(name, " ", -1)
    n = F.size(tokens)
    first = F.when(name.isNull() | (n == 1), F.lit("")).otherwise(F.get(tokens, 0))
    last = (
        F.when(name.isNull(), F.lit(None).cast("string"))
        .when(n >= 3, F.concat_ws(" ", F.get(tokens, n - 2), F.get(tokens, n - 1)))
        .when(n == 2, F.get(tokens, 1))
        .otherwise(F.get(tokens, 0))
    )
    return first, last


DAY_LABEL = r"^\S+ ([0-9]{1,2}) ([A-Z][a-z]{2})$"


def date_label_to_text(label: Column) -> Column:
    """``'Sat 16 Aug'`` to ``'16-08-2025'``; NULL when it is not such a label or no such day."""
    day = F.regexp_extract(label, DAY_LABEL, 1)
    abbr = F.regexp_extract(label, DAY_LABEL, 2)
    month_year = F.create_map(*[x for a, (mm, yy) in MONTH_YEARS.items() for x in (F.lit(a), F.lit(f"{mm}-{yy}"))])
    text = F.concat(F.lpad(day, 2, "0"), F.lit("-"), F.try_element_at(month_year, abbr))
    return F.when(F.try_to_date(text, "dd-MM-yyyy").isNotNull(), text)


def season_week(date_text: Column, start: str = SEASON_START) -> tuple[Column, Column]:
    """Season week and weekday offset of a ``dd-MM-yyyy`` date, counted from ``start``.

    Division floors, so the day before ``start`` is week 0, day 6.
    """
    days = F.datediff(F.try_to_date(date_text, "dd-MM-yyyy"), F.lit(start).cast("date"))
    week_no = (F.floor(days / F.lit(7)) + 1).cast("int")
    day_no = F.pmod(days, F.lit(7)).cast("int")
    return week_no, day_no


def page_url(base: str, href: Column, tab: str | None = None) -> Column:
    """Absolute address of a site link, optionally with a ``?tab=`` choice."""
    url = F.concat(F.lit(base), href)
    return F.concat(url, F.lit(f"?tab={tab}")) if tab else url


def fill_url(template: str, value: Column) -> Column:
    """A template such as ``'/en/clubs/{}/overview'`` with its gap filled by ``value``."""
    before, after = template.split("{}", 1)
    return F.concat(F.lit(before), value, F.lit(after))
