"""A made-up four-club league with results derived by hand (names are invented)."""

from __future__ import annotations

import datetime as dt

from pitchlake import schemas

T0 = dt.datetime(2025, 9, 1, 12, 0, 0)


def ev(*pairs):
    return [{"name": n, "minute": m} for n, m in pairs]


TEAMS = [("1", "Alder", "https://alder.test/", "1901"), ("2", "Birch", "https://birch.test/", "1902"),
         ("3", "Cedar", "https://cedar.test/", None), ("4", "Dune", "https://dune.test/", "c. 1890")]

STADIUMS = [(1, "Alder Park", 28.8, None, "1 Road, Town"), (2, "Birch Lane", 60.704, "b.png", None),
            (3, "Cedar Field", 12.5, None, None), (9, "Nowhere", 1.0, None, None)]

PLAYERS = [
    ("1", "10", "Ana Silva", "Alder", "Forward", "X", "https://img.test/p/110x140/10.png", T0),
    ("1", "11", "Rio", "Alder", "Midfielder", "X", None, T0),
    ("2", "20", "Bo Silva", "Birch", "Forward", "Y", None, T0),
    ("2", "21", "Kim van Dam", "Birch", "Defender", "Y", None, T0),
    ("3", "30", "Lee Jo de Witt", "Cedar", None, "Z", None, T0),
    ("4", "40", "Max Ode", "Dune", "Goalkeeper", "Z", None, T0),
]


def match(id_, week, home, away, score, goals=(), assists=(), yellow=(), red=(), starts=(), subs=(), motm=None,
          at=T0):
    return (id_, "Sat 16 Aug", home, away, score, ev(*goals), ev(*assists), ev(*yellow), ev(*red),
            list(starts), list(subs), motm, week, at)


MATCHES = [
    match("101", 1, "1", "2", "2 - 1", goals=[("Silva", "12'"), ("Rio", "45+2'"), ("van Dam", "80'")],
          assists=[("Rio", "12'")], yellow=[("van Dam", "30'")], starts=["10", "11", "20"], subs=["21"],
          motm="11"),
    match("102", 1, "3", "4", "0 - 0", yellow=[("de Witt", "5'")], red=[("de Witt", "70'")],
          starts=["30", "40"], subs=["99"]),
    match("103", 2, "2", "3", "1 - 0", goals=[("Nobody", "9'")], starts=["20", "30"], motm="20"),
    match("104", 2, "4", "1", "15:00"),
]

LEAGUE_TABLE = [
    ("Alder", 2, 1, 0, 0, 2, 1, 1, 3),
    ("Birch", 2, 1, 0, 1, 2, 2, 0, 3),
    ("Dune", 2, 0, 1, 0, 0, 0, 0, 1),
    ("Cedar", 2, 0, 1, 1, 0, 1, -1, 1),
]

PLAYER_STATISTICS = {
    ("10", 1, 0, 0, 0), ("11", 1, 1, 0, 0), ("20", 1, 0, 0, 0), ("21", 1, 0, 1, 0), ("30", 0, 0, 1, 1),
}


def frames(spark):
    return {
        "match_records": spark.createDataFrame(MATCHES, schemas.MATCH_RECORDS),
        "player_listings": spark.createDataFrame(PLAYERS, schemas.PLAYER_LISTINGS),
        "team_profiles": spark.createDataFrame(TEAMS, schemas.TEAM_PROFILES),
        "stadium_rows": spark.createDataFrame(STADIUMS, schemas.STADIUM_ROWS),
    }


def write_sources(spark, folder: str, tables: dict | None = None) -> str:
    for name, df in (tables or frames(spark)).items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
