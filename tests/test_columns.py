from pyspark.sql import functions as F

from pitchlake.functions.columns import (
    first_last_name, image_id, link_id, parse_int, resize_image_url, score_parts, season_week,
    date_label_to_text,
)


def one(spark, col, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(col(F.col("v")) if callable(col) else col).first()


def test_name_split_rules(spark):
    cases = {
        "Ana Silva": ("Ana", "Silva"),
        "Rio": ("", "Rio"),
        "Kim van Dam": ("Kim", "van Dam"),
        "Lee Jo de Witt": ("Lee", "de Witt"),
        "Ana  Silva": ("Ana", " Silva"),
        None: ("", None),
        "": ("", ""),
    }
    df = spark.createDataFrame([(k,) for k in cases], "name string")
    first, last = first_last_name(F.col("name"))
    got = {r.name: (r.f, r.l) for r in df.select("name", first.alias("f"), last.alias("l")).collect()}
    assert got == cases


def test_score_parsing_never_fails(spark):
    cases = {"2 - 1": (2, 1), "1-1": (None, None), "2 - ": (2, None), "P - P": (None, None),
             None: (None, None), "15:00": (None, None), " 3 - +4": (3, 4), "99999999999 - 1": (None, 1)}
    df = spark.createDataFrame([(k,) for k in cases], "score string")
    h, a = score_parts(F.col("score"))
    got = {r.score: (r.h, r.a) for r in df.select("score", h.alias("h"), a.alias("a")).collect()}
    assert got == cases


def test_parse_int_range(spark):
    df = spark.createDataFrame([("2147483648",), (" -7 ",), ("1.5",)], "v string")
    assert [r.x for r in df.select(parse_int(F.col("v")).alias("x")).collect()] == [None, -7, None]


def test_urls(spark):
    df = spark.createDataFrame([("https://img.test/players/40x40/83982630.png", "/en/match/101/a-vs-b?tab=stats")],
                               "img string, href string")
    r = df.select(image_id(F.col("img")).alias("i"), link_id(F.col("href")).alias("l"),
                  resize_image_url(F.col("img")).alias("r")).first()
    assert (r.i, r.l, r.r) == ("83982630", "101", "https://img.test/players/110x140/83982630.png")


def test_season_week_floors_before_the_start(spark):
    df = spark.createDataFrame([("13-09-2025",), ("15-08-2025",), ("16-08-2025",), (None,)], "d string")
    w, d = season_week(F.col("d"))
    assert [(r.w, r.d) for r in df.select(w.alias("w"), d.alias("d")).collect()] == [
        (5, 0), (0, 6), (1, 0), (None, None)
    ]


def test_day_labels(spark):
    df = spark.createDataFrame([("Sat 16 Aug",), ("Mon 2 Feb",), ("Sun 31 Feb",), ("16 Aug",), (None,)], "d string")
    got = [r.t for r in df.select(date_label_to_text(F.col("d")).alias("t")).collect()]
    assert got == ["16-08-2025", "02-02-2026", None, None, None]
