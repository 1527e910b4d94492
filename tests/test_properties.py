"""Invariants over whole tables, and column rules against plain-Python versions."""

import os
import re
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitchlake.functions.columns import first_last_name, score_parts
from pitchlake.plans import bronze, marts, silver
from pitchlake.sources.tables import Sources


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def src(spark, request):
    return Sources(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


def test_table_totals_balance(src):
    current = bronze.merge_match_scrapes(src.match_records)
    ms = silver.match_score(current, src.team_profiles, src.player_listings)
    t = marts.standings(ms).agg(
        F.sum("played").alias("played"), F.sum("won").alias("won"), F.sum("lost").alias("lost"),
        F.sum("gs").alias("gs"), F.sum("ga").alias("ga"),
    ).first()
    assert t.won == t.lost
    assert t.gs == t.ga
    assert t.played == 2 * ms.count()


def test_flattened_rows_equal_list_sizes(src):
    current = bronze.merge_match_scrapes(src.match_records)
    sizes = current.select(
        *[F.coalesce(F.size(c), F.lit(0)).alias(c) for c in ["goals", "assists", "yellow_cards", "red_cards", "startings", "subs"]]
    ).agg(*[F.sum(c).alias(c) for c in ["goals", "assists", "yellow_cards", "red_cards", "startings", "subs"]]).first()
    assert silver.goals_assists(current).count() == sizes.goals + sizes.assists
    assert silver.cards(current).count() == sizes.yellow_cards + sizes.red_cards
    assert silver.lineup_rows(current).count() == sizes.startings + sizes.subs


def split_name(name):
    if name is None:
        return "", None
    t = name.split(" ")
    if len(t) == 1:
        return "", t[0]
    if len(t) == 2:
        return t[0], t[1]
    return t[0], t[-2] + " " + t[-1]


def parse_part(p):
    if p is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", p):
        return None
    v = int(p)
    return v if -(2**31) <= v < 2**31 else None


def split_score(score):
    if score is None:
        return None, None
    parts = score.split(" - ")
    return parse_part(parts[0]), parse_part(parts[1]) if len(parts) > 1 else None


names = st.one_of(st.none(), st.text(alphabet=st.sampled_from("ab é́ -'"), max_size=12))
scores = st.one_of(st.none(), st.text(alphabet=st.sampled_from("0123456789 -+P:"), max_size=9))


@settings(max_examples=5, deadline=None)
@given(st.lists(names, min_size=1, max_size=60))
def test_name_split_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "name string")
    f, l = first_last_name(F.col("name"))
    got = [(r.f, r.l) for r in df.select(f.alias("f"), l.alias("l")).collect()]
    assert got == [split_name(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(scores, min_size=1, max_size=60))
def test_score_parsing_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "score string")
    h, a = score_parts(F.col("score"))
    got = [(r.h, r.a) for r in df.select(h.alias("h"), a.alias("a")).collect()]
    assert got == [split_score(v) for v in values]


def test_components_of_a_long_chain_and_isolated_nodes(spark):
    from pitchlake.operators.graph import connected_components

    # Made-up graph: a 40-node chain (long diameter), a separate pair, and a lone node.
    chain = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(39)]
    edges = spark.createDataFrame(chain + [("x", "y")], "src string, dst string")
    nodes = spark.createDataFrame([(f"n{i:02d}",) for i in range(40)] + [("x",), ("y",), ("z",)], "v string")
    got = {r.v: r.label for r in connected_components(nodes, edges).collect()}
    assert all(got[f"n{i:02d}"] == "n00" for i in range(40))
    assert got["x"] == got["y"] == "x" and got["z"] == "z"


def test_group_row_number_equals_a_window_over_each_group(spark):
    from pyspark.sql import Window

    from pitchlake.operators.ranking import group_row_number

    # Made-up rows: one large group, a NULL group, NULL and tied scores broken by a unique id.
    rows = [("big", (i * 7) % 13 if i % 5 else None, f"t{i:03d}") for i in range(200)]
    rows += [(None, 3, "n1"), (None, None, "n2"), ("small", 1, "s1")]
    df = spark.createDataFrame(rows, "g string, score int, team string")
    order = [F.col("score").desc_nulls_first(), F.col("team").asc_nulls_first()]
    got = group_row_number(df, ["g"], order, "pos", slices=5)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("bigint"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
