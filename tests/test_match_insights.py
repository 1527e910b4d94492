"""Credited players, versions, faults and forecasts of matches, and names in questions, with results worked out by hand.

All names and questions are made up.
"""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlake import jobs, schemas
from pitchlake.plans import bronze, comebacks, credits, faults, forecast, history, subjects
from tests.golden import T0, match


def records(spark, rows):
    return spark.createDataFrame(rows, schemas.MATCH_RECORDS)


def listed(spark, *players):
    return spark.createDataFrame([("1", i, name, "Club", None, None, None, T0) for i, name in players], schemas.PLAYER_LISTINGS)


def test_events_name_one_player_of_their_match(spark):
    current = records(spark, [
        match("1", 1, "1", "2", "1 - 0", goals=[("SILVA", "1'"), ("silva", "2'"), ("da  Silva ", "3'"), ("Ode (OG)", "4'"), (None, "5'"), (" ", None)],
              assists=[("Núñez", "1'")], yellow=[("Múller", "9'")], red=[("Max Ode", "8'")], starts=["a", "b", "b", "x"], subs=["c", None]),
        match("2", None, "1", "2", None, goals=[("Silva", "1'")], starts=["a"]),
        match("3", 1, "1", "2", None, goals=[("Silva", "1'")])])
    players = listed(spark, ("a", "Ana Silva"), ("a", "Ana Silva"), ("b", "Bo da Silva"), ("b", "Bo Nunez"), ("c", "Max Ode"), ("c", "Max Müller"),
                     ("d", "Di Silva"), ("x", None))
    found = sorted(map(repr, (tuple(r) for r in credits.resolve_event_players(current, players).collect())))
    assert found == sorted(map(repr, [
        ("1", 1, "goal", "1'", "SILVA", None, 2), ("1", 1, "goal", "2'", "silva", None, 2), ("1", 1, "goal", "3'", "da  Silva ", "b", 1),
        ("1", 1, "goal", "4'", "Ode (OG)", None, 0), ("1", 1, "goal", "5'", None, None, 0), ("1", 1, "goal", None, " ", None, 0),
        ("1", 1, "assist", "1'", "Núñez", "b", 1), ("1", 1, "yellow", "9'", "Múller", "c", 1), ("1", 1, "red", "8'", "Max Ode", "c", 1),
        ("2", None, "goal", "1'", "Silva", "a", 1), ("3", 1, "goal", "1'", "Silva", None, 0)]))


def test_history_gives_back_every_earlier_state(spark):
    at = [T0 + dt.timedelta(hours=h) for h in range(6)]
    one = lambda score, when, **more: match("1", 1, "1", "2", score, at=when, **more)
    rows = [one("15:00", at[0]), one("15:00", at[1]), one("1 - 0", at[2], goals=[("A", "1'"), ("B", "2'")]), one("1 - 0", at[3], goals=[("B", "2'"), ("A", "1'")]),
            one("15:00", at[4]), one("15:00", at[4]), match("2", 2, None, "2", None, at=at[1]), match("2", 2, None, "2", None, at=at[5])]
    rows.append((*rows[-1][:5], None, *rows[-1][6:13], at[5] + dt.timedelta(hours=1)))  # a NULL list after an empty one
    scrapes = records(spark, rows)
    versions = history.match_history(scrapes)
    assert sorted((r.id, r.valid_from, r.valid_to) for r in versions.collect() if r.valid_to) == [
        ("1", at[0], at[2]), ("1", at[2], at[3]), ("1", at[3], at[4]), ("2", at[1], at[5] + dt.timedelta(hours=1))]
    for time in [at[0] - dt.timedelta(hours=1), *at, at[5] + dt.timedelta(hours=2)]:
        known = bronze.merge_match_scrapes(scrapes.where(F.col("scraped_at") <= F.lit(time))).drop("scraped_at")
        assert sorted(map(repr, history.matches_at(versions, F.lit(time)).collect())) == sorted(map(repr, known.collect()))


def test_faults_of_match_records(spark):
    current = records(spark, [
        match("1", 1, "1", "9", "2 - 1", goals=[("A", "1'")], starts=["a", "b", "b", "z", None], subs=["b", "z"], motm="q"),
        match("2", 1, "9", "9", "2 - 0"), match("3", 1, None, None, "0 - 0", motm="a"), match("4", 1, "1", "2", "15:00", starts=["a"], motm="a"),
        (*match("5", 1, "1", "2", "1 - 0")[:5], *[None] * 7, 1, T0), (*match("6", 1, "1", "2", "0 - 0")[:5], *[None] * 7, 1, T0)])
    teams = spark.createDataFrame([("1", "A", "l", None), ("2", "B", "m", None)], schemas.TEAM_PROFILES)
    found = {(r.match_id, r.fault): r.found for r in faults.match_record_faults(current, teams, listed(spark, ("a", "A"), ("b", "B"), ("b", "B"))).collect()}
    assert found == {("1", "score_goals"): 1, ("1", "unknown_club"): 1, ("1", "unknown_player"): 1, ("1", "repeated_player"): 2, ("1", "motm_absent"): 1,
                     ("2", "score_goals"): 0, ("2", "unknown_club"): 2, ("3", "missing_club"): 2, ("3", "motm_absent"): 1, ("5", "score_goals"): 0}


def test_questions_name_clubs_and_players(spark):
    teams = spark.createDataFrame([("1", "1. FC Köln", "l", None), ("2", "Köln", "m", None), ("3", " ", "n", None), ("4", "'t Veld", "o", None),
                                   ("5", "A & B", "p", None)], schemas.TEAM_PROFILES)
    players = listed(spark, ("a", "Ana  SILVA"), ("b", "Ana Silva"), ("c", None), ("d", "Rio"), ("e", "Rio-Ode"))
    ask = lambda conv, turn, text, role="user": (conv, turn, role, text)
    turns = spark.createDataFrame([
        ask(1, 1, "how did 1. fc  köln play?"), ask(1, 1, "how did 1. fc  köln play?"), ask(1, 2, "Köln", "assistant"), ask(1, 3, None),
        ask(1, 5, "Kölner or 11. FC Köln2"), ask(2, 1, "(ana silva)/rio-ode"), ask(2, 3, "Rio Rio2 'T VELD"), ask(2, 5, "ab't veld, a &\nb!"), ask(2, 7, "")],
        schemas.CHAT_TURNS)
    found = sorted(tuple(r) for r in subjects.question_subjects(turns, teams, players).collect())
    assert found == [(1, 1, "club", "1"), (1, 1, "club", "2"), (2, 1, "player", "a"), (2, 1, "player", "b"), (2, 1, "player", "d"), (2, 1, "player", "e"),
                     (2, 3, "club", "4"), (2, 3, "player", "d"), (2, 5, "club", "5")]
    assert subjects.question_subjects(turns, teams.limit(0), players.limit(0)).count() == 0


def dense_strengths(results, clubs):
    """The minimum by Newton steps on one dense matrix; parameters are m, g, then a and d of every club."""
    x, y = [], []
    for h, w, hs, ws in results:
        for own, other, home, goals in ((h, w, 1, hs), (w, h, 0, ws)):
            row = np.zeros(2 + 2 * len(clubs))
            row[[0, 1]] = 1, home
            row[2 + clubs.index(own)] += 1
            row[2 + len(clubs) + clubs.index(other)] -= 1
            x.append(row)
            y.append(goals)
    x, p = np.array(x), np.zeros(2 + 2 * len(clubs))
    for _ in range(60):
        e = np.exp(x @ p)
        p -= np.linalg.solve((x * e[:, None]).T @ x + np.eye(len(p)), x.T @ (e - y) + p)
    return p


def test_forecast_equals_a_dense_solution(spark):
    rng = random.Random(2)
    clubs = [f"c{i}" for i in range(9)]
    results = [(h, w, rng.choice([0, 1, 1, 2, 3]), rng.choice([0, 0, 1, 2])) for h in clubs[:8] for w in clubs[:8] if h != w and rng.random() < 0.6]
    rows = [match(str(i), 1, h, w, f"{a} - {b}") for i, (h, w, a, b) in enumerate(results)]
    open_ = [("c0", "c1", "15:00"), ("c8", "c2", None), ("c3", "new", "1 - "), ("c4", None, None)]
    rows += [match(f"x{i}", 2, h, w, s) for i, (h, w, s) in enumerate(open_)] + [match("y", 1, None, "c1", "9 - 0")]
    found = {r.match_id: r for r in forecast.fixture_forecast(records(spark, rows)).collect()}
    assert set(found) == {"x0", "x1", "x2"}
    p = dense_strengths(results, clubs)
    a, d = (dict(zip(clubs, v, strict=True)) | {"new": 0.0} for v in (p[2:11], p[11:]))
    for i, (h, w, _) in enumerate(open_[:3]):
        home, away = math.exp(p[0] + p[1] + a[h] - d[w]), math.exp(p[0] + a[w] - d[h])
        chance = lambda mean, k: math.exp(-mean) * mean**k / math.factorial(k)
        both = [[chance(home, i) * chance(away, j) for j in range(40)] for i in range(40)]
        expected = (home, away, sum(both[i][j] for i in range(40) for j in range(i)), sum(both[i][i] for i in range(40)),
                    sum(both[i][j] for j in range(40) for i in range(j)))
        r = found[f"x{i}"]
        assert (r.home_goals, r.away_goals, r.home_win, r.draw, r.away_win) == pytest.approx(expected, abs=1e-6)
    none = forecast.fixture_forecast(records(spark, [match("z", 1, "1", "2", None)])).first()
    assert (none.home_goals, none.away_goals) == (1.0, 1.0) and none.home_win + none.draw + none.away_win == pytest.approx(1)


def test_squads_are_appended_to_the_stored_csv(spark, tmp_path):
    path = f"{tmp_path}/players"
    odd = [None, "", " outer ", 'a "quoted", b', "back\\slash\\", "line\nbreak", "car\rriage\r\n", "é", "#x", '"', "\\N"]
    rows = [("1", v, odd[-i], None, v, "") for i, v in enumerate(odd)]
    columns = schemas.SQUAD_ROWS.fieldNames()
    first = spark.createDataFrame(rows[:5], schemas.SQUAD_ROWS)
    assert jobs.append_squads(spark, path, [first]).count() == 5
    before = {p.name: p.read_bytes() for p in (tmp_path / "players").glob("part-*")}
    rest = spark.createDataFrame(rows[5:], schemas.SQUAD_ROWS)
    batches = [rest.select(*columns[::-1]), rest.limit(0), first]
    found = jobs.append_squads(spark, path, batches)
    assert sorted(map(repr, (tuple(r) for r in found.collect()))) == sorted(map(repr, rows + rows[:5]))
    assert all((tmp_path / "players" / name).read_bytes() == data for name, data in before.items())


def test_points_dropped_and_gained(spark):
    # (number of home goals, minutes): A leads and is beaten by B, B comes back to draw with C, D and A stay without goals.
    current = records(spark, [
        match("1", 1, "A", "B", "1 - 2", goals=[("x", "45'"), ("y", "46'"), ("y", "45+2'")]),
        match("2", 1, "B", "C", "1 - 1", goals=[("x", "90+1'"), ("y", "90'")]),
        match("3", 1, "D", "A", "0 - 0"),
        match("4", 1, "C", "A", "1 - 1", goals=[("x", None), ("y", "HT")]),  # no minutes: the order of the list
        match("5", 2, "A", "B", "2 - 0", goals=[("x", "1'")]),  # a goal is missing
        match("6", 2, "A", "A", "1 - 0", goals=[("x", "1'")]), match("7", 2, "A", None, "1 - 0", goals=[("x", "1'")]), match("8", 2, "A", "B", "15:00")])
    matches = comebacks.told_matches(current)
    goals = comebacks.running_scores(matches)
    assert [tuple(r) for r in goals.where("match_id = 1").sort("number").select("minute", "team_id", "home_score", "away_score").collect()] == [
        ("45'", "A", 1, 0), ("45+2'", "B", 1, 1), ("46'", "B", 1, 2)]
    assert sorted(tuple(r) for r in comebacks.comeback_table(matches, goals).collect()) == [
        ("A", 3, 1, 3, 2, 1), ("B", 2, 1, 0, 2, 4), ("C", 2, 2, 4, 0, 0), ("D", 1, 0, 0, 0, 0)]


def test_questions_by_form(spark):
    teams = spark.createDataFrame([("1", "Old Town", None, None), ("2", "Old Town FC", None, None), ("3", "Moor", None, None)], schemas.TEAM_PROFILES)
    players = listed(spark, ("a", "Ada Moor"), ("b", "Moor"), ("c", "Town FC Ada"), ("d", None))
    asked = ["Compare  Old Town FC and Ada Moor", "compare OLD TOWN and \u00c1da Moor ", "Moor?", "Moors and old townfc", " ", "Old Town FC Ada Moor!"]
    turns = [(c, t, "user", text) for c, t, text in [(1, 1, asked[0]), (1, 1, asked[0]), (1, 3, asked[1]), (2, 1, asked[1]), *((3, i, q) for i, q in enumerate(asked[2:]))]]
    turns += [(4, 1, "assistant", "Moor?"), (4, 2, "user", None)]
    found = subjects.question_forms(spark.createDataFrame(turns, schemas.CHAT_TURNS), teams, players)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("", 1, 1), ("compare {club} and {player}", 3, 2), ("moors and old townfc", 1, 1), ("{club} {player}!", 1, 1), ("{club}?", 1, 1)]


def test_a_round_of_the_fit_sends_no_strengths_through_the_driver(spark):
    results = spark.createDataFrame([("1", "a", "b", "2 - 1"), ("2", "b", "a", "0 - 0")], "id string, home string, away string, score string")
    sides = forecast.scored_sides(results)
    moved = forecast._moved(forecast._strengths(sides, 0.75), sides, np.zeros(2 * forecast.MEMORY + 1))
    assert moved.count() == 4
    assert "Broadcast" not in moved._jdf.queryExecution().executedPlan().toString()
