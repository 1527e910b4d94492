"""Clubs and players named in chat questions.

A question is cut into words and single signs. Every run of as many pieces as some
name has is looked up among the names, so questions and names meet in one
join on equal text, whatever their numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.names import folded

#: A word (letters and digits), or one other sign.
PIECES = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]"
IS_WORD = r"^[\p{L}\p{Nd}]"


def subject_names(teams: DataFrame, listings: DataFrame) -> DataFrame:
    """(kind, subject_id, name, pieces): the distinct names of clubs and players as ``folded`` gives them."""
    clubs = teams.select(F.lit("club").alias("kind"), F.col("team_id").alias("subject_id"), "name")
    players = listings.select(F.lit("player").alias("kind"), F.col("player_id").alias("subject_id"), "name")
    names = clubs.unionByName(players).distinct().withColumn("name", folded(F.col("name"))).where("name is not null").distinct()
    return names.withColumn("pieces", F.size(F.regexp_extract_all("name", F.lit(PIECES), F.lit(0))))


def _questions(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, p): every user turn once, as the pieces of its folded text."""
    asked = turns.where("role = 'user' and text is not null").select("conv_id", "turn", "text").dropDuplicates(["conv_id", "turn"])
    return asked.select("conv_id", "turn", F.regexp_extract_all(F.coalesce(folded(F.col("text")), F.lit("")), F.lit(PIECES), F.lit(0)).alias("p"))


def _possible_names(names: DataFrame) -> Column:
    """Of the pieces ``p`` of a question, every run that can be a name: where it starts, its pieces ``n`` and its text."""
    lengths = sorted(r[0] for r in names.select("pieces").distinct().collect()) or [1]  # one number for each length of a name
    word = lambda piece: F.coalesce(piece.rlike(IS_WORD), F.lit(False))

    def run(at, n):
        apart = ~word(F.get("p", at - 1)) & ~word(F.get("p", at + n))  # words are never neighbours, but a name can start with a sign
        text = F.array_join(F.slice("p", at + 1, n), "")
        return F.when((F.get("p", at) != " ") & (at + n <= F.size("p")) & apart, F.struct(at.alias("at"), n.alias("n"), text.alias("name")))

    sizes = F.array(*map(F.lit, lengths))
    return F.array_compact(F.flatten(F.transform("p", lambda _, at: F.transform(sizes, lambda n: run(at, n)))))


def question_subjects(turns: DataFrame, teams: DataFrame, listings: DataFrame) -> DataFrame:
    """One row per user turn and club or player whose name it holds, with no letter or digit right beside the name.

    Accents, case and spacing don't matter. Names inside longer names count,
    and so do all subjects that share a name.
    """
    names = subject_names(teams, listings)
    texts = F.array_distinct(F.transform(_possible_names(names), lambda r: r["name"]))
    found = _questions(turns).select("conv_id", "turn", F.explode(texts).alias("name"))
    return found.join(names, "name").select("conv_id", "turn", "kind", "subject_id").distinct()


def question_forms(turns: DataFrame, teams: DataFrame, listings: DataFrame) -> DataFrame:
    """Questions counted by their form: the folded text with {club} or {player} for every name.

    From left to right, the longest name at a place counts, and reading goes on after it. A name that
    a club and a player share is a club's.
    """
    names = subject_names(teams, listings)
    questions = _questions(turns)
    runs = questions.select("conv_id", "turn", F.inline(_possible_names(names)))
    # Sorted, the longest name at a place comes first, and a club before a player.
    name = F.struct("at", (-F.col("n")).alias("minus_n"), "kind")
    found = runs.join(names.select("name", "kind").distinct(), "name").groupBy("conv_id", "turn").agg(F.array_sort(F.collect_list(name)).alias("names"))

    def replaced(done: Column, name: Column) -> Column:
        between = F.array_join(F.slice("p", done["next"] + 1, name["at"] - done["next"]), "")
        text = F.concat(done["text"], between, F.lit("{"), name["kind"], F.lit("}"))
        after = F.struct((name["at"] - name["minus_n"]).alias("next"), text.alias("text"))
        return F.when(name["at"] >= done["next"], after).otherwise(done)

    start = F.struct(F.lit(0).alias("next"), F.lit("").alias("text"))
    rest = lambda done: F.concat(done["text"], F.array_join(F.slice("p", done["next"] + 1, F.size("p")), ""))
    form = F.aggregate(F.coalesce("names", F.array()), start, replaced, rest)
    return questions.join(found, ["conv_id", "turn"], "left").select(form.alias("form"), "conv_id").groupBy("form").agg(
        F.count("*").alias("questions"), F.count_distinct("conv_id").alias("conversations"))
