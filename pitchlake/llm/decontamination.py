"""Which documents hold passages of a benchmark, by a positional inverted index.

Every passage is a run of ``window`` words of a benchmark item. The corpus is
indexed by position for the two rarest words of each passage. Each position
minus the word's offset in the passage is a place where the passage may start;
where the two lists agree, the words around are compared. All of it is
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.common import checkpointed, col, lower_ascii, sent_if_small

#: ASCII other than digits and letters, once A-Z are in lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def passages(items: DataFrame, window: int, item_id: str, text: str) -> DataFrame:
    """(passage, words, items): the distinct runs of ``window`` words; a shorter item is one run."""
    runs = items.select(col(item_id).cast("string").alias("item"), words(col(text)).alias("w")).where(
        F.size("w") > 0).select("item", F.explode(F.transform(
            F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1))),
            lambda i: F.slice("w", i, window))).alias("words"))
    return runs.groupBy("words").agg(F.collect_set("item").alias("items")).withColumn("passage", F.monotonically_increasing_id())


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 0, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The documents with a ``row`` number and ``n_words``, and the passages found in them.

    The second table has ``row``, ``start`` (word, from 0), ``length``,
    ``items`` and ``exact``. With ``slack`` above 0 it also has the places
    where the two rarest words of a passage are at most so many words nearer or
    farther than in the passage but the words around differ, with ``exact`` false.
    """
    runs = checkpointed(passages(items, window, item_id, item_text))
    vocabulary = runs.select(F.explode("words").alias("word")).distinct()
    rows = docs.withColumn("_words", words(col(text)))
    size = vocabulary.count()
    counts = rows.select(F.explode("_words").alias("word")).join(sent_if_small(vocabulary, size), "word", "left_semi").groupBy("word").count()
    by_word = runs.select("passage", F.posexplode("words").alias("offset", "word")).join(counts, "word", "left").fillna({"count": 0})
    rarest = Window.partitionBy("passage").orderBy("count", "word", "offset")
    anchors = checkpointed(by_word.withColumn("rank", F.row_number().over(rarest)).where("rank <= 2")
                           .select("word", "passage", "offset", "rank"))
    # Word 0 of each document is always there, so that the index also has the documents without anchors.
    wanted = anchors.groupBy("word").agg((F.min("rank") == 1).alias("around"))
    index = rows.withColumn("row", F.monotonically_increasing_id()).select(
        *[col(c) for c in docs.columns if c != text], "row", F.size("_words").alias("n_words"), "_words",
        F.posexplode_outer("_words").alias("position", "word"))
    near = F.slice("_words", F.greatest(F.col("position") - window + 2, F.lit(1)), 2 * window - 1)
    index = checkpointed(index.join(sent_if_small(wanted, size), "word", "left").where("around is not null or coalesce(position, 0) = 0").withColumn(
        "near", F.when(F.col("around"), near)).drop("_words"))
    postings = index.where("around is not null").select("row", "position", "word", "near").join(anchors, "word")
    starts = postings.withColumn("start", F.col("position") - F.col("offset"))
    first = starts.where("rank = 1").select("row", "passage", "start", "position", "near")
    # Each second word offers the starts within reach, so that no pairs of places are formed.
    reach = F.explode(F.sequence(F.col("start") - slack, F.col("start") + slack))
    second = starts.where("rank = 2").select("row", "passage", F.col("start").alias("own"), reach.alias("start")).groupBy(
        "row", "passage", "start").agg(F.max(F.col("own") == F.col("start")).alias("agree"))
    single = first.join(runs.where(F.size("words") == 1).select("passage"), "passage", "left_semi")
    placed = first.join(second, ["row", "passage", "start"]).unionByName(single.withColumn("agree", F.lit(True)))
    begin = F.col("start") - F.greatest(F.col("position") - window + 1, F.lit(0)) + 1
    same = F.when((F.col("start") >= 0), F.slice("near", F.greatest(begin, F.lit(1)), F.size("words")) == F.col("words"))
    found = placed.join(runs, "passage").select(
        "row", F.greatest("start", F.lit(0)).alias("start"), F.size("words").alias("length"), "items",
        (F.col("agree") & F.coalesce(same, F.lit(False))).alias("exact"))
    found = found if slack else found.where("exact")
    return index.where("coalesce(position, 0) = 0").drop("position", "word", "around", "near"), found


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 0, id_column: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per row: its id, ``n_words``, ``n_hit`` (words inside passages), ``items`` (sorted ids), ``near_items`` and ``contaminated``.

    ``near_items`` are the other items of which a passage is found only nearly,
    as ``slack`` allows; they don't count as contamination.
    Null texts have no words; items without words match nothing; repeated rows
    are judged each. An empty benchmark finds nothing.
    """
    docs = docs.select(col(id_column).alias("id"), col(text).alias("text"))
    rows, found = find_passages(docs, items, window, slack, item_id=item_id, item_text=item_text)
    # Passages that overlap or touch form spans; their lengths add up to the words hit.
    before = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    new = F.greatest(end - F.greatest(F.coalesce(F.max(F.when(F.col("exact"), end)).over(before), F.lit(0)), "start"), F.lit(0))
    named = lambda which: F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(which, F.col("items"))))))
    hits = found.withColumn("new", F.when(F.col("exact"), new)).groupBy("row").agg(
        F.sum("new").alias("n_hit"), named(F.col("exact")).alias("items"), named(~F.col("exact")).alias("near"))
    return rows.join(hits, "row", "left").select(
        F.col("id").alias(id_column), F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce(F.array_except("near", "items"), F.array().cast("array<string>")).alias("near_items"), F.col("n_hit").isNotNull().alias("contaminated"))
