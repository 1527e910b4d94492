"""Lines that repeat an earlier line, up to one changed, added or missing word.

A deletion-neighbourhood join: two lines are at most one word apart if they
agree once a word is taken out of one or both. Every such variant of a line
becomes a hashed key, and lines with equal keys meet; the words themselves are
compared afterwards. A running exclusive-or of word hashes gives all variants
of a line in one pass, whatever its length.

Lines one word apart share their first or their last half, so only lines that
share a half with another line get variants. Everything is aggregated by key:
a line meets the earliest line of each key, never all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.common import checkpointed, col


def split_lines(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """(at, line) for every line with a word; ``at`` has the id and the line's number from 0."""
    lines = docs.select(col(id_column).alias("id"), F.posexplode(F.split(col(text), "\n")).alias("number", "line"))
    return lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).select(F.struct("id", "number").alias("at"), "line")


def half_keys(line: Column, n_words: Column) -> Column:
    """Hashes of the line's first and last half, for partners with as many words or one more or less."""

    def keys(size: Column) -> list[Column]:
        half = F.floor(size / 2).cast("int")
        return [F.xxhash64(size, F.lit("first"), F.call_function("substring_index", line, F.lit(" "), half)),
                F.xxhash64(size, F.lit("last"), F.call_function("substring_index", line, F.lit(" "), half - size))]

    return F.array(*keys(n_words), *keys(n_words + 1))


def variants(lines: DataFrame) -> DataFrame:
    """(hash, at, key, full, missing) for ``lines`` of (hash, at, line): each way to take out one word or none.

    ``missing`` is the number of the word taken out, from 1, or 0. Variants
    that replace a word share a key only if they miss the same one.
    """
    words = lines.select("hash", "at", F.posexplode(F.split("line", " ")).alias("i", "word"))
    line = Window.partitionBy("hash").orderBy("i")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("hash")
    here, moved = F.xxhash64("word", "i"), F.xxhash64("word", F.col("i") - 1)
    words = words.select("hash", "at", "i", here.alias("here"), moved.alias("moved")).select(
        "hash", "at", "i", "here", F.bit_xor("here").over(so_far).alias("before"), F.bit_xor("moved").over(so_far).alias("after"),
        F.bit_xor("moved").over(whole).alias("rest"), F.bit_xor("here").over(whole).alias("all"),
        F.count("*").over(whole).alias("n"))
    left = F.col("before").bitwiseXOR(F.col("here")).bitwiseXOR(F.col("after")).bitwiseXOR(F.col("rest"))
    replaced = F.struct(F.xxhash64(left, "n", "i").alias("key"), F.lit(False).alias("full"), (F.col("i") + 1).alias("missing"))
    shorter = F.struct(F.xxhash64(left, F.col("n") - 1, F.lit(-1)).alias("key"), F.lit(False).alias("full"), (F.col("i") + 1).alias("missing"))
    same = F.struct(F.xxhash64("all", "n", F.lit(-1)).alias("key"), F.lit(True).alias("full"), F.lit(0).alias("missing"))
    keys = F.when(F.col("i") == 0, F.array(replaced, shorter, same)).otherwise(F.array(replaced, shorter))
    return words.select("hash", "at", "i", F.inline(keys))


def repeated_lines(docs: DataFrame, min_words: int = 5, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per line that goes: its id, ``line_number``, the earliest such line found, and ``exact``.

    Lines are ordered by id and number (from 0). A line goes if an earlier one
    is equal, or if an earlier one differs by one word at most and both have
    ``min_words`` words (parted by single spaces) or more. Lines are judged
    on the input. Null texts and lines without a word are left alone; rows
    that share an id count as one text. The rest of the columns are not read.
    """
    lines = split_lines(docs, id_column, text)
    n_words = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    places = lines.select(F.xxhash64("line", F.lit(1)).alias("hash"), "at", n_words.cast("int").alias("n_words"), "line")
    places = places.select("hash", "at", F.when(F.col("n_words") >= min_words, half_keys(F.col("line"), F.col("n_words"))).alias("halves"))
    places = checkpointed(places)
    first = places.groupBy("hash").agg(F.min("at").alias("first"))
    equal = places.join(first, "hash").where(F.col("at") > F.col("first")).select("at", "first", F.lit(True).alias("exact"))
    halves = places.where("halves is not null").select("hash", "at", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low < high").select("half")
    some = halves.join(shared, "half", "left_semi").groupBy("hash").agg(F.min("at").alias("at"))
    # Texts of the first copies only.
    near = checkpointed(lines.join(some, "at").select("hash", "at", "line"))
    keyed = variants(near)
    earliest = keyed.groupBy("key").agg(F.min(F.when(F.col("full"), F.struct("at", "hash", "missing"))).alias("full_first"),
                                        F.min(F.when(~F.col("full"), F.struct("at", "hash", "missing"))).alias("cut_first"))
    # A cut line is compared with full ones, or with one cut at the same word; a full line with cut ones.
    other = F.when(F.col("full"), F.col("cut_first")).otherwise(F.coalesce("full_first", "cut_first"))
    pairs = keyed.join(earliest, "key").select("hash", "at", "missing", other.alias("other")).where(
        (F.col("other.at") < F.col("at")) & ((F.col("missing") == F.col("other.missing")) | (F.col("missing") == 0) | (F.col("other.missing") == 0)))
    cut = lambda words, i: F.when(i == 0, words).otherwise(
        F.concat(F.slice(words, 1, F.greatest(i - 1, F.lit(0))), F.slice(words, i + 1, F.size(words))))
    texts = near.select("hash", F.split("line", " ").alias("words"))
    checked = (pairs.join(texts, "hash").select("hash", "missing", "other", F.col("words").alias("own"))
               .join(texts.select(F.col("hash").alias("other_hash"), F.col("words").alias("others")), F.col("other.hash") == F.col("other_hash"))
               .where(cut(F.col("own"), F.col("missing")) == cut(F.col("others"), F.col("other.missing"))))
    like = checked.groupBy("hash").agg(F.min("other.at").alias("first"))
    changed = places.select("hash", "at").join(first, "hash").where(F.col("at") == F.col("first")).select("hash", "at").join(like, "hash")
    found = equal.unionByName(changed.select("at", "first", F.lit(False).alias("exact")))
    return found.select(F.col("at.id").alias(id_column), F.col("at.number").alias("line_number"), F.col("first.id").alias("first_id"),
                        F.col("first.number").alias("first_line_number"), "exact")
