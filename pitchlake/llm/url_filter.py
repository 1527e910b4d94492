"""Verdicts on page addresses: rules first, a model trained from the ruled addresses for the rest.

The model is a set of gradient-boosted trees over lexical features of the
address alone: length, depth, share of digits, entropy of its characters,
number of parameters, and how often addresses of the same suffix are blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.common import checkpointed, col, lower_ascii

FEATURES = ["length", "host_length", "host_labels", "depth", "digit_ratio", "entropy", "n_parameters", "n_hyphens",
            "secure", "suffix_rate", "suffix_weight"]
#: Strength of the overall rate in the rate of a rare suffix, in addresses.
SMOOTHING = 20.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both are empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return lower_ascii(host), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and start of the path, such as ``net/es/``) that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """The features that need no other address."""
    url = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    counts = F.transform(F.array_distinct(F.split(url, "")), lambda c: F.length(url) - F.length(F.replace(url, c, F.lit(""))))
    entropy = F.aggregate(F.filter(counts, lambda n: n > 0), F.lit(0.0), lambda total, n: total - n / size * F.log2(n / size))
    count = lambda text, pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return {
        "length": F.length(url), "host_length": F.length(host), "host_labels": F.size(F.split(host, r"\.")),
        "depth": F.size(F.filter(F.split(path, "/"), lambda part: part != "")),
        "digit_ratio": count(url, "[0-9]") / size, "entropy": entropy,
        "n_parameters": F.size(F.filter(F.split(query, "&"), lambda part: part != "")),
        "n_hyphens": count(host, "-"), "secure": url.startswith("https:").cast("int")}


def judge_urls(pages: DataFrame, rules: dict[str, str], id_column: str = "page_id", url: str = "url",
               max_labelled: int = 50_000, trees: int = 10, depth: int = 4) -> DataFrame:
    """Per row: its id, ``host``, ``path``, ``rule``, ``score`` (chance of block) and ``verdict`` (allow or block).

    ``rules`` maps a host with the start of a path to its verdict; a rule
    holds for all subdomains, and the longest one that fits wins. Addresses
    with a rule are the labelled ones: the suffix rates come from all of
    them, and the trees from the ``max_labelled`` with the smallest hashes.
    Without labelled addresses of both kinds, the score is the share of
    blocked ones, or 0. Null addresses have an empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select(col(id_column).alias("id"), col(url).alias("url")).select("id", "url", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "block"]).cast("double")
    rows = rows.withColumns({"label": blocked, "suffix": F.element_at(F.split("host", r"\."), -1),
                             **lexical_features(F.col("url"), F.col("host"), F.col("path"))})
    known = rows.where("label is not null").groupBy("suffix").agg(F.count("*").alias("n"), F.sum("label").alias("n_blocked"))
    known = checkpointed(known)
    n, n_blocked = known.agg(F.sum("n"), F.sum("n_blocked")).first()
    rate = n_blocked / n if n else 0.0
    stats = known.select("suffix", F.col("n").cast("double").alias("suffix_weight"),
                         ((F.col("n_blocked") + SMOOTHING * rate) / (F.col("n") + SMOOTHING)).alias("suffix_rate"))
    rows = rows.join(stats, "suffix", "left").fillna({"suffix_weight": 0.0, "suffix_rate": rate})
    if 0 < rate < 1:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        labelled = rows.where("label is not null").orderBy(F.xxhash64("url"), "id").limit(max_labelled)
        labelled = checkpointed(labelled.select("label", *FEATURES))
        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1).fit(vectors.transform(labelled))
        rows = model.transform(vectors.transform(rows)).withColumn("score", vector_to_array("probability")[1])
    else:
        rows = rows.withColumn("score", F.lit(rate))
    judged = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    by_rule = F.when(F.col("label") == 1, "block").when(F.col("label") == 0, "allow")
    return rows.select(F.col("id").alias(id_column), "host", "path", "rule", "score", F.coalesce(by_rule, judged).alias("verdict"))
