"""The corpus operators against plain Python on small tables made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

from pitchlake.llm import (
    decontamination, jaccard_join, line_dedup, mixing, repeated_text, repetition, sharding, token_counts, toxicity, url_filter)
from pitchlake.llm.common import attach
from tests.llm import brute

SCHEMA = "doc_id long, text string, source string, `n.chars` int, id string"  # names that clash with inner ones


def made_up_texts() -> dict:
    """Near copies, shared passages, repeated lines, and odd texts; all made up from random syllables."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices(["an", "Er", "tio", "é", "ß", "lo", "9"], k=rng.randint(1, 4))) for _ in range(400)]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    shared, base = " ".join(words(30)), words(120)
    texts = [None, "", " \n\t ", "one", "One", "a b c d", "a b c d e", "x " * 300, "ab" * 400, shared]
    for k in range(25):
        near = list(base)
        for _ in range(k % 8):
            near[rng.randrange(len(near))] = rng.choice(vocabulary)
        texts.append(" ".join(near))
        texts.append(" ".join(words(rng.randint(3, 60))) + "\n" + shared + "\n" + " ".join(words(20)))
    texts += [texts[10], texts[11], " ".join(words(5000))]
    return dict(enumerate(texts, 1))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else "big" if i % 3 else f"s{i % 4}", i, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_similar_documents(docs, none, texts):
    sets = {i: brute.shingles(t) for i, t in texts.items()}
    smallest = brute.components(sets)
    assert by_id(jaccard_join.similar_classes(docs), "n_shingles", "component_id") == {i: (len(sets[i]), smallest[i]) for i in texts}
    assert jaccard_join.similar_classes(none).count() == 0


def test_near_duplicate_lines(docs, none, texts):
    found = line_dedup.repeated_lines(docs).collect()
    assert {(r.doc_id, r.line_number) for r in found} == brute.near_lines(texts)
    assert len(found) == len(brute.near_lines(texts))
    assert line_dedup.repeated_lines(none).count() == 0


def test_token_counts(docs, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = [" a  b", "a b ", "x ▁ y", "<s> a</s>", "a　b", "\n\n a", "  ", "ﬁ é"]
    assert token_counts.count_tokens(odd, path) == [len(model.encode(t)) for t in odd]
    expected = {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in texts.items()}
    assert by_id(token_counts.token_counts(docs, path), "n_bytes", "n_tokens") == expected


def test_contamination(spark, docs, none, texts):
    items = {"b": texts[10], "a": "one", "c": "", "d": None, "e": " ".join((texts[11] or "").split()[5:22])}
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = decontamination.contamination(docs, table).withColumn("digest", F.sha2(F.array_join("items", ",").cast("binary"), 256))
    found = found.withColumn("n_items", F.size("items"))
    assert by_id(found, "n_words", "n_hit", "n_items", "digest") == brute.passages(texts, items)
    exact = ("doc_id", "n_words", "n_hit", "items", "contaminated")
    with_near = decontamination.contamination(docs, table, slack=2)
    assert by_id(with_near, *exact) == by_id(found, *exact)
    assert decontamination.contamination(none, table).count() == 0
    assert decontamination.contamination(docs, table.limit(0)).where("contaminated").count() == 0


def test_contamination_finds_changed_passages_nearby(spark):
    common = [f"c{i}" for i in range(8)]
    passage = ["rare", *common, "scarce"]
    texts = [passage, [*passage[:4], "other", *passage[5:]], [*passage[:4], "more", *passage[4:]], [*passage[:4], *["far"] * 5, *passage[4:]],
             common[::-1] * 9, ["rare"]]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([("a", " ".join(passage))], "item_id string, text string")
    found = by_id(decontamination.contamination(table, items, slack=2), "n_hit", "items", "near_items", "contaminated")
    clean, near = (0, [], [], False), (0, [], ["a"], False)
    assert found == {0: (10, ["a"], [], True), 1: near, 2: near, 3: clean, 4: clean, 5: clean}


def test_repetition_rules(docs, texts):
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert by_id(repetition.repetition_rules(docs), *columns) == {i: brute.repetition(t) for i, t in texts.items()}


def test_repeated_passages(docs, none, texts):
    columns = ("n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert by_id(repeated_text.without_repeats(docs), *columns) == brute.repeated_bytes(texts)
    assert repeated_text.without_repeats(none).count() == 0


def test_pattern_keeps_every_source_within_one_block():
    for weights in ([1], [5, 3, 2], [900, 50, 30, 19, 1], [7] * 9, [1, 1, 1, 97]):
        places = mixing.pattern(weights)
        period = sum(weights)
        assert sorted(p for own in places for p in own) == list(range(period))
        for w, own in zip(weights, places, strict=True):
            assert all(j * period < (p + 1) * w + w and p * w >= j * period - w + 1 and abs((j + 1) * period - (p + 1) * w) < period
                       for j, p in enumerate(own))


def test_mixing_places_every_row(docs, none, texts):
    rows = mixing.mix_sources(docs, block_rows=2).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    blocks = {(r.source, r.block): r.slot for r in rows}
    assert sorted(blocks.values()) == list(range(len(blocks)))
    assert mixing.mix_sources(none).count() == 0


@pytest.mark.parametrize("given", [False, True])
def test_mixing_with_more_sources_than_the_driver_schedules(spark, given):
    rows = {"big": 900, "mid": 400, None: 16} | {f"host{i}": 4 for i in range(40)}  # square roots: 30, 20, 4 and 40 times 2
    weights = {s: int(n**0.5) for s, n in rows.items()} if given else None
    sources = [s for s, n in rows.items() for _ in range(n)]
    table = spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")
    found = mixing.mix_sources(table, weights, block_rows=2, max_sources=10).collect()
    assert sorted((r.doc_id, r.source) for r in found) == list(enumerate(sources))
    assert len({(r.slot, r.place) for r in found}) == len(found)
    first = [r.source for r in sorted(found, key=lambda r: (r.slot, r.place))][:134]  # as many rows as the weights add up to
    assert abs(first.count("big") - 30) <= 2 and abs(first.count("mid") - 20) <= 2
    assert {first.count(f"host{i}") for i in range(40)} <= {1, 2, 3}


def test_shards_hold_the_mixture(docs, none, texts):
    rows = sharding.assign_shards(docs, shards=4).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    source = {r.doc_id: r.source for r in docs.collect()}
    for s in range(4):
        own = [r for r in rows if r.shard == s]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(len(own) - len(texts) / 4) < 1
        assert abs(sum(source[r.doc_id] == "big" for r in own) - sum(v == "big" for v in source.values()) / 4) < 2
    assert sharding.assign_shards(none, shards=4).count() == 0


@pytest.fixture(scope="module")
def rated(spark):
    rng = random.Random(2)
    plain = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(1500):  # made-up words; "bad" ones stand for abuse
        toxic = i % 5 == 0
        rows.append((i, " ".join(rng.choices(plain, k=40) + (rng.choices(["badone", "badtwo", "badthree"], k=2) if toxic else [])), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_on_held_out_texts(rated):
    model = toxicity.train(rated.drop("toxic"), rated.where("doc_id % 3 = 0").select("doc_id", "toxic"))
    scored = rated.where("doc_id % 3 > 0").withColumn("score", toxicity.toxicity_score(model, F.col("text"))).collect()
    assert sum((r.score >= 0.7) == bool(r.toxic) for r in scored) >= 0.97 * len(scored)


def test_toxicity_when_every_text_has_a_label(rated):
    model = toxicity.train(rated.drop("toxic"), rated.select("doc_id", "toxic"))
    scored = rated.withColumn("score", toxicity.toxicity_score(model, F.col("text"))).collect()
    assert sum((r.score >= 0.7) == bool(r.toxic) for r in scored) >= 0.97 * len(scored)


def test_url_rules_and_verdicts(spark):
    urls = [None, "", "no scheme", "http://A.Example.com/en/1?x=/", "https://www.example.com/en/2", "http://x.net/es/3#a", "http://x.net"]
    urls += [f"http://h{i}.{'com' if i % 2 else 'net'}/{'en' if i % 2 else 'es'}/{i}" for i in range(40)] + ["http://x.org/p"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    found = {r.page_id: r for r in url_filter.judge_urls(pages, rules, trees=2).collect()}
    assert len(found) == len(urls) and {r.verdict for r in found.values()} == {"allow", "block"}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(7)] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.example.com", "/en/1", "example.com/en/"),
        ("www.example.com", "/en/2", "www.example.com/en/"), ("x.net", "/es/3", "net/es/"), ("x.net", "", None)]
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_attach_gives_repeated_ids_one_row_each(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    found = spark.createDataFrame([(1, 10), (1, 11), (None, 12)], "doc_id long, shard int")
    assert sorted(r.shard for r in attach(docs, found, "doc_id").collect()) == [10, 11, 12]
