"""Stages of the corpus pipeline on small tables made up for the tests."""

import random
from collections import Counter

import corpus_pipeline
from pitchlake.llm import mixing

SCHEMA = "doc_id long, text string, source string"


def test_each_shard_follows_the_target_weights(spark):
    rows = {"a": 6400, "b": 1600, "c": 400}
    sources = [s for s, n in rows.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, f"text {i}", s) for i, s in enumerate(sources)], SCHEMA)
    found = corpus_pipeline.shard(spark, corpus_pipeline.mix(spark, docs, ""), "")
    assert found.columns == ["doc_id", "text", "source", "shard", "slot"]
    placed = found.collect()
    assert sorted(r.doc_id for r in placed) == list(range(len(sources)))
    weights = mixing.smoothed_weights(rows)  # 4 : 2 : 1, while all rows are 16 : 4 : 1
    for number in range(corpus_pipeline.SHARDS):
        own = sorted((r.slot, r.source) for r in placed if r.shard == number)
        assert [slot for slot, _ in own] == list(range(len(sources) // corpus_pipeline.SHARDS))
        assert Counter(s for _, s in own) == {s: n // corpus_pipeline.SHARDS for s, n in rows.items()}
        for end in (35, 70, 140):  # all sources still have rows there
            part = Counter(s for _, s in own[:end])
            assert all(abs(part[s] - end * w / sum(weights.values())) <= 1 for s, w in weights.items())


def test_null_and_shared_ids_lose_no_text(spark, tmp_path):
    texts = {c: " ".join(f"{c}{i}" for i in range(40)) for c in "abcdef"}
    rows = [(1, "a"), (2, "b"), (2, "a"), (2, "c"), (2, "c"), (None, "d"), (None, "e"), (None, "e"), (None, "b"), (3, "f")]
    docs = spark.createDataFrame([(i, texts[c], "s") for i, c in rows] + [(4, "", "s"), (4, "", "s")], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    name = {t: c for c, t in texts.items()} | {"": ""}
    found = lambda df: sorted((str(r.doc_id), name[r.text]) for r in df.collect())
    first = [("1", "a"), ("2", "b"), ("2", "c"), ("3", "f"), ("4", ""), ("None", "d"), ("None", "e")]
    assert kept.columns == docs.columns and found(kept) == first
    # A benchmark item in one text leaves the others with the same id, or without one, in place.
    spark.createDataFrame([(1, texts["c"]), (2, texts["e"])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_contaminated(spark, kept, str(tmp_path))
    left = [x for x in first if x[1] not in ("c", "e")]
    assert clean.columns == docs.columns and found(clean) == left
    mixed = corpus_pipeline.shard(spark, corpus_pipeline.mix(spark, clean, ""), "")
    assert found(mixed) == left


def test_columns_with_the_names_of_added_ones_stay(spark):
    rows = [(i // 2, f"text {i}", "ab"[i % 2], i, i, -1) for i in range(40)]  # ids occur twice
    docs = spark.createDataFrame(rows, SCHEMA + ", mixed_place int, _row int, slot int")
    found = corpus_pipeline.shard(spark, corpus_pipeline.mix(spark, docs, ""), "")
    assert sorted(found.columns) == sorted([*docs.columns, "shard"])
    assert sorted((r.doc_id, r.text, r.mixed_place, r._row) for r in found.collect()) == sorted((i, t, m, n) for i, t, _, m, n, _ in rows)
    assert sorted((r.shard, r.slot) for r in found.collect()) == [(i, s) for i in range(16) for s in range(3 if i < 8 else 2)]


def test_the_whole_pipeline(spark, tmp_path):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(900)]
    text = lambda *more: " ".join(rng.choices(words, k=50) + list(more))
    texts = [text() for _ in range(1200)] + [text("badone", "badtwo") for _ in range(300)]  # made-up words stand for abuse
    texts += [texts[3] + " more", None, ""]
    spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in enumerate(texts)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i >= 1200)) for i in range(0, 1500, 3)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b", texts[5])], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found == set(range(1200)) - {5} | {1501, 1502}
