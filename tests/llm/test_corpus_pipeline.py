"""The whole way from documents to shards on a small corpus. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

DRAW = random.Random(12)
SYLLABLES = {"aa": ["ka", "lo", "mi", "ter"], "bb": ["zu", "rek", "po", "vin"]}


def speech(lang, words):
    return " ".join("".join(DRAW.choices(SYLLABLES[lang], k=DRAW.randint(2, 4))) for _ in range(words))


def test_stages_drop_what_they_should_and_keep_the_rest(spark, scratch_dir):
    asked = speech("aa", 30)
    clean = [(k, speech(lang, 60), lang, f"s{k % 3}") for k, lang in enumerate(["aa", "bb"] * 60)]
    copied = clean[0][1].split()
    copied[7] = "lomi"
    bad = [
        (500, None, "aa", "s0"), (501, "", None, "s1"), (502, "12 + 3", "aa", "s1"),
        (503, clean[1][1], "bb", None), (504, " ".join(copied), "aa", "s2"), (505, f"{speech('aa', 20)} {asked} {speech('aa', 20)}", None, None),
    ]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), 1) for r in clean + bad], "doc_id long, text string, lang string, source string, n_chars long, slot int")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, asked)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    stages = []
    before = docs
    for name, stage in corpus_pipeline.STAGES:
        path = f"{scratch_dir}/{name}"
        stage(spark, before, scratch_dir).write.parquet(path)
        before = spark.read.parquet(path)
        stages.append(before.collect())
    kept = [{r.doc_id for r in rows} for rows in stages]
    every = {r[0] for r in clean}
    assert kept == [every | {503, 504, 505}, every | {505}, every, every, every]
    texts = {r[0]: r[1] for r in clean}
    mixture, sharded = stages[3], stages[4]
    assert all(r.text == texts[r.doc_id] and {"source", "lang", "n_chars", "shard", "slot"} <= set(r.asDict()) for r in sharded)
    assert len(mixture) == len(sharded)
    sizes = [len([r for r in sharded if r.shard == s]) for s in range(24)]
    assert max(sizes) - min(sizes) <= 1
    # Each shard is a part of the mixture, in its order.
    for s in range(24):
        own = sorted((r for r in sharded if r.shard == s), key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(len(own)))
        rest = iter(r.doc_id for r in mixture)
        assert all(r.doc_id in rest for r in own)


def test_no_documents(spark, scratch_dir):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    empty.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []
