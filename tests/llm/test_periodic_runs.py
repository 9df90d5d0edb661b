"""Periodic runs against a plain search over all periods."""

from __future__ import annotations

import random

from orderpay.llm.periodic_runs import without_periodic_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by trying all periods at all places."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(24, 3 * period) and (start, length) not in found:
                found[start, length] = period
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def plain_text(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts() -> list[str]:
    """Texts made up for the test: noise of few words with passages repeated between one and nine times."""
    draw = random.Random(3)
    texts = []
    for case in range(150):
        words: list[str] = []
        while len(words) < draw.choice([10, 60, 400, 2500]):
            alphabet = ["a", "b", "c"] if case % 2 else [f"w{k}" for k in range(200)]
            part = draw.choices(alphabet, k=draw.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 40, 130]))
            whole = part * draw.choice([1, 1, 2, 3, 4, 9])
            words += whole + part[: draw.randrange(len(part))]
        texts.append(draw.choice([" ", "\n", "  \t"]).join(words))
    return texts


def test_runs_equal_a_plain_search(spark):
    texts = [None, "", " \n", "same " * 23, "same " * 24, "  x " * 30, "x" * 100_000, "long line " * 30_000, *made_up_texts()]
    docs = spark.createDataFrame([(k, t, "other", "other") for k, t in enumerate(texts)], "doc_id long, text string, runs string, period string")
    found = {r.doc_id: r for r in without_periodic_runs(docs.repartition(5)).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 60_000, 2)] if k == 7 else plain_runs(words)
        assert [tuple(r) for r in found[k].runs] == runs, (k, text)
        assert found[k].text == plain_text(words, runs)


def test_long_periods_cross_many_tiles(spark):
    draw = random.Random(8)
    part = [f"w{draw.randrange(9999)}" for _ in range(7001)]
    lead = [f"v{k}" for k in range(1234)]
    docs = spark.createDataFrame([(1, " ".join(lead + part * 5 + part[:17] + ["end"]))], "doc_id long, text string")
    (row,) = without_periodic_runs(docs).collect()
    assert [tuple(r) for r in row.runs] == [(1234, 5 * 7001 + 17, 7001)]
    assert row.text == " ".join([*lead, *part, "end"])


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a b " * 20), (1, "a b " * 20), (1, "c " * 30), (None, "a b " * 20), (None, "plain")]
    found = without_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.text, len(r.runs)) for r in found) == [
        ("1", "a b", 1), ("1", "a b", 1), ("1", "c", 1), ("None", "a b", 1), ("None", "plain", 0)
    ]
    assert without_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
