"""Operators that must find exactly what a plain loop finds. All texts and URLs are made up for the tests."""

import hashlib
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderpay.llm import decontaminate, edit_fingerprint, near_groups, order_minhash, repeats, suffix_array, url_filter
from orderpay.llm.alignment import aligned_similarity, word_hashes

RANDOM = random.Random(4)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(2, 7))) for _ in range(900)]


def prose(words):
    return " ".join(RANDOM.choices(WORDS, k=words))


RULES = [("allow", "org", "/"), ("block", "b.org", "/es/"), ("block", "b.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def plain_verdict(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, rest = rest[:end].lower(), rest[end:]
        path = rest[: min((rest.find(c) for c in "?#" if c in rest), default=len(rest))]
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_rules_match_a_plain_loop(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://A.B.ORG/en/17?x=/es/", "https://b.org/es/1#a", "https://b.org?q=://c.com/de/",
            "ftp://xb.org/es/", "http://org/", "http://com/de/", "http://com/de", "http://.com/fr/", "x://a.com/fr/://b.org/es/"]
    urls += [f"http://{h}{p}" for h in ("a.b.org", "b.org", "c.org", "m.com", "net") for p in ("/", "/es/a", "/en/1", "/en/2", "/fr/x", "/de/y")]
    pages = spark.createDataFrame([(n, u) for n, u in enumerate([*urls, urls[4]])] + [(None, urls[5])], "page_id long, url string")
    got = url_filter.judge_urls(pages, RULES).join(pages, "page_id").collect()
    assert len(got) == len(urls) + 1
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(r.url), r.url
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_cascade_lists_exactly_the_listed_keys(spark):
    keys = spark.range(30_000).select(F.xxhash64("id").alias("key"))
    cascade = url_filter.build_cascade(keys.limit(700), keys)
    assert len(cascade) > 2
    listed = {r.key for r in keys.limit(700).collect()}
    every = np.array([r.key for r in keys.collect()])
    assert {k for k, m in zip(every.tolist(), url_filter.members(cascade, every), strict=True) if m} == listed


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_suffix_array_equals_sorted_suffixes(letters):
    for size in range(40):
        text = [*RANDOM.choices(range(1, letters + 1), k=size), 0]
        data = np.array(text, np.uint16)
        hashes = suffix_array.Hashes(data)
        order = suffix_array.suffix_array(data, 100, hashes)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = suffix_array.repeats_before(order, hashes, 3)
        for one, other in zip(order, order[1:], strict=False):
            assert shared[other] == (len(text) - max(one, other) >= 3 and text[one : one + 3] == text[other : other + 3])


def test_repeated_bytes_match_a_plain_loop(documents):
    passage, other = prose(60), prose(400)
    texts = [prose(30), passage, f"{prose(9)} {passage}", f"{passage} {passage}", "é" * 130, "é" * 49, "é" * 50, None, "", "a" * 500, other, other,
             other[:900] + "X" + other[900:], other[400:] + other[:700], passage[3:105], passage[:99], "\0" * 120]
    rows = list(enumerate(texts)) + [(None, passage)]
    seen = {}
    order = sorted(rows, key=lambda r: (r[0] is None, r[0]))
    for place, (_, text) in enumerate(order):
        data = (text or "").encode()
        for i in range(len(data) - 99):
            seen.setdefault(data[i : i + 100], (place, i))
    want = {}
    for place, (doc_id, text) in enumerate(order):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if seen[data[i : i + 100]] < (place, i):
                gone[i : i + 100] = b"\1" * 100
        left = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        want[doc_id] = (len(data), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), hashlib.sha256(left).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.remove_repeats(documents(rows)).collect()}
    assert got == want
    assert repeats.remove_repeats(documents(rows).limit(0)).count() == 0


def test_long_texts_are_cut_without_losing_strings(documents, monkeypatch):
    text = prose(3000)
    whole = repeats.segments([text.encode()])
    monkeypatch.setattr(repeats, "BYTES_AT_ONCE", 1000)
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "version": pa.array([1], pa.int32()), "text": [text]})
    parts = pa.Table.from_batches(repeats.text_segments(iter([batch]))).to_pandas()
    covered = {s for start, size in zip(parts["start"], parts["size"], strict=True) for s in range(start, start + size - 99)}
    assert covered == set(range(len(text) - 99)) and set(parts["anchor"]) == set(whole["anchor"])


def near_copy(text, edits):
    words = text.split()
    for at in RANDOM.sample(range(len(words)), edits):
        words[at] = "changed"
    return " ".join(words)


@pytest.mark.parametrize("find,edits", [(order_minhash.near_duplicates, 4), (edit_fingerprint.near_duplicates, 1)])
def test_near_copies_form_classes(documents, find, edits):
    base = [prose(300) for _ in range(30)]
    rows = [(k, t) for k, t in enumerate(base)] + [(100 + k, near_copy(t, 1 + k % edits)) for k, t in enumerate(base)]
    rows += [(200, base[0]), (200, base[0]), (None, base[1]), (300, None), (301, ""), (302, "one two"), (303, "One, two!"), (304, "&&& ***")]
    got = {}
    for r in find(documents(rows)).collect():
        got.setdefault(r.doc_id, set()).add(r.class_id)
    assert all(got[100 + k] == got[k] for k in range(30))
    assert got[200] == {0} and got[300] == got[301] == {300} and got[304] == {304}
    assert len({min(got[k]) for k in range(30)}) == 30


def test_texts_that_their_centre_refuses_are_compared_with_each_other(documents, monkeypatch):
    monkeypatch.setattr(near_groups, "TILE", 3)
    base = [prose(100) for _ in range(6)]
    rows = [(k, t) for k, t in enumerate(base)] + [(10 * c + k, near_copy(t, 3)) for k, t in enumerate(base) for c in (1, 2)]
    # All texts share one key, so at most one of the six families holds the centre.
    keyed = near_groups.text_keys(documents(rows)).select(
        "doc_id", "text_hash", F.array(F.lit(7)).alias("keys"), near_groups.word_counts("text").alias("size")
    )
    got = {r.doc_id: r.class_id for r in near_groups.near_groups(documents(rows), keyed).collect()}
    assert got == {k: k % 10 for k, _ in rows}


def test_a_family_of_copies_is_linked_without_comparing_all_its_pairs(monkeypatch):
    compared = []
    monkeypatch.setattr(near_groups, "aligned_similarity", lambda a, b: compared.append(1) or aligned_similarity(a, b))
    families = [prose(100), prose(100)]
    texts = np.array([near_copy(t, 3) for t in families for _ in range(40)], object)
    sizes = near_groups.word_counts.func(pd.Series(texts))
    each, keys = np.arange(80), np.array([[7, 9]] * 80)
    for tiles in (each * 0, each % 2):
        compared.clear()
        row = tiles, each, each, keys, sizes["words"].to_numpy(), sizes["counts"].to_numpy(), texts
        links = near_groups.links_between(7, *row)
        assert len(links) == len(compared) == 78 and all((link["a"] < 40) == (link["b"] < 40) for link in links)
        assert near_groups.links_between(9, *row) == []  # they have met at key 7


def test_alignment_respects_order_and_threshold():
    words = prose(200).split()
    text, moved = " ".join(words), " ".join(words[100:] + words[:100])
    one = word_hashes(text)
    assert aligned_similarity(one, one) == 1
    assert aligned_similarity(one, word_hashes(moved)) == 0
    assert 0.95 <= aligned_similarity(one, word_hashes(near_copy(text, 4))) < 1
    assert aligned_similarity(one, word_hashes(near_copy(text, 40))) == 0


def common_words(one, other):
    """Length of the longest common subsequence, cell by cell."""
    row = [0] * (len(other) + 1)
    for a in one:
        above, row = row, [0]
        for k, b in enumerate(other):
            row.append(above[k] + 1 if a == b else max(above[k + 1], row[k]))
    return row[-1]


def edited(words, most):
    words = list(words)
    for _ in range(RANDOM.randint(0, most)):
        at = RANDOM.randrange(len(words))
        words[at : at + RANDOM.randint(0, 1)] = RANDOM.choices(WORDS, k=RANDOM.randint(0, 1))
    return words


def test_all_texts_that_align_well_are_in_one_class(documents):
    """Against the exact alignment of every pair."""
    texts = []
    for _ in range(25):
        words = RANDOM.choices(WORDS[: RANDOM.choice([30, 900])], k=RANDOM.randint(25, 80))
        texts += [words, *(edited(words, 8) for _ in range(3))]
    got = {r.doc_id: r.class_id for r in order_minhash.duplicate_classes(documents([(k, " ".join(t)) for k, t in enumerate(texts)])).collect()}
    alike = []
    for k, one in enumerate(texts):
        for m in range(k):
            common = common_words(one, texts[m])
            similarity = common / (len(one) + len(texts[m]) - common)
            assert abs(aligned_similarity(word_hashes(" ".join(one)), word_hashes(" ".join(texts[m]))) - (similarity if similarity >= 0.8 else 0)) < 0.02
            if similarity >= 0.9:
                alike.append(got[k] == got[m])
            elif k // 4 != m // 4:
                assert got[k] != got[m]
    assert len(alike) > 30 and sum(alike) >= 0.95 * len(alike)


def test_one_document_of_each_class_stays_with_its_columns(documents):
    text = prose(200)
    docs = documents([(3, text), (2, near_copy(text, 1)), (2, near_copy(text, 0) + " end"), (9, prose(50)), (9, None), (None, ""), (5, "x")])
    kept = order_minhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 5, 9]
    assert {(r.row, r.score, r.hash) for r in kept.collect()} == {(7, "s", "h")}
    assert order_minhash.one_of_each(docs.limit(0)).count() == 0


def test_unrelated_documents_with_one_id_or_none_are_no_copies(documents):
    texts = [prose(60) for _ in range(5)]
    docs = documents([(9, texts[0]), (9, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[4]), (4, texts[4])])
    assert sorted(r.text for r in order_minhash.one_of_each(docs).collect()) == sorted(texts)
    classes = order_minhash.duplicate_classes(docs).collect()
    assert len({r.class_id for r in classes}) == 5 and None not in {r.class_id for r in classes}
    assert [r.class_id for r in classes].count(4) == 2


def test_edit_fingerprints_follow_edits(documents):
    rows = [(k, prose(RANDOM.randint(100, 400))) for k in range(40)] + [(50, None), (51, ""), (52, "é"), (60, "same text"), (61, "same text")]
    got = {r.doc_id: r for r in edit_fingerprint.edit_round_trip(documents(rows)).collect()}
    order = sorted(rows, reverse=True)
    for (doc_id, text), (_, following) in zip(order, [*order[1:], order[0]], strict=True):
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert got[doc_id].n_chars == len(text)
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[60].fingerprint == got[61].fingerprint and got[61].near_next == 1
    assert all(got[k].near_edited > got[k].near_next + 0.1 for k in range(1, 40))
    assert edit_fingerprint.edit_round_trip(documents(rows[:1])).first().near_next == 1
    assert edit_fingerprint.edit_round_trip(documents(rows).limit(0)).count() == 0


def test_leaks_are_found_with_other_numbers_and_names(spark, documents):
    asked = "A train leaves the town of Bergen at 9 and travels 120 km before Anna gets off at 9 in the evening. How far is 120 km for Anna if 120 km is far?"
    benchmark = spark.createDataFrame([(1, asked), (2, prose(40)), (3, None), (4, "too short")], "item_id long, text string")
    changed = asked.replace("Bergen", "Turku").replace("120", "75").replace("Anna", "Mikko").replace("9", "7")
    mixed_up = asked.replace("if 120", "if 33")
    docs = documents([(1, f"{prose(30)}. {changed} {prose(30)}"), (2, prose(500)), (3, None), (4, ""), (None, asked), (None, prose(20)), (6, mixed_up)])
    found = {(r.doc_id, r.item_id): r.share for r in decontaminate.leaks(docs, benchmark, 0.0).collect()}
    assert set(found) == {(1, 1), (None, 1), (6, 1)}
    assert found[1, 1] == found[None, 1] == 1 > found[6, 1]
    kept = decontaminate.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.where("doc_id IS NULL OR doc_id < 6").collect()) == ["2", "3", "4", "None"]
    assert decontaminate.without_leaks(docs, benchmark.limit(0)).count() == 7


QUESTIONS = [
    "What is 12 + 35 - 7 + 3 - 2 + 8?",
    "Name the capital city of France",
    "Tom has 5 apples. Maria gives him 3 more. Tom eats 2 of them. How many apples are left?",
]


@pytest.mark.parametrize("few", [0, 1000])
def test_short_questions_many_numbers_and_names_at_the_start(spark, documents, monkeypatch, few):
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", few)
    benchmark = spark.createDataFrame(list(enumerate(QUESTIONS)), "item_id long, text string")
    renamed = QUESTIONS[2].replace("Tom", "Ivan").replace("Maria", "Olga").replace("5", "9").replace("3", "4")
    texts = [*(f"{prose(20)}. {q} {prose(20)}" for q in QUESTIONS), renamed,
             "What is 12 + 35 - 7 + 3 - 2 + 9?", "Name the capital city of Spain", "1 2 3 4 5 6 7 8 9 " * 2000]
    found = {(r.doc_id, r.item_id): r.share for r in decontaminate.leaks(documents(list(enumerate(texts))), benchmark).collect()}
    assert found == {(0, 0): 1, (1, 1): 1, (2, 2): 1, (3, 2): 1}
