"""URL rules held in a cascade of Bloom filters, exact for every key the corpus can ask about.

A rule is a host with all its subdomains and the start of a path. Every URL
yields the keys a rule for it could have: each suffix of its host with each
start of its path that is as long as some rule's. Those keys, over all URLs,
are the universe. The first filter holds the rules; the keys of the universe
that it lets through by mistake go into a second filter, the rules that the
second holds by mistake into a third, and so on until a level makes no
mistake. The level at which a key is first refused tells whether it is a
rule, so URLs are judged without joining them to the list.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpay.llm.tables import saved

MAX_FILTER_BYTES = 64 << 20


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Spread 64-bit ``keys`` anew for every ``seed``."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Level:
    """One Bloom filter: ``words`` of 64 bits, ``probes`` bits for each key."""

    words: np.ndarray
    probes: int
    depth: int

    def bits(self, keys: np.ndarray) -> np.ndarray:
        """The bits of each key, one row for each probe."""
        total = np.uint64(len(self.words) * 64)
        return np.stack([mixed(keys, 1000 * self.depth + k) % total for k in range(self.probes)])

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Which keys the filter lets through."""
        at = self.bits(keys)
        return ((self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=0)


def members(cascade: list[Level], keys: np.ndarray) -> np.ndarray:
    """Whether each key is listed. A key refused by the 1st, 3rd, ... level is not; by the 2nd, 4th, ..., it is."""
    keys = keys.astype(np.int64).view(np.uint64)
    listed = np.full(len(keys), len(cascade) % 2 == 1)
    left = np.arange(len(keys))
    for level in cascade:
        passed = level.holds(keys[left])
        listed[left[~passed]] = level.depth % 2 == 1
        left = left[passed]
    return listed


def _level(keys: DataFrame, count: int, false_rate: float, depth: int) -> Level:
    """A filter over ``count`` keys. Tasks turn keys into bits, and a grouped OR puts the words together."""
    words = max(1, int(np.ceil(count * -np.log(false_rate) / np.log(2) ** 2 / 64)))
    if words * 8 > MAX_FILTER_BYTES:
        raise ValueError(f"a filter of {words * 8} bytes is too large to send to every task; join the list instead")
    empty = Level(np.zeros(words, np.uint64), max(1, round(-np.log2(false_rate))), depth)

    @F.pandas_udf("array<bigint>")
    def bits(key: pd.Series) -> pd.Series:
        return pd.Series(list(empty.bits(key.to_numpy(np.int64).view(np.uint64)).T.astype(np.int64)))

    rows = (
        keys.select(F.explode(bits("key")).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
        .toPandas()  # at most one row for each word, whose number is checked above
    )
    empty.words[rows["word"].to_numpy()] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return empty


def _let_through(level: Level) -> Callable[..., Column]:
    @F.pandas_udf("boolean")
    def let_through(key: pd.Series) -> pd.Series:
        return pd.Series(level.holds(key.to_numpy(np.int64).view(np.uint64)))

    return let_through


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Bloom filters that together tell the keys of ``listed`` from all others of ``universe``.

    Both have one column ``key`` of 64-bit hashes; repeated keys count once,
    NULL ones not at all. Only the first level reads the whole universe; each
    later one reads the mistakes of the level before, which shrink every time.
    An empty list gives an empty cascade, which lists nothing.
    """
    inside = saved(listed.where("key IS NOT NULL").distinct())
    outside = saved(universe.where("key IS NOT NULL").distinct().join(inside, "key", "left_anti"))
    held, others = inside.count(), outside.count()
    cascade: list[Level] = []
    while held:
        rate = 0.5 if cascade else min(0.5, max(held / max(others, 1), 1e-9))
        level = _level(inside, held, rate, len(cascade))
        cascade.append(level)

        inside, outside = saved(outside.where(_let_through(level)("key"))), inside
        held = inside.count()
    return cascade


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is NULL or has no ``://``."""
    parts = "://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def possible_rules(host: Column, path: Column, lengths: list[int]) -> Column:
    """The rules that could fit this URL, longest first, the longer host first among equals.

    ``lengths`` are the lengths of the paths in the list. Each possible rule
    is the host, or what follows one of its dots, with a start of the path.
    """
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.when(F.length(path) >= n, path.substr(1, n)) for n in lengths)), lambda p: p.isNotNull())
    keys = F.transform(hosts, lambda h: F.transform(starts, lambda p: F.struct(
        (-F.length(h) - F.length(p)).alias("longest"), (-F.length(h)).alias("longest_host"),
        F.concat(h, p).alias("rule"), F.xxhash64(h, p).alias("key"))))
    return F.array_sort(F.flatten(keys))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """Give every page the verdict of the longest rule that fits its URL.

    ``rules`` are ``(verdict, host, path)`` with the verdict ``allow`` or
    ``block``. Returns ``page_id``, ``host``, ``path``, ``rule`` (NULL if none
    fits) and ``verdict`` (``default`` if none fits). Every row of ``pages``
    gives one row, repeated rows and NULL URLs included.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    lengths = sorted({len(path) for _, _, path in rules})
    urls = urls.withColumn("_rules", possible_rules(F.col("host"), F.col("path"), lengths))
    universe = urls.select(F.explode("_rules.key").alias("key"))
    cascades = {}
    for verdict in ("allow", "block"):
        listed = spark.createDataFrame([(h, p) for v, h, p in rules if v == verdict], "host string, path string")
        cascades[verdict] = build_cascade(listed.select(F.xxhash64("host", "path").alias("key")), universe)

    @F.pandas_udf("struct<at int, verdict string>")
    def first_listed(keys: pd.Series) -> pd.DataFrame:
        flat = np.concatenate([np.empty(0, np.int64), *keys])
        ends = np.cumsum(keys.map(len).to_numpy(np.int64))
        blocked, allowed = (members(cascades[v], flat) for v in ("block", "allow"))
        hits = np.append(np.flatnonzero(blocked | allowed), len(flat))
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        hit = hits[np.searchsorted(hits, starts)]
        fits = hit < ends
        verdict = np.where(np.append(blocked, False)[hit], "block", "allow").astype(object)
        return pd.DataFrame({"at": np.where(fits, hit - starts + 1, 0), "verdict": np.where(fits, verdict, default)})

    found = urls.withColumn("_first", first_listed("_rules.key"))
    rule = F.when(F.col("_first.at") > 0, F.try_element_at("_rules.rule", F.col("_first.at")))
    return found.select("page_id", "host", "path", rule.alias("rule"), F.col("_first.verdict").alias("verdict"))
