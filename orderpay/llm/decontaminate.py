"""Benchmark questions found in documents, even with other numbers, names or units.

Texts are brought to templates: a number, a name (any capitalised word) and a
unit after a number become typed slots. Windows of a few words are hashed and
joined with those of the benchmark. A match counts only if the slots fit as
well: equal values of the question must have become equal values in the
document, and different ones different. A window of little else than slots
would fit almost anything, so its values have to be the same, as have all
words of a very short question.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpay.llm.tables import once, packed, saved

WINDOW = 8
SHORTEST = 4  # words of a question
MOST_SLOTS = 4
LEAST_SHARE = 0.5
BROADCAST_WINDOWS = 2_000_000
UNITS = "km|m|cm|mm|miles|mile|feet|ft|inches|kg|g|mg|lbs|pounds|tons|l|ml|litres|liters|gallons|s|min|minutes|hours|days|weeks|months|years|percent|dollars|euros|cents"
NUMBER, NAME, UNIT = "\u0001", "\u0002", "\u0003"


def template_words(text: Column) -> Column:
    """Lower-case words without punctuation. The value of a slot keeps its text behind a mark for its type."""
    marks = [text.contains(m) for m in (NUMBER, NAME, UNIT)]
    clean = F.when(marks[0] | marks[1] | marks[2], F.translate(text, NUMBER + NAME + UNIT, "   ")).otherwise(text)
    named = F.regexp_replace(clean, r"(?<![\p{L}\p{N}])(?=\p{Lu})", NAME)
    counted = F.regexp_replace(named, r"(?<=\p{N})[.,](?=\p{N})", "")
    counted = F.regexp_replace(counted, r"(?<![\p{L}\p{N}])(?=\p{N})", NUMBER)
    counted = F.regexp_replace(counted, rf"({NUMBER}\p{{N}}+) ?(?=(?:{UNITS})(?![\p{{L}}\p{{N}}]))", f"$1 {UNIT}")
    words = F.split(F.lower(F.when(text.rlike(r"\p{N}"), counted).otherwise(named)), "[^\\p{L}\\p{N}\u0001-\u0003]+")

    def within(w: Column) -> Column:  # punctuation at either end leaves an empty word there
        first = (w[0] == "").cast("int") + 1
        return F.slice(w, first, F.greatest(F.size(w) - first + 1 - (F.element_at(w, -1) == "").cast("int"), F.lit(0)))

    return once(words, within)


def _joined(hashes: Column, reach: int) -> Column:
    """Hashes of runs of ``2 * reach`` words from those of ``reach`` words."""
    return F.zip_with(hashes, F.slice(hashes, reach + 1, F.size(hashes)), lambda a, b: F.xxhash64(a, b))


def template_windows(words: Column, reach: int = WINDOW) -> Column:
    """The hash of every window of ``reach`` words (2, 4, 8, ...), in order: slots count by their type, other words as they are."""
    hashes = F.transform(words, lambda w: F.when(w < "\u0004", F.ascii(w).cast("long")).otherwise(F.xxhash64(w)))

    def widened(hashes: Column, by: int) -> Column:
        return hashes if by == reach else once(_joined(hashes, by), lambda wider: widened(wider, 2 * by))

    return F.when(F.size(words) >= reach, F.slice(once(hashes, lambda h: widened(h, 1)), F.lit(1), F.size(words) - reach + 1))


def _slots(words: Column) -> Column:
    return F.filter(words, lambda w: w < "\u0004")


def _values(slots: Column) -> Column:
    """Decides which windows can be equal at all: the values themselves if there are many slots."""
    return F.when(F.size(slots) > MOST_SLOTS, F.xxhash64(slots)).otherwise(F.lit(0))


def slots_fit(question: Column, document: Column) -> Column:
    """Whether the values of the slots of two windows translate one to one."""
    pairs = F.size(F.array_distinct(F.arrays_zip(question.alias("q"), document.alias("d"))))
    return (pairs == F.size(F.array_distinct(question))) & (pairs == F.size(F.array_distinct(document)))


def _split_words(rows: DataFrame, *ids: Column | str) -> DataFrame:
    """``ids`` and ``_text``, the words of a template. The generator of one element keeps them from being worked out anew for every window."""
    return rows.select(*ids, F.explode(F.array(template_words(F.col("text")))).alias("_text"))


def _found_windows(words: DataFrame, asked: DataFrame) -> DataFrame:
    """Windows of documents that fit one of ``asked``: ``doc_id``, ``text_hash``, ``item_id``, ``_at`` and whether other values fit too (``_open``), with repeats."""
    found = words.select("doc_id", "text_hash", "_text", F.posexplode(template_windows(F.col("_text"))).alias("_from", "_window"))
    given = _slots(F.slice("_text", F.col("_from") + 1, F.lit(WINDOW))).alias("_given")
    if asked.count() <= BROADCAST_WINDOWS:
        asked = F.broadcast(asked)
        found = found.join(F.broadcast(asked.select("_window").distinct()), "_window", "left_semi")
    found = found.select("doc_id", "text_hash", "_window", given).withColumn("_values", _values(F.col("_given")))
    return found.join(asked, ["_window", "_values"]).where(slots_fit(F.col("_asked"), F.col("_given"))).select(
        "doc_id", "text_hash", "item_id", "_at", (F.col("_values") == 0).cast("int").alias("_open")
    )


def _found_short(words: DataFrame, short: DataFrame) -> DataFrame:
    """Where documents hold all words of a short item, in the same form as windows."""
    begins = short.select("item_id", F.col("_text").alias("_asked"), template_windows(F.col("_text"), SHORTEST)[0].alias("_window"))
    found = words.select("doc_id", "text_hash", "_text", F.posexplode(template_windows(F.col("_text"), SHORTEST)).alias("_from", "_window"))
    given = F.slice("_text", F.col("_from") + 1, F.lit(WINDOW)).alias("_given")
    if begins.count() <= BROADCAST_WINDOWS:
        begins = F.broadcast(begins)
        found = found.join(F.broadcast(begins.select("_window").distinct()), "_window", "left_semi")
    found = found.select("doc_id", "text_hash", "_window", given).join(begins, "_window")
    return found.where(F.slice("_given", F.lit(1), F.size("_asked")) == F.col("_asked")).select("doc_id", "text_hash", "item_id", F.lit(0).alias("_at"), F.lit(0).alias("_open"))


def leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Documents that hold benchmark items, one row for each pair.

    Returns ``doc_id``, ``text_hash`` (to tell rows with the same id apart),
    ``item_id``, ``windows`` (distinct windows of the item found) and
    ``share`` (of the item's windows or, if that is more, of those that other
    values fit too). Pairs below ``least_share`` are left out, as are NULL texts. An item of fewer than eight words is one window,
    which has to be there word by word; items of fewer than four words stand
    in too many texts by chance and are not looked for.

    The windows of the benchmark are sent to every task if they are few
    enough, else both sides are dealt by hash, eight words at a time.
    """
    items = saved(_split_words(benchmark, "item_id"))
    asked = items.where(F.size("_text") >= WINDOW).select("item_id", "_text", F.posexplode(template_windows(F.col("_text"))).alias("_at", "_window"))
    asked = asked.select("item_id", "_at", "_window", _slots(F.slice("_text", F.col("_at") + 1, F.lit(WINDOW))).alias("_asked"))
    asked = saved(asked.withColumn("_values", _values(F.col("_asked"))))
    short = items.where(F.size("_text").between(SHORTEST, WINDOW - 1))
    sizes = asked.groupBy("item_id").agg(F.count(F.lit(1)).alias("_all"), F.count_if(F.col("_values") == 0).alias("_open"))

    words = _split_words(docs, "doc_id", F.xxhash64("text").alias("text_hash"))
    found = _found_windows(words, asked)
    if not short.isEmpty():
        found = found.union(_found_short(words, short))
        sizes = sizes.union(short.groupBy("item_id").agg(F.count(F.lit(1)).alias("_all"), F.lit(0).alias("_open")))
    found = found.groupBy("doc_id", "text_hash", "item_id", "_at").agg(F.max("_open").alias("_open"))
    found = found.groupBy("doc_id", "text_hash", "item_id").agg(F.count("_at").alias("windows"), F.sum("_open").alias("_fitting"))
    share = F.greatest(F.col("windows") / F.col("_all"), F.try_divide("_fitting", sizes["_open"]))
    shares = found.join(sizes, "item_id").withColumn("share", share)
    return shares.where(F.col("share") >= least_share).select("doc_id", "text_hash", "item_id", "windows", "share")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaking = leaks(docs, benchmark).select(F.col("doc_id").alias("leaking_id"), "text_hash").distinct()
    keyed = packed(docs, doc_id=F.col("doc_id"), hash=F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("leaking_id")) & (F.col("hash") == F.col("text_hash"))
    return keyed.join(leaking, same, "left_anti").select("row.*")
