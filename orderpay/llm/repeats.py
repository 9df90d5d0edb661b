"""Long passages that already occur earlier in the corpus, to the byte.

Every string of ``LENGTH`` bytes contains one run of ``ANCHOR`` bytes that
hashes least, its anchor. Consecutive strings mostly share it, so a text is
cut into segments: a few dozen strings around one anchor. Equal strings have
equal anchors, wherever they occur. Segments with an anchor that no other
segment has are done with. Of segments that are equal as a whole the first
keeps its text, and the others repeat it. What is left are different segments
around equal anchors, such as copies of a passage in different surroundings:
they are brought together by anchor, and a suffix array over their text shows
which strings they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from orderpay.llm.suffix_array import Hashes, repeats_before, suffix_array
from orderpay.llm.tables import in_bucket, stored

LENGTH = 100
ANCHOR = 32
BYTES_AT_ONCE = 1_000_000
PLACE_BITS = 24
DOCUMENTS_PER_SHARD = 1_500
LAST_ID = 2**63 - 1
FACTOR = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64)

DIGEST = (
    StructType().add("n_bytes", LongType()).add("n_removed", LongType()).add("n_spans", LongType()).add("kept_sha256", StringType())
)


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each start of ``LENGTH`` bytes where the anchor within them lies, and the hash of ``ANCHOR`` bytes from each start."""
    hashes, reach = LETTERS[data], 1
    while reach < ANCHOR:
        hashes = hashes[:-reach] * np.uint64(pow(FACTOR, reach, 2**64)) + hashes[reach:]
        reach *= 2
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    low = np.uint64((1 << PLACE_BITS) - 1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)  # the first of equal ones is least
    choices, reach = LENGTH - ANCHOR + 1, 1
    while reach * 2 <= choices:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < choices:
        least = np.minimum(least[: reach - choices], least[choices - reach :])
    return (least & low).astype(np.int64), hashes


def segments(texts: list[bytes]) -> pd.DataFrame:
    """All segments of some texts: ``text`` (its place in the list), hashes of ``anchor`` and ``content``, ``start``, ``size``."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return pd.DataFrame({"text": [], "anchor": [], "content": [], "start": [], "size": []}, dtype=np.int64)
    places, hashes = anchors(data)
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    begins = ends - lengths
    fits = lengths >= LENGTH
    # A segment ends where the anchor changes, and where strings would run over the end of their text.
    turns = np.flatnonzero(places[1:] != places[:-1]) + 1
    cuts = np.unique(np.concatenate([turns, begins[fits], (ends - LENGTH + 1)[fits]]))
    cuts = cuts[cuts <= len(places)]
    owner = np.searchsorted(ends, cuts, side="right")
    whole = (cuts < len(places)) & (cuts + LENGTH <= ends[np.minimum(owner, len(texts) - 1)])
    firsts, owner = cuts[whole], owner[whole]
    sizes = np.diff(cuts, append=len(places))[whole] - 1 + LENGTH
    content = sizes.astype(np.uint64)
    for reach in range(0, 2 * LENGTH - ANCHOR, ANCHOR):  # parts of the segment, the last ones flush with its end
        content = (content ^ hashes[firsts + np.minimum(reach, sizes - ANCHOR)]) * np.uint64(FACTOR)
        content ^= content >> np.uint64(29)
    return pd.DataFrame({
        "text": owner, "anchor": hashes[places[firsts]].view(np.int64), "content": content.view(np.int64),
        "start": firsts - begins[owner], "size": sizes,
    })


def _portions(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Row numbers, offsets and texts of a batch, so many at a time that they fit in memory.

    A very long text comes in pieces that share all strings across their borders.
    """
    rows, offsets, texts, size = [], [], [], 0
    for row, text in enumerate(batch.column("text")):
        data = text.as_buffer()
        for offset in range(0, max(len(data) - LENGTH + 1, 0), BYTES_AT_ONCE):
            piece = data[offset : offset + BYTES_AT_ONCE + LENGTH - 1]
            if size + len(piece) > 2 * BYTES_AT_ONCE:
                yield rows, offsets, texts
                rows, offsets, texts, size = [], [], [], 0
            rows.append(row)
            offsets.append(offset)
            texts.append(piece)
            size += len(piece)
    if texts:
        yield rows, offsets, texts


def text_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments of all texts: ``doc_id, version, anchor, content, start, size``."""
    for batch in batches:
        for rows, offsets, texts in _portions(batch):
            found = segments(texts)
            text = found["text"].to_numpy()
            row = pa.array(np.array(rows)[text])
            start = found["start"].to_numpy() + np.array(offsets)[text]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(row), batch.column("version").take(row), pa.array(found["anchor"]), pa.array(found["content"]),
                 pa.array(start.astype(np.int32)), pa.array(found["size"].astype(np.int32))],
                ["doc_id", "version", "anchor", "content", "start", "size"],
            )


def repeated_strings(rows: pd.DataFrame) -> pd.DataFrame:
    """Byte ranges of the given segments whose strings also start earlier in another of them.

    ``rows`` holds ``doc_id``, ``version``, ``start`` and ``piece``.
    """
    rows = rows.sort_values(["doc_id", "version", "start"], ignore_index=True)
    document = rows[["doc_id", "version"]].diff().ne(0).any(axis=1).cumsum().to_numpy(np.int64)
    sizes = rows["piece"].map(len).to_numpy(np.int64) + 1
    text = np.frombuffer(b"\0".join([*rows["piece"], b"\0"]), np.uint8).astype(np.uint16) + np.uint16(2)
    ends = np.cumsum(sizes) - 1
    text[ends], text[-1] = 1, 0
    source = np.append(np.repeat(np.arange(len(rows)), sizes), len(rows) - 1)
    place = np.arange(len(text)) - (ends - sizes + 1)[source]
    hashes = Hashes(text)
    order = suffix_array(text, LENGTH, hashes)
    groups = np.flatnonzero(~repeats_before(order, hashes, LENGTH)[order])
    begins = document[source] * 2**32 + rows["start"].to_numpy(np.int64)[source] + place
    earliest = np.minimum.reduceat(begins[order], groups)
    first = np.repeat(earliest, np.diff(groups, append=len(order)))
    later = np.sort(order[(begins[order] > first) & (place[order] + LENGTH < sizes[source[order]])])
    if not len(later):
        return pd.DataFrame({"doc_id": [], "version": [], "start": [], "end": []}).astype("int64")
    cuts = np.flatnonzero(np.diff(later, prepend=-2) != 1)
    ends = later[np.append(cuts[1:] - 1, len(later) - 1)]
    at = rows.iloc[source[later[cuts]]]
    starts = at["start"].to_numpy() + place[later[cuts]]
    return pd.DataFrame({"doc_id": at["doc_id"].to_numpy(), "version": at["version"].to_numpy(), "start": starts,
                         "end": at["start"].to_numpy() + place[ends] + LENGTH})


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges put together where they touch or overlap, in order."""
    result: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(end, result[-1][1]))
        else:
            result.append((start, end))
    return result


def repeated_ranges(docs: DataFrame, rows: int) -> DataFrame:
    """Byte ranges of ``docs`` (``doc_id, version, text``) covered by strings that also start earlier; ranges may overlap."""
    each = ["doc_id", "version"]
    cut = docs.mapInArrow(text_segments, "doc_id long, version int, anchor long, content long, start int, size int")
    often = cut.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    shared = stored(cut.join(often, "anchor"), "shared-segments")
    firsts = shared.groupBy("anchor", "content").agg(F.min(F.struct(*each, "start")).alias("first"), F.max("size").alias("size"))
    copies = shared.join(firsts.drop("size"), ["anchor", "content"]).where(F.struct(*each, "start") != F.col("first"))
    copies = copies.select(*each, "start", (F.col("start") + F.col("size")).alias("end"))

    several = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    wanted = firsts.join(several, "anchor").select("anchor", "first.*", "size")
    piece = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("size")).alias("piece")
    shard = in_bucket(rows // DOCUMENTS_PER_SHARD + 1, "anchor").alias("shard")
    pieces = docs.join(wanted, each).select(shard, *each, "start", piece)
    partly = pieces.groupBy("shard").applyInPandas(repeated_strings, "doc_id long, version int, start int, end int")
    return copies.union(partly)


@F.pandas_udf(DIGEST)
def without_ranges(text: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    """Size, removed bytes, removed runs, and the hash of what is left of each text."""
    result = []
    for whole, found in zip(text, ranges, strict=True):
        data = whole.encode()
        spans = merged([(r["start"], r["end"]) for r in found]) if found is not None else []
        kept, at = hashlib.sha256(), 0
        for start, end in spans:
            kept.update(data[at:start])
            at = end
        kept.update(data[at:])
        result.append((len(data), sum(end - start for start, end in spans), len(spans), kept.hexdigest()))
    return pd.DataFrame(result, columns=DIGEST.names)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from every text the bytes covered by a string of 100 bytes that also starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the
    same one. Strings are compared as they stand in ``docs``, not in what is
    left, and never run from one document into the next. Of different texts
    with one id the order is fixed by a hash; rows that repeat id and text
    count as one document. NULL texts count as empty, NULL ids come last.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_sha256``, one row for each row of ``docs``.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"), F.hash(text).alias("version"), text.alias("text"))
    ranges = repeated_ranges(keyed, docs.count())
    each = ranges.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    done = keyed.join(each, ["doc_id", "version"], "left").withColumn("_done", without_ranges("text", "ranges"))
    return done.select(F.when(F.col("doc_id") != LAST_ID, F.col("doc_id")).alias("doc_id"), "_done.*")
