"""Landed feed files as numbered lines.

A landing folder holds the files of a feed at any depth (one file per day and
feed shard, gzip or plain). Reading it gives one row per line with the file's
path and the 1-based line number, the same shape as a table of landed lines,
so the feed parsers work on either.

Each file is read whole by one task (``wholetext``), which is what a gzip file
needs anyway since it cannot be split; lines are then numbered with
``posexplode``. A single file must stay below Spark's 2 GB row limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpay.schemas import FEED_FILE_PATTERNS

LINE_COLUMNS = ("file_path", "line_number", "line")
PACKED_FILES = "file_path STRING, arrived_at TIMESTAMP, value STRING"
BATCH_BYTES = 2**30


def _landed_reader(reader, path: str, recursive: bool = True):
    return (
        reader.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true" if recursive else "false")
        .load(path)
    )


def numbered_lines(files: DataFrame) -> DataFrame:
    """Explode ``(file_path, value)`` whole-file rows into ``(file_path, line_number, line)``.

    A final line break does not start another line; an empty file has no lines.
    Other columns of ``files`` are kept on every line.
    """
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    lines = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(
        F.split(body, "\n", -1)
    )
    keep = [c for c in files.columns if c != "value"]
    return files.select(*keep, F.posexplode(lines).alias("_pos", "line")).select(
        *keep, (F.col("_pos") + 1).cast("bigint").alias("line_number"), "line"
    )


def whole_files(lines: DataFrame) -> DataFrame:
    """The opposite of :func:`numbered_lines`: one row ``(file_path, arrived_at, value)`` per file of ``lines``.

    Written as Parquet, many small files become few, and every line stays as
    it is. Read them with ``stream_landed_files(..., packed=True)``.
    """
    numbered = F.sort_array(F.array_agg(F.struct("line_number", F.coalesce("line", F.lit("")).alias("line"))))
    value = F.concat(F.array_join(numbered["line"], "\n"), F.lit("\n"))
    return lines.groupBy("arrived_at", "file_path").agg(value.alias("value")).select("file_path", "arrived_at", "value")


def read_landed_files(
    spark: SparkSession, path: str, recursive: bool = True, whole_files: bool = True
) -> DataFrame:
    """Every file under ``path`` (any depth) as numbered lines, with the file's modification time.

    ``recursive=False`` reads only the files directly under ``path`` and keeps
    Spark's partition discovery (``name=value`` folders). ``whole_files=False``
    streams lines instead of holding each file in one row (see
    :func:`read_landed_lines`), for files too large for one task's memory. A
    missing path raises at once, before any job runs.
    """
    if not whole_files:
        return read_landed_lines(spark, path, recursive)
    files = _landed_reader(spark.read, path, recursive).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        "value",
    )
    return numbered_lines(files).select(*LINE_COLUMNS, "arrived_at")


def read_landed_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Numbered lines of every file under ``path``, read line by line (files may be split).

    Each line keeps its file, the offset of the file split it was read from,
    and its position in the scan task (``monotonically_increasing_id`` counts
    rows of a task in read order). A small table with one row per split holds
    the split's first position and line count, and the lines of the earlier
    splits of the same file; joining it back gives every line its number
    without holding a file in memory. Spark broadcasts that table when its
    measured size is small and otherwise shuffles it with the lines by split.
    Lines end at '\n' only, so a carriage return stays on its line.
    """
    reader = (
        spark.read.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true" if recursive else "false")
    )
    lines = reader.load(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("file_path").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    splits = (
        lines.groupBy("file_path", "_split")
        .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_lines"))
        .withColumn("_before", F.sum("_lines").over(earlier) - F.col("_lines"))
        .select("file_path", "_split", "_first", "_before")
    )
    number = F.col("_before") + (F.col("_pos") - F.col("_first")) + 1
    return lines.join(splits, ["file_path", "_split"]).select(
        "file_path", number.cast("bigint").alias("line_number"), "line", "arrived_at"
    )


def unnumbered_lines(reader, path: str, recursive: bool = True) -> DataFrame:
    """Lines of every file under ``path`` without their numbers, for feeds in which every line stands alone.

    No file is held in memory, so files may have any size. ``reader`` is
    ``spark.read`` or ``spark.readStream``.
    """
    files = reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true" if recursive else "false")
    return files.load(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )


def _stream_reader(spark: SparkSession, max_files_per_trigger: int | None, max_file_age: str):
    """A reader whose micro-batches end at ``max_files_per_trigger`` files or, without it, at ``BATCH_BYTES``.

    Every micro-batch costs the same for its tasks and their state, however
    few rows it has, so many small files should not make many of them.
    """
    reader = spark.readStream.option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.option("maxBytesPerTrigger", str(BATCH_BYTES))


def stream_landed_lines(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, max_file_age: str = "36500000d"
) -> DataFrame:
    """Like :func:`stream_landed_files` for files of any size, without line numbers."""
    return unnumbered_lines(_stream_reader(spark, max_files_per_trigger, max_file_age), path)


def stream_landed_files(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, max_file_age: str = "36500000d",
    packed: bool = False,
) -> DataFrame:
    """A stream of the files landing under ``path``, as numbered lines.

    Spark's file source lists the folder on every trigger, takes new files in
    modification-time order and records them in the query's checkpoint, so a
    restarted query neither loses nor repeats a file. ``max_file_age`` bounds
    how far behind the newest file a late file may be and still be taken.

    Listing and opening a file costs the same however small it is. For feeds
    of very many small files, ``packed`` reads Parquet files that hold whole
    feed files as rows (see :func:`whole_files`).
    """
    reader = _stream_reader(spark, max_files_per_trigger, max_file_age)
    if packed:
        files = reader.schema(PACKED_FILES).option("recursiveFileLookup", "true").parquet(path)
    else:
        files = _landed_reader(reader, path).select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            "value",
        )
    return numbered_lines(files).select(*LINE_COLUMNS, "arrived_at")


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"[^/]*\z", 0)


def dated_name(path: Column, feed: str) -> Column:
    """Whether the file name matches the feed's dated pattern in full, case-sensitively."""
    return file_name(path).rlike("^" + FEED_FILE_PATTERNS[feed] + r"\z")


def dated_files_only(lines: DataFrame, feed: str) -> DataFrame:
    """Keep the lines of files whose names follow the feed's dated pattern.

    Misnamed, copied and in-flight files (``-old``, ``copia-``, ``.tmp``, ``_``
    instead of ``-``) are left out; the folder does not matter.
    """
    return lines.where(dated_name(F.col("file_path"), feed))
