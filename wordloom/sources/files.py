"""Text and record files: whole-file tables, folder scans and line splitting.

Two shapes of input are supported.

* A table of whole files, one row per file with ``path`` and ``content``
  bytes. This is what ``read_files`` returns for a folder (Spark's
  ``binaryFile`` source) and what a landing table of files holds. Lines are
  cut with Spark expressions, so line numbers within a file are exact and
  the bytes decode the same way on every path.
* A splittable line scan (``read_text_lines``) for folders of very large
  files, with the same lines: Spark reads each file in many splits, and line
  numbers are rebuilt from per-split counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions.text import decode_utf8, java_split, split_lines
from wordloom.operators.joins import checked_broadcast
from wordloom.session import materialize

FILE_COLUMNS = ("path", "modified", "content")
# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_files(spark: SparkSession, path: str, glob: str | None = None,
               recursive: bool = True) -> DataFrame:
    """Read a folder as a table of whole files: path, modified, n_bytes, content."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select(
        "path",
        F.col("modificationTime").alias("modified"),
        F.col("length").alias("n_bytes"),
        "content",
    )


def file_stream(spark: SparkSession, path: str, max_files: int | None = 1,
                glob: str | None = None) -> DataFrame:
    """Watch a folder as a stream of whole files: path, modified, n_bytes, content.

    New files are taken oldest first, ``max_files`` per micro-batch; the
    checkpoint remembers which files were processed, so a restart neither
    skips nor repeats one.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select(
        "path",
        F.col("modificationTime").alias("modified"),
        F.col("length").alias("n_bytes"),
        "content",
    )


def file_lines(files: DataFrame, content: str = "content",
               keep: Sequence[str] = ("path",), first: int | None = None) -> DataFrame:
    """One row per line of every file: *keep, line_no (1-based), line.

    Bytes decode as UTF-8 with U+FFFD for ill-formed sequences; lines end at
    CR LF, LF or a lone CR. Blank lines stay; an empty file has no lines.
    With ``first`` only each file's first lines become rows; the whole file
    is still cut, so numbering is exact.
    """
    lines = split_lines(decode_utf8(content))
    if first is not None:
        lines = F.slice(lines, 1, first)
    staged = files.select(*keep, lines.alias("_lines"))
    # The outer form keeps Spark from inferring a filter that would split
    # every file twice; the one null row of an empty file is dropped after.
    exploded = staged.select(*keep, F.posexplode_outer("_lines").alias("_pos", "line"))
    return exploded.filter(F.col("_pos").isNotNull()).select(
        *keep, (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def with_fields(lines: DataFrame, sep: str = ";", line: str = "line",
                out: str = "fields") -> DataFrame:
    """Add the record's fields: the line split on ``sep`` as ``String.split``
    does (empty fields kept except trailing ones; no quoting or trimming)."""
    return lines.withColumn(out, java_split(line, sep))


def read_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Read a folder of text files as lines: path, line_no, line.

    Files are read whole, one row per file, and cut with the decoding and
    line rules of ``file_lines``; for files too large for one task use
    ``read_text_lines``.
    """
    return file_lines(read_files(spark, path, glob))


def read_records(spark: SparkSession, path: str, sep: str = ";", glob: str | None = None) -> DataFrame:
    """Read a folder of delimited record files: path, line_no, line, fields."""
    return with_fields(read_lines(spark, path, glob), sep)


def _with_marks(spark: SparkSession, read, path: str) -> DataFrame:
    """The files that begin with a byte-order mark: path, alone (no text follows).

    The line reader drops the mark. Cut at LF alone, a file's lines and their endings
    account for all of its bytes but one at most, so three more are the mark. A file
    that has three bytes but no lines is the mark alone.
    """
    name, size = "_metadata.file_path", "_metadata.file_size"
    cut = read(spark.read.option("lineSep", "\n")).text(path).select(F.col(name).alias("path"), F.col(size).alias("size"), "value")
    held = cut.groupBy("path", "size").agg((F.sum(F.octet_length("value")) + F.count("*")).alias("held"))
    files = read(spark.read.format("binaryFile")).load(path).select(F.col(name).alias("path"), "length")
    joined = files.join(held, "path", "left")
    alone = F.col("held").isNull()
    return joined.filter(F.when(alone, F.col("length") == 3).otherwise(F.col("size") - F.col("held") >= 2)).select(
        "path", alone.alias("alone")
    )


def read_text_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Read a folder of text files as lines: path, line_no, line.

    The lines are those of ``file_lines``, but no file is ever held whole: Spark cuts
    large files into splits and joins lines and characters across the cuts. Lines
    are stored once with their place in their split. The lines of earlier splits of
    the same file are then added from a table of one row per split, so no text moves
    between tasks. Only the text between two LF characters must fit into a row.
    """

    def read(reader):
        reader = reader.option("recursiveFileLookup", "true")
        return reader.option("pathGlobFilter", glob) if glob else reader

    raw = materialize(read(spark.read).text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        F.make_valid_utf8("value").alias("line"),
    ), "text_lines")
    # A split is read by one task, in order and without others between its lines.
    splits = raw.groupBy("path", "block").agg(F.min("seq").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    marks = _with_marks(spark, read, path)
    marked = marks.filter("not alone").select("path", F.lit("\ufeff").alias("mark"))
    places = splits.select("path", "block", (before + 1 - F.col("first")).alias("shift")).join(marked, "path", "left")
    line_no = F.col("seq") + F.col("shift")
    line = F.when(line_no == 1, F.concat(F.coalesce("mark", F.lit("")), "line")).otherwise(F.col("line"))
    lines = raw.join(checked_broadcast(places), ["path", "block"]).select("path", line_no.alias("line_no"), line.alias("line"))
    alone = marks.filter("alone").select("path", F.lit(1).cast("long").alias("line_no"), F.lit("\ufeff").alias("line"))
    return lines.union(alone)
