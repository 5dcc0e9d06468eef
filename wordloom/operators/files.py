"""Checks of landed files before they are read as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import is_utf8
from wordloom.session import materialize
from wordloom.sources.tables import spread


def endings_style(content: str = "content"):
    """'none', 'lf', 'crlf', 'cr' or 'mixed': the line endings a file uses,
    a CR LF pair counting as one ending."""
    text = F.col(content).cast("string")
    crlf = F.regexp_count(text, F.lit("\r\n"))
    lone_cr = F.regexp_count(text, F.lit("\r(?!\n)"))
    lone_lf = F.regexp_count(text, F.lit("(?<!\r)\n"))
    return (
        F.when((crlf == 0) & (lone_cr == 0) & (lone_lf == 0), F.lit("none"))
        .when((crlf == 0) & (lone_cr == 0), F.lit("lf"))
        .when((lone_cr == 0) & (lone_lf == 0), F.lit("crlf"))
        .when((crlf == 0) & (lone_lf == 0), F.lit("cr"))
        .otherwise(F.lit("mixed"))
    )


def file_checks(files: DataFrame) -> DataFrame:
    """One row per file (path, content): path, n_bytes, has_bom, valid_utf8,
    endings and same_as, the smallest other path with byte-identical content.

    Copies are found by grouping on the size and SHA-256 digest of the
    content, so files are never compared pair by pair; the two smallest
    paths of a group name every member's smallest other copy. Empty files
    are copies of each other.
    """
    checked = materialize(spread(files.select("path", "content")).select(
        "path",
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        (F.substring("content", 1, 3) == F.unhex(F.lit("EFBBBF"))).alias("has_bom"),
        F.coalesce(is_utf8("content"), F.lit(True)).alias("valid_utf8"),
        endings_style().alias("endings"),
        F.sha2("content", 256).alias("digest"),
    ))
    firsts = checked.groupBy("digest", "n_bytes").agg(
        F.min("path").alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )
    seconds = (
        checked.join(firsts.select("digest", "n_bytes", "first"), ["digest", "n_bytes"])
        .filter(F.col("path") != F.col("first"))
        .groupBy("digest", "n_bytes")
        .agg(F.min("path").alias("second"))
    )
    groups = firsts.join(seconds, ["digest", "n_bytes"], "left")
    return checked.join(groups, ["digest", "n_bytes"]).select(
        "path",
        "n_bytes",
        F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
        "valid_utf8",
        "endings",
        F.when(F.col("copies") <= 1, F.lit(None).cast("string"))
        .when(F.col("path") == F.col("first"), F.col("second"))
        .otherwise(F.col("first"))
        .alias("same_as"),
    )
