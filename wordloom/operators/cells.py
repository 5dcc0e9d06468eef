"""Store cells: exporting totals as binary cells and checking raw cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.cells import int32_be, int32_be_bytes, int64_be, is_day_text, utf8_bytes
from wordloom.functions.text import decode_utf8
from wordloom.operators.prefix import previous_value
from wordloom.sources.store import current_cells

CELL_COLUMNS = ("row_key", "family", "qualifier", "value")


def to_cells(totals: DataFrame) -> DataFrame:
    """Encode totals (word, count, date) as the store's cells.

    One row per cell: row_key, family, qualifier, value. word:word holds the
    word's UTF-8 bytes, count:count the count as 4 big-endian bytes (a count
    outside 32 bits fails the export) and date:date the date's bytes, left
    out when the date is null.
    """
    key = utf8_bytes("word")
    cells = totals.select(
        key.alias("row_key"),
        F.array(
            F.struct(F.lit("word").alias("family"), F.lit("word").alias("qualifier"), key.alias("value")),
            F.struct(F.lit("count").alias("family"), F.lit("count").alias("qualifier"),
                     int32_be_bytes("count").alias("value")),
            F.struct(F.lit("date").alias("family"), F.lit("date").alias("qualifier"),
                     utf8_bytes("date").alias("value")),
        ).alias("cells"),
    )
    return cells.select("row_key", F.inline("cells")).filter(F.col("value").isNotNull())


def bad_cells(cells: DataFrame) -> DataFrame:
    """Cells that break the store's layout: row_key, family, qualifier, version, reason.

    The first reason that applies: 'unknown_column' (not word:word,
    count:count or date:date), 'bad_count' (a count not exactly 4 bytes),
    'bad_date' (not 8 ASCII digits of a real day) or 'word_mismatch' (a
    word cell whose bytes differ from the row key).
    """
    fam, qual, value = F.col("family"), F.col("qualifier"), F.col("value")
    is_word = (fam == "word") & (qual == "word")
    is_count = (fam == "count") & (qual == "count")
    is_date = (fam == "date") & (qual == "date")
    reason = (
        F.when(~(is_word | is_count | is_date), F.lit("unknown_column"))
        .when(is_count & (F.octet_length(value) != 4), F.lit("bad_count"))
        .when(is_date & ~is_day_text(value), F.lit("bad_date"))
        .when(is_word & (value != F.col("row_key")), F.lit("word_mismatch"))
    )
    # Rows equal in key, column and version are copies, so distinct keeps
    # one of each.
    return cells.select("row_key", "family", "qualifier", "version", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    ).distinct()


def count_history(cells: DataFrame, chunk_micros: int = 30 * 86_400_000_000) -> DataFrame:
    """Every version of every count cell: word, version, count, previous, change.

    previous is the next older version's count of the same row. Versions
    are taken in 30-day chunks of version time, so even a row with a great
    many versions is never sorted whole in one task.
    """
    counts = cells.filter((F.col("family") == "count") & (F.col("qualifier") == "count")).select(
        "row_key", "version", int32_be("value").alias("count")
    ).distinct()
    history = previous_value(
        counts, by=["row_key"], order="version", value="count", out="previous",
        chunk=F.floor(F.unix_micros("version") / F.lit(chunk_micros)),
    )
    return history.select(
        decode_utf8("row_key").alias("word"), "version", "count", "previous",
        (F.col("count") - F.col("previous")).alias("change"),
    )


def repaired_totals(cells: DataFrame) -> DataFrame:
    """What the store should hold, one row per row key: row_key, count, date, changed.

    The count is the newest cell of 4 or 8 bytes, read at its own length (0 without
    one); the date the newest cell with a real day, written with or without dashes
    and given as 'yyyyMMdd'. ``changed`` says that a reader of the newest cells, who
    takes a count's first 4 bytes and a date as it is, gets something else.
    """
    is_count = (F.col("family") == "count") & (F.col("qualifier") == "count")
    is_date = (F.col("family") == "date") & (F.col("qualifier") == "date")
    text = F.col("value").cast("string")
    plain = F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.replace(text, F.lit("-"), F.lit(""))).otherwise(text)
    sound = {
        "good_count": is_count & F.octet_length("value").isin(4, 8),
        "good_date": is_date & is_day_text(plain.cast("binary")) & ~plain.startswith("0000"),
    }
    newest = [F.max_by("value", F.when(which, F.col("version"))).alias(name) for name, which in sound.items()]
    rows = current_cells(cells).join(cells.groupBy("row_key").agg(*newest), "row_key")
    good = F.col("good_date").cast("string")
    count = F.when(F.octet_length("good_count") == 8, int64_be("good_count")).otherwise(int32_be("good_count"))
    read = rows.select(
        "row_key",
        F.coalesce(count, F.lit(0)).alias("count"),
        F.replace(good, F.lit("-"), F.lit("")).alias("date"),
        F.coalesce(int32_be("count_cell", short_as=0), F.lit(0)).alias("old_count"),
        decode_utf8("date_cell").alias("old_date"),
    )
    changed = (F.col("count") != F.col("old_count")) | ~F.col("date").eqNullSafe(F.col("old_date"))
    return read.select("row_key", "count", "date", changed.alias("changed"))
