"""The word-totals store: raw cells in, current totals out.

The store is a wide-column table ``words`` whose row key is the word, with
the cells ``word:word`` (the word), ``count:count`` (the all-time count, 4
bytes big-endian) and ``date:date`` (day of the last update, 'yyyyMMdd').
A raw scan gives every version of every cell; the current value of a cell
is its newest version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.cells import int32_be
from wordloom.functions.text import decode_utf8

TOTALS_SCHEMA = "word string, count bigint, date string"


def _is(family: str, qualifier: str) -> Column:
    return (F.col("family") == family) & (F.col("qualifier") == qualifier)


def current_cells(cells: DataFrame) -> DataFrame:
    """One row per stored row key: row_key, count_cell, date_cell.

    The cells are the newest versions of ``count:count`` and ``date:date``
    (null when absent). A single aggregate by row key does it, with partial
    aggregation before the shuffle.
    """
    is_count, is_date = _is("count", "count"), _is("date", "date")
    return cells.groupBy("row_key").agg(
        F.max_by(F.when(is_count, F.col("value")), F.when(is_count, F.col("version"))).alias("count_cell"),
        F.max_by(F.when(is_date, F.col("value")), F.when(is_date, F.col("version"))).alias("date_cell"),
    )


def store_totals(cells: DataFrame) -> DataFrame:
    """Current totals of the store: word, count, date.

    count is the first 4 bytes of the newest count cell, big-endian signed
    (0 when the cell is absent or shorter); date is the newest date cell as
    text (null when absent). Rows holding only other cells count 0.
    """
    current = current_cells(cells)
    return current.select(
        decode_utf8("row_key").alias("word"),
        F.coalesce(int32_be("count_cell", short_as=0), F.lit(0)).cast("bigint").alias("count"),
        decode_utf8("date_cell").alias("date"),
    )


def stored_words(cells: DataFrame) -> DataFrame:
    """Every stored word, whatever its cells: word."""
    return cells.select(decode_utf8("row_key").alias("word")).distinct()


def scan_where(totals: DataFrame, col: str, value, keep_missing: bool = True) -> DataFrame:
    """Filter stored totals on one column value, as the store's column filter
    does: with ``keep_missing`` rows lacking the column pass too."""
    cond = F.col(col) == F.lit(value)
    if keep_missing:
        cond = cond | F.col(col).isNull()
    return totals.filter(cond)
