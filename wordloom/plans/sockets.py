"""Jobs over lines received on a text socket, in table form.

The input is the landed socket table (one row per received line with its
arrival time). A line belongs to the epoch-aligned 5-second interval of its
arrival; lines are never trimmed, so a trailing CR stays in the last word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import prefix
from wordloom.functions.user import for_each
from wordloom.operators.batches import (
    assign_batches,
    batch_top_words,
    batch_word_counts,
    rows_written,
    running_totals,
)
from wordloom.operators.counts import top_k_per_group
from wordloom.operators.prefix import previous_value
from wordloom.sources.tables import load_table

PREVIEW_PAIRS = 10
BATCH_TOP = 10
# The label prefixed_lines puts before every received line.
CONSUMER_PREFIX = "Message from consumer:"


def socket_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "socket_lines")


def socket_batch_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = socket_table(spark, tables_dir).select("received", "line")
    return assign_batches(lines, "received").select("batch_start", "line")


def socket_counts(spark: SparkSession, tables_dir: str, nonempty: bool = False) -> DataFrame:
    """batch_start, word, count for every 5-second batch of socket lines."""
    return batch_word_counts(socket_batch_lines(spark, tables_dir), nonempty)


def socket_console_preview(spark: SparkSession, tables_dir: str, n: int = PREVIEW_PAIRS) -> DataFrame:
    """Up to n true (word, count) pairs of each batch, as a console sink shows
    them: batch_start, word, count. The pairs shown are the first n words of
    the batch in binary order; they are printed batch by batch."""
    counts = socket_counts(spark, tables_dir)
    shown = top_k_per_group(counts, n, by=["batch_start"], order_by=("word",)).select(
        "batch_start", "word", "count"
    )
    for row in shown.orderBy("batch_start", "word").toLocalIterator():
        print(f"batch {row['batch_start']}: ({row['word']},{row['count']})")
    return shown


def socket_batch_top_words(spark: SparkSession, tables_dir: str, k: int = BATCH_TOP) -> DataFrame:
    """The k most frequent words of each batch: batch_start, rank, word, count."""
    return batch_top_words(socket_counts(spark, tables_dir), k)


def socket_rows_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-empty words per batch, the store rows it writes."""
    return rows_written(socket_counts(spark, tables_dir, nonempty=True))


def socket_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-empty word's count per batch and all-time total so far, in
    table form over the landed lines (the streaming job is
    ``plans.streams.socket_running_totals``).

    batch_start, word, count, total, date. Running sums go by word in day
    chunks, so no word is ever sorted whole in one task.
    """
    return running_totals(socket_counts(spark, tables_dir, nonempty=True))


def prefixed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every received line with the consumer prefix: line_id, text."""
    lines = socket_table(spark, tables_dir)
    return lines.select("line_id", prefix("line", CONSUMER_PREFIX).alias("text"))


def for_each_side_effect(spark: SparkSession, tables_dir: str,
                         consumer: Callable[[str], None] | None = None) -> DataFrame:
    """Hand every received line, prefixed, to a consumer on the executors.

    The action returns nothing; what comes back is a receipt of what was
    handed over, counted by accumulators: lines and characters.
    """
    lines = socket_table(spark, tables_dir)
    delivered = spark.sparkContext.accumulator(0)
    chars = spark.sparkContext.accumulator(0)
    sink = consumer or (lambda text: None)

    def consume(text: str) -> None:
        sink(text)
        delivered.add(1)
        chars.add(len(text))

    for_each(lines, prefix("line", CONSUMER_PREFIX), consume)
    return spark.createDataFrame(
        [(delivered.value, chars.value)], "lines_delivered bigint, chars_delivered bigint"
    )


# Lines per chunk when scanning a session in line order.
LINE_CHUNK = 100_000


def socket_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines a session sent twice in a row: session_id, line_no, line,
    received, gap_ms.

    A line is repeated when its text equals that of the line just before it
    in its session (by line number, then line id); gap_ms is the time since
    that line arrived, in whole milliseconds. The previous line is found in
    chunks of line numbers, so no session is sorted whole in one task.
    """
    lines = socket_table(spark, tables_dir).select(
        "session_id", "line_no", "line_id", "line", "received",
        F.struct("line_no", "line_id").alias("_order"),
        F.struct("line", F.unix_micros("received").alias("us")).alias("_seen"),
    )
    with_prev = previous_value(
        lines, by=["session_id"], order="_order", value="_seen", out="_prev",
        chunk=F.floor(F.col("line_no") / F.lit(LINE_CHUNK)),
    )
    repeated = with_prev.filter(F.col("_prev").isNotNull() & (F.col("_prev.line") == F.col("line")))
    gap = F.floor((F.unix_micros("received") - F.col("_prev.us")) / F.lit(1000)).cast("bigint")
    return repeated.select("session_id", "line_no", "line", "received", gap.alias("gap_ms"))
