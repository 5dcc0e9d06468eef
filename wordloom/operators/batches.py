"""Table forms of the streaming operators: batches, per-batch counts, per-batch
top words, rows written and running totals.

A stream of lines, landed with the time each line arrived, is cut into the
same 5-second batches a streaming job uses, so stored input can be counted
exactly as the live job counted it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.time import BATCH_SECONDS, batch_start, day_stamp
from wordloom.operators.counts import count_by, top_k_per_group
from wordloom.operators.prefix import running
from wordloom.operators.tokens import drop_empty, tokenize

DAY_MICROS = 86_400_000_000


def assign_batches(df: DataFrame, ts: str, seconds: int = BATCH_SECONDS,
                   out: str = "batch_start") -> DataFrame:
    """Add the start of the epoch-aligned interval holding each row's time."""
    return df.withColumn(out, batch_start(ts, seconds))


def batch_word_counts(lines: DataFrame, nonempty: bool = False) -> DataFrame:
    """Word counts of every batch: batch_start, word, count.

    ``lines`` has ``batch_start`` and ``line``; counts restart in every batch.
    """
    words = tokenize(lines, keep=("batch_start",))
    return count_by(drop_empty(words) if nonempty else words, "batch_start", "word")


def batch_top_words(counts: DataFrame, k: int) -> DataFrame:
    """The k most frequent words of every batch: batch_start, rank, word, count."""
    return top_k_per_group(counts, k, by=["batch_start"]).select("batch_start", "rank", "word", "count")


def rows_written(counts: DataFrame) -> DataFrame:
    """Store rows each batch writes, its distinct non-empty words: batch_start, n_rows."""
    return drop_empty(counts).groupBy("batch_start").agg(F.count(F.lit(1)).alias("n_rows"))


def running_totals(counts: DataFrame, out: str = "total") -> DataFrame:
    """Each word's running total over batches: batch_start, word, count, total, date.

    The sum runs per word in day chunks of batches, so a word present in
    every batch is never sorted whole in one task; date is the batch's UTC
    day as 'yyyyMMdd'.
    """
    with_total = running(
        counts, by=["word"], order="batch_start", value="count", out=out,
        chunk=F.floor(F.unix_micros("batch_start") / F.lit(DAY_MICROS)),
    )
    return with_total.select(
        "batch_start", "word", "count", F.col(out).cast("bigint").alias(out),
        day_stamp("batch_start").alias("date"),
    )
