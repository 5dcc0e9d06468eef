"""Jobs over the word-totals store and its merge with topic 'spark'.

The store is read from its raw cell scan (``word_cells``): a word's stored
count is the newest ``count:count`` cell (0 when absent) and its stored date
the newest ``date:date`` cell (null when absent). Stream words are the
non-empty words of topic 'spark', dated by the UTC day of their 5-second
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.time import batch_start, date_stamp, day_stamp
from wordloom.operators.cells import bad_cells, count_history, repaired_totals, to_cells
from wordloom.operators.counts import count_by, top_k
from wordloom.operators.prefix import running
from wordloom.operators.totals import add_counts, lookup_previous as lookup, merge_totals as merge
from wordloom.plans.topics import TOPIC, all_messages, batch_word_counts, batch_words
from wordloom.session import save_table
from wordloom.sources.messages import on_topic
from wordloom.sources.store import scan_where, store_totals, stored_words
from wordloom.sources.tables import load_table

TOP_STORED = 10
# The date value totals_where scans for.
SCAN_DATE = "20240215"
# The day the one-batch merge is dated by.
MERGE_DAY = "20240307"
# Batches are folded in day-sized chunks when running totals over them.
DAY_MICROS = 86_400_000_000


def cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "word_cells")


def totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_totals(cells(spark, tables_dir))


def totals_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored word with its current count and date: word, count, date."""
    return totals(spark, tables_dir)


def totals_where(spark: SparkSession, tables_dir: str, date: str = SCAN_DATE) -> DataFrame:
    """Stored words with the given date, or with no date cell at all."""
    return scan_where(totals(spark, tables_dir), "date", date, keep_missing=True)


def totals_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored words per last-update date (null for none): date, words, total."""
    return totals(spark, tables_dir).groupBy("date").agg(
        F.count(F.lit(1)).alias("words"), F.sum("count").cast("bigint").alias("total")
    )


def totals_top_words(spark: SparkSession, tables_dir: str, k: int = TOP_STORED) -> DataFrame:
    """The k largest stored counts: rank, word, count, date."""
    return top_k(totals(spark, tables_dir), k).select("rank", "word", "count", "date")


def store_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of every count cell with the change between versions."""
    return count_history(cells(spark, tables_dir))


def cells_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw cells that break the store's layout, with the reason, written to a
    new quarantine table, which is returned."""
    return save_table(bad_cells(cells(spark, tables_dir)), "cells_quarantine")


def stream_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-empty word of topic 'spark': batch_start, word, count."""
    return batch_word_counts(spark, tables_dir, nonempty=True)


def final_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after every batch of topic 'spark': word, count, date.

    count is the stored count plus every stream occurrence; date is the day
    of the latest batch holding the word, else the stored date. Batches only
    add and re-date, so folding them one by one equals one merge of their
    sums dated by each word's last batch.
    """
    words = batch_words(spark, tables_dir, nonempty=True)
    per_word = words.groupBy("word").agg(
        F.count(F.lit(1)).alias("count"), day_stamp(F.max("batch_start")).alias("date")
    )
    return merge(totals(spark, tables_dir), per_word)


def merge_totals(spark: SparkSession, tables_dir: str, as_of: str = MERGE_DAY) -> DataFrame:
    """All of topic 'spark' merged into the store as one batch dated ``as_of``,
    written as the store's new snapshot, which is returned."""
    per_word = count_by(batch_words(spark, tables_dir, nonempty=True), "word")
    merged = merge(totals(spark, tables_dir), per_word, as_of=date_stamp(as_of))
    return save_table(merged, "merge_totals/snapshot")


def totals_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final store exported as binary cells: row_key, family, qualifier, value."""
    return to_cells(final_totals(spark, tables_dir))


def lookup_previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the last batch with their total just before it: word, count, previous.

    previous is the stored count plus the word's occurrences in all earlier
    batches. One aggregate splits each word's occurrences into the last
    batch and the ones before it; the last batch is a scalar subquery.
    """
    counts = stream_counts(spark, tables_dir)
    # Copies of a message share its timestamp, so the last batch needs no
    # de-duplication: a one-column scan and a max.
    last = on_topic(all_messages(spark, tables_dir), TOPIC).select(
        F.max(batch_start("timestamp"))
    ).scalar()
    split = counts.groupBy("word").agg(
        F.sum(F.when(F.col("batch_start") == last, F.col("count"))).alias("count"),
        F.sum(F.when(F.col("batch_start") < last, F.col("count"))).alias("earlier"),
    ).filter(F.col("count").isNotNull())
    found = lookup(split.select("word", "count"), totals(spark, tables_dir))
    return found.join(split.select("word", "earlier"), "word").select(
        "word", F.col("count").cast("bigint").alias("count"),
        add_counts("previous", "earlier").alias("previous"),
    )


def running_totals_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's count per batch and its running total on top of the store.

    batch_start, word, count, total, date. The running sum is taken per word
    in day chunks, so a word present in every batch is never sorted whole in
    one task.
    """
    counts = stream_counts(spark, tables_dir)
    with_running = running(
        counts, by=["word"], order="batch_start", value="count", out="so_far",
        chunk=F.floor(F.unix_micros("batch_start") / F.lit(DAY_MICROS)),
    )
    stored = totals(spark, tables_dir).select("word", F.col("count").alias("stored"))
    return with_running.join(stored, "word", "left").select(
        "batch_start", "word", "count", add_counts("stored", "so_far").alias("total"),
        day_stamp("batch_start").alias("date"),
    )


def kafka_new_words_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words a batch adds to the store for the first time: batch_start, word, count.

    A word qualifies in its first batch when the store has no row for it.
    """
    counts = stream_counts(spark, tables_dir)
    firsts = counts.groupBy("word").agg(
        F.min("batch_start").alias("batch_start"),
        F.min_by("count", "batch_start").alias("count"),
    )
    known = stored_words(cells(spark, tables_dir))
    return firsts.join(known, "word", "left_anti").select("batch_start", "word", "count")


def totals_fold_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store's size after each batch is folded in.

    batch_start, words, total, new_words: distinct words so far, stored
    counts plus occurrences so far, and the words this batch added. The
    store's history is kept as written tables, its base snapshot and one
    increment per batch and word (partitioned by day), so the store after
    any batch is ``store_as_of(base, increments, batch)``. Per batch figures
    are summed in running order over day chunks.
    """
    history = stream_counts(spark, tables_dir).withColumn("date", day_stamp("batch_start"))
    counts = save_table(history, "totals_fold_by_batch/increments", partition_by=("date",))
    stored = save_table(totals(spark, tables_dir), "totals_fold_by_batch/base")
    known = stored.select("word")
    firsts = counts.groupBy("word").agg(F.min("batch_start").alias("batch_start"))
    new = firsts.join(known, "word", "left_anti").groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("new_words")
    )
    added = counts.groupBy("batch_start").agg(F.sum("count").alias("added"))
    batches = on_topic(all_messages(spark, tables_dir), TOPIC).select(
        batch_start("timestamp").alias("batch_start")
    ).distinct()
    per_batch = (
        batches.join(added, "batch_start", "left")
        .join(new, "batch_start", "left")
        .select(
            "batch_start",
            F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
            F.coalesce("new_words", F.lit(0)).cast("bigint").alias("new_words"),
        )
        .withColumn("_all", F.lit(0))
    )
    day = F.floor(F.unix_micros("batch_start") / F.lit(DAY_MICROS))
    added_so_far = running(per_batch, by=["_all"], order="batch_start", value="added",
                           out="added_so_far", chunk=day)
    both = running(added_so_far, by=["_all"], order="batch_start", value="new_words",
                   out="new_so_far", chunk=day)
    base = stored.select(
        F.struct(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("count"), F.lit(0)).alias("t"))
    ).scalar()
    base_words, base_total = base.getField("n"), base.getField("t")
    return both.select(
        "batch_start",
        (base_words + F.col("new_so_far")).cast("bigint").alias("words"),
        (base_total + F.col("added_so_far")).cast("bigint").alias("total"),
        "new_words",
    )


def totals_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the store's counts of 8 bytes and dates with dashes, which readers get
    wrong, and write the result as a new snapshot: row_key, count, date, changed.
    The old cells stay as they are."""
    return save_table(repaired_totals(cells(spark, tables_dir)), "totals_repair")
