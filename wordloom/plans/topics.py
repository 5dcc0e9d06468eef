"""Jobs over the message topics, in table form.

The input is the landed topic table in Spark's Kafka schema. Jobs on topic
'spark' take each (topic, partition, offset) once, decode values as UTF-8
(ill-formed bytes become U+FFFD), never split a value into lines, and put a
message in the epoch-aligned 5-second batch of its timestamp. Words are the
value split on single spaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions.text import decode_utf8, format_pair, is_utf8, java_split
from wordloom.functions.time import batch_start, day_stamp
from wordloom.functions.user import check
from wordloom.operators.batches import batch_top_words, rows_written
from wordloom.operators.columns import where_equals
from wordloom.operators.counts import count_by, top_k, top_k_per_group
from wordloom.operators.joins import checked_broadcast
from wordloom.operators.prefix import running
from wordloom.operators.tokens import drop_empty, tokenize
from wordloom.session import materialize, save_table
from wordloom.sources.messages import (
    POSITION,
    decode_messages,
    dedupe_positions,
    on_topic,
    repeated_positions,
)
from wordloom.sources.tables import load_table

TOPIC = "spark"
AUDIT_TOPIC = "spark-audit"
BATCH_TOP = 50
KEY_TOP = 10
TRENDING = 10
# Seconds of the intervals that trends compare.
HOUR = 3600
# A note on who uses a terminal, as a whole value.
LOGIN_NOTE = r"\Auser=([^ ]+) action=(login|logout) term=([^ ]+)\z"
# The key messages_with_key selects and message_status checks for.
WATCHED_KEY = "term-00017"
# Offsets per chunk when scanning a partition in offset order.
OFFSET_CHUNK = 1_000_000


def all_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "topic_messages")


def topic_messages(spark: SparkSession, tables_dir: str, columns: Sequence[str],
                   topic: str = TOPIC, where: Column | None = None) -> DataFrame:
    """Messages of one topic, one row per position, with the given columns.

    A ``where`` condition on the message's own columns is applied before the
    copies are removed: copies are identical, so they pass or fail together,
    and only the passing messages are de-duplicated.
    """
    msgs = on_topic(all_messages(spark, tables_dir), topic)
    if where is not None:
        msgs = msgs.filter(where)
    return dedupe_positions(msgs, columns)


def batch_lines(spark: SparkSession, tables_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """*keep, batch_start, line for every message of topic 'spark'."""
    msgs = topic_messages(spark, tables_dir, ["timestamp", "value", *keep])
    return msgs.select(
        *keep, batch_start("timestamp").alias("batch_start"), decode_utf8("value").alias("line")
    )


def batch_words(spark: SparkSession, tables_dir: str, nonempty: bool = False,
                keep: Sequence[str] = ()) -> DataFrame:
    """*keep, batch_start, word for every word of topic 'spark'."""
    words = tokenize(batch_lines(spark, tables_dir, keep), keep=(*keep, "batch_start"))
    return drop_empty(words) if nonempty else words


def batch_word_counts(spark: SparkSession, tables_dir: str, nonempty: bool = False) -> DataFrame:
    return count_by(batch_words(spark, tables_dir, nonempty), "batch_start", "word")


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and value of every 'spark' message as text: partition, offset, key, line."""
    msgs = topic_messages(spark, tables_dir, ["key", "value"])
    return decode_messages(msgs, keep=("partition", "offset"))


def kafka_batch_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of each 5-second batch: batch_start, word, count."""
    return batch_word_counts(spark, tables_dir)


def kafka_batch_top_words_table(spark: SparkSession, tables_dir: str, k: int = BATCH_TOP) -> DataFrame:
    """The k most frequent words of each batch: batch_start, rank, word, count."""
    return batch_top_words(batch_word_counts(spark, tables_dir), k)


def kafka_top_words_report(spark: SparkSession, tables_dir: str, k: int = BATCH_TOP) -> DataFrame:
    """Each batch's top words as log lines 'word => count': batch_start, rank, text."""
    top = kafka_batch_top_words_table(spark, tables_dir, k)
    return top.select("batch_start", "rank", format_pair("word", "count", "arrow").alias("text"))


def kafka_rows_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store rows each batch writes, its distinct non-empty words: batch_start, n_rows."""
    return rows_written(batch_word_counts(spark, tables_dir, nonempty=True))


def kafka_topic_top_words(spark: SparkSession, tables_dir: str, k: int = BATCH_TOP) -> DataFrame:
    """The k most frequent words over the whole topic: rank, word, count."""
    lines = topic_messages(spark, tables_dir, ["value"]).select(decode_utf8("value").alias("line"))
    counts = count_by(tokenize(lines), "word")
    return top_k(counts, k).select("rank", "word", "count")


def kafka_batch_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and partition: messages, null values and words (empty ones too)."""
    msgs = topic_messages(spark, tables_dir, ["timestamp", "value"])
    per_msg = msgs.select(
        batch_start("timestamp").alias("batch_start"),
        "partition",
        F.col("value").isNull().alias("is_null"),
        F.coalesce(F.size(java_split(decode_utf8("value"))), F.lit(0)).alias("n_words"),
    )
    return per_msg.groupBy("batch_start", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("is_null"), F.lit(1))).alias("null_values"),
        F.sum("n_words").cast("bigint").alias("words"),
    )


def kafka_key_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per key, null key included, with each key's share of the topic."""
    msgs = topic_messages(spark, tables_dir, ["key"])
    per_key = msgs.groupBy("key").agg(F.count(F.lit(1)).alias("messages"))
    total = per_key.select(F.sum("messages")).scalar()
    return per_key.select(
        decode_utf8("key").alias("key"),
        "messages",
        (F.col("messages") / total.cast("double")).alias("share"),
    )


def kafka_top_words_per_key(spark: SparkSession, tables_dir: str, k: int = KEY_TOP) -> DataFrame:
    """The k most frequent words under each key: key, rank, word, count.

    Counted per (key bytes, word) with partial aggregation, so a hot key
    costs one row per word and task; ranking keeps k rows per key and task
    before its shuffle.
    """
    msgs = topic_messages(spark, tables_dir, ["key", "value"])
    words = tokenize(msgs.select("key", decode_utf8("value").alias("line")), keep=("key",))
    counts = count_by(words, "key", "word")
    top = top_k_per_group(counts, k, by=["key"])
    return top.select(decode_utf8("key").alias("key"), "rank", "word", "count")


def kafka_daily_word_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each UTC day adds to each non-empty word: date, word, count."""
    msgs = topic_messages(spark, tables_dir, ["timestamp", "value"])
    lines = msgs.select(day_stamp("timestamp").alias("date"), decode_utf8("value").alias("line"))
    return count_by(drop_empty(tokenize(lines, keep=("date",))), "date", "word")


def kafka_word_first_last_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-empty word: first_batch, last_batch, batches, count."""
    counts = batch_word_counts(spark, tables_dir, nonempty=True)
    return counts.groupBy("word").agg(
        F.min("batch_start").alias("first_batch"),
        F.max("batch_start").alias("last_batch"),
        F.count(F.lit(1)).alias("batches"),
        F.sum("count").cast("bigint").alias("count"),
    )


def messages_with_key(spark: SparkSession, tables_dir: str, key: str = WATCHED_KEY) -> DataFrame:
    """Messages sent under one key, compared as exact bytes; the key filter
    runs before copies are removed, so only matching messages are
    de-duplicated."""
    keyed = where_equals(on_topic(all_messages(spark, tables_dir), TOPIC), "key", key.encode("utf-8"))
    matching = dedupe_positions(keyed, ["timestamp", "value"])
    return matching.select("partition", "offset", "timestamp", decode_utf8("value").alias("line"))


def message_status(spark: SparkSession, tables_dir: str, key: str = WATCHED_KEY) -> DataFrame:
    """Every message labelled '[OK]' when its key is the watched key, else
    '[FAILED]' (a null key fails); nothing is dropped."""
    msgs = topic_messages(spark, tables_dir, ["key"])
    labelled = check(msgs, F.col("key") == F.lit(key.encode("utf-8")))
    return labelled.select("partition", "offset", "status")


def message_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per header: partition, offset, pos, key, value (bytes)."""
    msgs = topic_messages(spark, tables_dir, ["headers"], where=F.size("headers") > 0)
    return msgs.select("partition", "offset", F.posexplode("headers").alias("pos", "h")).select(
        "partition", "offset", F.col("pos").cast("int").alias("pos"),
        F.col("h.key").alias("key"), F.col("h.value").alias("value"),
    )


def message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages set aside: partition, offset, reason.

    The first reason that applies: 'null_value', 'empty_value' or
    'invalid_utf8'. Messages that pass give no row. Messages are checked
    before copies are removed, so only the rejected ones are de-duplicated.
    The rows are written to a new quarantine table, which is returned.
    """
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.octet_length("value") == 0, F.lit("empty_value"))
        .when(~is_utf8("value"), F.lit("invalid_utf8"))
    )
    rejected = on_topic(all_messages(spark, tables_dir), TOPIC).select(
        *POSITION, reason.alias("reason")
    ).filter(F.col("reason").isNotNull())
    quarantine = dedupe_positions(rejected, ["reason"]).select("partition", "offset", "reason")
    return save_table(quarantine, "message_quarantine")


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions held by several rows: topic, partition, offset, copies, identical.

    Positions with copies are found on the three position columns alone and
    broadcast when a count shows them small; only their rows are then
    grouped on every column, so the full rows of the whole topic never cross
    the network for this check.
    """
    msgs = all_messages(spark, tables_dir)
    positions = list(POSITION)
    repeated = checked_broadcast(repeated_positions(msgs))
    rows = msgs.join(repeated.select(*positions), positions, "left_semi")
    variants = rows.groupBy(*msgs.columns).agg(F.count(F.lit(1)).alias("n"))
    per_position = variants.groupBy(*positions).agg(F.count(F.lit(1)).alias("variants"))
    return repeated.join(per_position, positions).select(
        *positions, "copies", (F.col("variants") == 1).alias("identical")
    )


def offset_gaps(spark: SparkSession, tables_dir: str, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Runs of missing offsets per topic partition: topic, partition,
    gap_start, gap_end, missing.

    The topic is scanned in chunks of offsets per partition: gaps inside a
    chunk come from a window bounded by the chunk, and gaps between chunks from
    the per-chunk smallest and largest offsets, a table of one row per chunk.
    """
    offsets = all_messages(spark, tables_dir).select("topic", "partition", "offset").distinct()
    keyed = materialize(offsets.withColumn("chunk", F.floor(F.col("offset") / F.lit(chunk))))
    inside = Window.partitionBy("topic", "partition", "chunk").orderBy("offset")
    within = keyed.select(
        "topic", "partition",
        (F.lag("offset").over(inside) + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
    )
    bounds = keyed.groupBy("topic", "partition", "chunk").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )
    across = Window.partitionBy("topic", "partition").orderBy("chunk")
    between = bounds.select(
        "topic", "partition",
        (F.lag("hi").over(across) + 1).alias("gap_start"),
        (F.col("lo") - 1).alias("gap_end"),
    )
    gaps = within.unionByName(between).filter(
        F.col("gap_start").isNotNull() & (F.col("gap_end") >= F.col("gap_start"))
    )
    return gaps.select(
        "topic", "partition", "gap_start", "gap_end",
        (F.col("gap_end") - F.col("gap_start") + 1).alias("missing"),
    )


def late_messages(spark: SparkSession, tables_dir: str, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Messages whose batch starts before the batch of an earlier offset of
    their partition: partition, offset, timestamp, behind_ms.

    The running largest timestamp before each offset is computed in offset
    chunks, so no partition is ever sorted whole in one task.
    """
    msgs = topic_messages(spark, tables_dir, ["timestamp"]).select(
        "partition", "offset", "timestamp", F.unix_micros("timestamp").alias("ts_us")
    )
    with_max = running(
        msgs, by=["partition"], order="offset", value="ts_us", out="max_before_us",
        chunk=F.floor(F.col("offset") / F.lit(chunk)), how="max", include_current=False,
    )
    late = with_max.filter(
        F.col("max_before_us").isNotNull()
        & (batch_start("timestamp") < batch_start(F.timestamp_micros("max_before_us")))
    )
    behind = F.floor((F.col("max_before_us") - F.col("ts_us")) / F.lit(1000)).cast("bigint")
    return late.select("partition", "offset", "timestamp", behind.alias("behind_ms"))


def kafka_key_word_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the topic's words each message key sends: key, words, share.

    Words are counted per message, so a key that sends most of them costs a row per
    task. Messages without a key are one row with key null.
    """
    sent = topic_messages(spark, tables_dir, ["key", "value"]).select(
        decode_utf8("key").alias("key"), F.coalesce(F.size(java_split(decode_utf8("value"))), F.lit(0)).alias("n")
    )
    per_key = materialize(sent.groupBy("key").agg(F.sum(F.greatest("n", F.lit(0))).alias("words")), "key_words")
    total = F.coalesce(per_key.select(F.sum("words")).scalar(), F.lit(0))
    share = F.when(total > 0, F.col("words") / total).otherwise(F.lit(0.0))
    return per_key.select("key", "words", share.alias("share"))


def kafka_trending_words(spark: SparkSession, tables_dir: str, k: int = TRENDING) -> DataFrame:
    """The words whose share of the traffic rose most in each hour against the hour
    before: hour_start, rank, word, count, previous, rise.

    Within an hour the rises have a common denominator, the product of both hours'
    words, so they are compared by their numerators in whole numbers.
    """
    lines = topic_messages(spark, tables_dir, ["timestamp", "value"]).select(
        batch_start("timestamp", HOUR).alias("hour_start"), decode_utf8("value").alias("line")
    )
    counts = materialize(count_by(drop_empty(tokenize(lines, keep=("hour_start",))), "hour_start", "word"), "hour_words")
    totals = counts.groupBy("hour_start").agg(F.sum("count").alias("total"))
    next_hour = F.timestamp_micros(F.unix_micros("hour_start") + HOUR * 1_000_000)
    # Two numbers for each hour that has words and a predecessor with words.
    hours = totals.join(totals.select(next_hour.alias("hour_start"), F.col("total").alias("total_before")), "hour_start")
    before = counts.select(next_hour.alias("hour_start"), "word", F.col("count").alias("previous"))
    both = counts.join(F.broadcast(hours), "hour_start").join(before, ["hour_start", "word"], "left")
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    risen = both.withColumn("previous", F.coalesce("previous", F.lit(0))).withColumn(
        "numerator", exact("count") * exact("total_before") - exact("previous") * exact("total")
    )
    top = top_k_per_group(risen.filter("numerator > 0"), k, ["hour_start"], [F.desc("numerator"), F.asc("word")])
    rise = F.col("count") / F.col("total") - F.col("previous") / F.col("total_before")
    return top.select("hour_start", "rank", "word", "count", "previous", rise.alias("rise"))


def operator_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words sent by each operator: operator, terminals, messages, words.

    A message belongs to whoever was logged in at its terminal, its key, by the latest
    note on the audit topic. Messages without a key, or from a terminal where nobody
    was logged in, share the row with operator null.

    Messages are first summed per terminal and time. Notes and sums are then scanned
    in hours, so a busy terminal isn't sorted whole.
    """
    line = decode_utf8("value")
    sent = topic_messages(spark, tables_dir, ["key", "value", "timestamp"]).select(
        decode_utf8("key").alias("key"), F.unix_micros("timestamp").alias("at"),
        F.coalesce(F.size(F.array_remove(F.split(line, " "), "")), F.lit(0)).alias("n"),
    )
    # At the same time, notes come before messages.
    sums = sent.groupBy("key", "at").agg(F.count(F.lit(1)).alias("messages"), F.sum(F.greatest("n", F.lit(0))).alias("words"))
    part = lambda i: F.regexp_extract(line, LOGIN_NOTE, i)
    notes = topic_messages(spark, tables_dir, ["value", "timestamp"], AUDIT_TOPIC, where=line.rlike(LOGIN_NOTE)).select(
        part(3).alias("key"), F.unix_micros("timestamp").alias("at"), "partition", "offset",
        F.when(part(2) == "login", part(1)).alias("operator"),
    )
    note = F.struct("at", "partition", "offset", "operator")
    moments = notes.select("key", F.struct("at", F.lit(0).alias("sent")).alias("moment"), note.alias("note")).unionByName(
        sums.filter("key is not null").select("key", F.struct("at", F.lit(1).alias("sent")).alias("moment"), "messages", "words"),
        allowMissingColumns=True,
    )
    hour = F.floor(F.col("moment.at") / (HOUR * 1_000_000))
    known = running(moments, ["key"], "moment", "note", "latest", hour, how="max").filter("messages is not null")
    keyless = sums.filter("key is null").select(F.lit(None).cast("string").alias("operator"), "key", "messages", "words")
    per_terminal = known.select(F.col("latest.operator").alias("operator"), "key", "messages", "words").unionByName(keyless)
    per_terminal = per_terminal.groupBy("operator", "key").agg(F.sum("messages").alias("messages"), F.sum("words").alias("words"))
    return per_terminal.groupBy("operator").agg(
        F.count("key").alias("terminals"), F.sum("messages").alias("messages"), F.sum("words").alias("words")
    )
