"""Streaming jobs over real multi-batch input: a folder of files with rising
modification times, one file per micro-batch, and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from wordloom.functions.time import day_stamp
from wordloom.plans import store as store_plans
from wordloom.sources.files import file_stream
from wordloom.streaming import jobs
from wordloom.streaming.jobs import (
    file_words,
    init_store,
    message_words,
    read_batch_counts,
    read_store,
    start_batch_counts,
    start_word_totals,
)

DRAIN = {"availableNow": True}
BATCH_FILES = [
    ("b0.txt", b"a b a\nb  c\n", dt.datetime(2024, 1, 1, 12)),
    ("b1.txt", b"a c \n\n", dt.datetime(2024, 1, 2, 12)),
    ("b2.txt", b"", dt.datetime(2024, 1, 3, 12)),
    ("b3.txt", b"d a\n", dt.datetime(2024, 1, 4, 12)),
]
FINAL = {("a", 4, "20240104"), ("b", 2, "20240101"), ("c", 2, "20240102"), ("d", 1, "20240104")}


def write_batches(folder: str) -> None:
    os.makedirs(folder)
    for name, content, when in BATCH_FILES:
        path = os.path.join(folder, name)
        with open(path, "wb") as f:
            f.write(content)
        stamp = when.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))


def totals_of(spark, store):
    return {(r["word"], r["count"], r["date"]) for r in read_store(spark, store).collect()}


def split_topic(spark, tables, out, parts=4):
    """The topic table re-laid as several files, in time order, for replay."""
    msgs = spark.read.parquet(f"{tables}/topic_messages.parquet")
    msgs.repartitionByRange(parts, "timestamp").write.parquet(out)
    names = sorted(n for n in os.listdir(out) if n.endswith(".parquet"))
    for i, name in enumerate(names):
        os.utime(os.path.join(out, name), (1_700_000_000 + i, 1_700_000_000 + i))
    return msgs.schema


def topic_stream(spark, folder, schema):
    from wordloom.functions.text import decode_utf8
    from wordloom.functions.time import batch_start

    raw = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    return raw.filter(F.col("topic") == "spark").select(
        "topic", "partition", "offset", "timestamp",
        batch_start("timestamp").alias("batch_start"), F.col("value").alias("raw"),
    ).withColumn("line", decode_utf8("raw")).drop("raw")


def test_multi_batch_topic_stream_equals_table_form(spark, sf001, scratch):
    schema = split_topic(spark, sf001, f"{scratch}/topic")
    query = start_batch_counts(topic_stream(spark, f"{scratch}/topic", schema), f"{scratch}/counts",
                               f"{scratch}/ck", trigger=DRAIN, preview=0)
    query.awaitTermination()
    streamed = read_batch_counts(spark, f"{scratch}/counts")
    from wordloom.plans.topics import kafka_batch_word_counts

    table = kafka_batch_word_counts(spark, sf001)
    assert streamed.exceptAll(table).count() == 0 and table.exceptAll(streamed).count() == 0
    epochs = spark.read.parquet(f"{scratch}/counts").select("epoch").distinct().count()
    assert epochs == 4


def test_compacting_every_batch_gives_the_same_totals(spark, scratch):
    folder, store = f"{scratch}/in", f"{scratch}/store"
    write_batches(folder)
    query = start_word_totals(file_stream(spark, folder), file_words(lambda: day_stamp("modified")),
                              store, f"{scratch}/ck", stream_id="files", trigger=DRAIN, compact_every=1)
    query.awaitTermination()
    assert totals_of(spark, store) == FINAL
    assert os.path.isdir(f"{store}/snapshots/v=3")


def test_batch_counts_print_pairs_and_log_top_words(spark, scratch, caplog, capsys):
    import logging

    from wordloom.functions.time import batch_start

    folder = f"{scratch}/lines"
    spark.createDataFrame([("a b a", "2024-03-04 00:00:01"), ("b", "2024-03-04 00:00:07")],
                          "line string, t string").write.parquet(folder)
    lines = spark.readStream.schema("line string, t string").parquet(folder).select(
        batch_start(F.to_timestamp("t")).alias("batch_start"), "line")
    with caplog.at_level(logging.INFO, logger="wordloom.streaming"):
        start_batch_counts(lines, f"{scratch}/counts", f"{scratch}/ck", trigger=DRAIN,
                           preview=10, top=1).awaitTermination()
    messages = [r.getMessage() for r in caplog.records]
    assert "batch 2024-03-04 00:00:00: (a,2)" in capsys.readouterr().out.splitlines()
    assert "batch 2024-03-04 00:00:00: a => 2" in messages
    assert "batch 2024-03-04 00:00:05: b => 1" in messages


def test_readme_pipeline_over_a_replayed_topic(spark, sf001, scratch):
    from wordloom.sources.messages import message_lines
    from wordloom.sources.store import store_totals

    schema = spark.read.parquet(f"{sf001}/topic_messages.parquet").schema
    records = spark.readStream.schema(schema).option("pathGlobFilter", "topic_messages.parquet").parquet(sf001)
    lines = message_lines(records.filter(F.col("topic") == "spark"), keep=("topic", "partition", "offset"))
    store = f"{scratch}/store"
    init_store(store, store_totals(spark.read.parquet(f"{sf001}/word_cells.parquet")))
    query = start_word_totals(lines, message_words(lambda: day_stamp("batch_start")), store,
                              checkpoint=f"{scratch}/ck", stream_id="spark-1", trigger=DRAIN,
                              compact_every=1)
    query.awaitTermination()
    got = read_store(spark, store)
    want = store_plans.final_totals(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_landing_a_restart_lands_nothing_twice(spark, scratch):
    from wordloom.streaming.jobs import start_landing

    src, table, ck = f"{scratch}/src", f"{scratch}/landed", f"{scratch}/ck"
    schema = "line string, received timestamp, day string"
    rows = spark.createDataFrame(
        [("a", "2024-03-04 10:00:00"), ("a", "2024-03-04 10:00:01"), ("", "2024-03-05 00:00:00")],
        "line string, t string",
    ).select("line", F.to_timestamp("t").alias("received"), day_stamp(F.to_timestamp("t"), "yyyy-MM-dd").alias("day"))
    rows.write.parquet(f"{src}/part1")

    def land():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        start_landing(stream, table, ck, trigger=DRAIN).awaitTermination()
        return spark.read.parquet(table)

    assert land().count() == 3
    assert land().count() == 3
    rows.limit(1).write.parquet(f"{src}/part2")
    landed = land()
    assert landed.count() == 4
    assert {r["day"] for r in landed.select(F.col("day").cast("string").alias("day")).collect()} == {
        "2024-03-04", "2024-03-05"}


def test_deduped_landing_keeps_one_row_per_position_across_batches(spark, sf001, scratch):
    from wordloom.streaming.jobs import start_deduped_landing

    msgs = spark.read.parquet(f"{sf001}/topic_messages.parquet").filter(F.col("topic") == "spark")
    src, table, ck = f"{scratch}/src", f"{scratch}/landed", f"{scratch}/ck"
    msgs.write.parquet(f"{src}/first")
    columns = ["topic", "partition", "offset", "timestamp", "value"]

    def land():
        stream = spark.readStream.schema(msgs.schema).option("recursiveFileLookup", "true").parquet(src)
        shaped = stream.withColumn("day", day_stamp("timestamp", "yyyy-MM-dd"))
        start_deduped_landing(shaped, table, ck, columns, trigger=DRAIN).awaitTermination()
        return spark.read.parquet(table)

    first = land().count()
    assert first == msgs.select("topic", "partition", "offset").distinct().count()
    # The same messages delivered again in a later micro-batch land nothing new.
    msgs.limit(500).write.parquet(f"{src}/again")
    assert land().count() == first


def test_a_store_that_lost_its_snapshot_fails_the_read(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_store(spark, f"{scratch}/no-store").count()
