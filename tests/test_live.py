"""Live jobs on a watched folder: started by name, stopped, and resumed."""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import plain
from wordloom import __main__
from wordloom.plans import store
from wordloom.sources.tables import load_table
from wordloom.streaming.jobs import read_store

DRAIN = {"availableNow": True}


def landed(spark, tables):
    """Lines and messages as (batch, line), and the row keys of the store."""
    socket = load_table(spark, tables, "socket_lines").select(F.unix_micros("received"), "line")
    topic = load_table(spark, tables, "topic_messages").filter("topic = 'spark'")
    messages = {(r.partition, r.offset): (r.at, r.value) for r in topic.withColumn("at", F.unix_micros("timestamp")).collect()}
    keys = {plain.decode(bytes(r.row_key)) for r in load_table(spark, tables, "word_cells").select("row_key").collect()}
    lines = [(plain.batch(at), line) for at, line in socket.collect()]
    return lines, [(plain.batch(at), None if v is None else plain.decode(bytes(v))) for at, v in messages.values()], keys


def counted(rows):
    return Counter((at, word) for at, line in rows if line is not None for word in plain.words(line))


def expected(spark, tables):
    lines, messages, keys = landed(spark, tables)
    socket, topic = counted(lines), counted(messages)
    per_batch = Counter(at for at, _ in topic)
    streamed = {word for _, word in topic if word}
    return {
        "socket_word_count": (len(lines), sum(socket.values()), len(socket)),
        "topic_top_words": (len(messages), sum(topic.values()), sum(min(n, 50) for n in per_batch.values())),
        "topic_running_totals": (len(messages), sum(n for (_, w), n in topic.items() if w), len(keys | streamed)),
    }


def test_jobs_start_from_the_command_line(spark, data_root, scratch, capsys, caplog):
    tables = os.path.join(data_root, "sf0.001")
    load_table(spark, tables, "socket_lines").limit(50).write.parquet(f"{scratch}/lines")
    load_table(spark, tables, "topic_messages").filter("topic = 'spark'").limit(50).write.parquet(f"{scratch}/topic")

    def run(name, source, *more):
        __main__.main(["live", name, "--source", f"{scratch}/{source}", "--out", f"{scratch}/{name}", "--checkpoint", f"{scratch}/{name}-ck", "--drain", *more])

    with caplog.at_level(logging.INFO, "wordloom.streaming"):
        run("socket_word_count", "lines")
        printed = capsys.readouterr().out
        assert "batch 2024-" in printed and "|socket_word_count|50" in printed
        run("topic_top_words", "topic")
        assert " => " in caplog.text
        run("topic_running_totals", "topic", "--cells", os.path.join(tables, "word_cells.parquet"))
        assert "#rows" in caplog.text
    assert read_store(spark, f"{scratch}/topic_running_totals/store").count() > 50
