"""The clean copy of the corpus and the activity of operators, against plain Python."""

from __future__ import annotations

import codecs
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import plain
from wordloom.plans import corpus, topics
from wordloom.sources.tables import load_table


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def clean(content: bytes) -> tuple[str, str]:
    while content.startswith(codecs.BOM_UTF8):
        content = content[3:]
    try:
        text, encoding = content.decode(), "utf-8"
    except UnicodeDecodeError:
        text, encoding = content.decode("latin-1"), "latin-1"
    return text.replace("\r\n", "\n").replace("\r", "\n"), encoding


def test_clean_copy(spark, tables):
    groups = defaultdict(list)
    for row in load_table(spark, tables, "corpus_files").collect():
        text, encoding = clean(bytes(row.content))
        groups[text].append((row.path.encode(), row.file_id, row.path, encoding))
    want = {(min(g)[1], min(g)[2], min(g)[3], len(g), text) for text, g in groups.items()}
    got = [tuple(r) for r in corpus.corpus_clean_copy(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want


def test_clean_text_of_odd_bytes(spark):
    # Deliberately damaged files, made up for this test.
    files = [b"", b"\xef\xbb\xbf" * 2 + b"a\r\n\rb", b"\xef\xbb\xbf\xe9t\xe9\r", b"\r\r\n", b"a\xef\xbb\xbf", b"\xef\xbb", b"\x80\x00"]
    found = spark.createDataFrame([(f,) for f in files], "content binary").select("content", corpus.clean_text(F.col("content")).alias("text"))
    assert {bytes(r.content): r.text for r in found.collect()} == {f: clean(f)[0] for f in files}


def activity(rows) -> set[tuple]:
    rows = {(r.topic, r.partition, r.offset): r for r in rows}.values()
    notes = defaultdict(list)
    for r in rows:
        note = r.topic == "spark-audit" and re.fullmatch(r"user=([^ ]+) action=(login|logout) term=([^ ]+)", plain.decode(bytes(r.value or b"")))
        if note:
            notes[note[3]].append((r.timestamp, r.partition, r.offset, note[1] if note[2] == "login" else None))
    found = defaultdict(lambda: [set(), 0, 0])
    for r in rows:
        if r.topic == "spark":
            key = None if r.key is None else plain.decode(bytes(r.key))
            earlier = [n for n in notes.get(key, ()) if n[0] <= r.timestamp]
            one = found[max(earlier, key=lambda n: n[:3])[3] if earlier else None]
            one[0].update({key} - {None})
            one[1] += 1
            one[2] += sum(map(bool, plain.decode(bytes(r.value or b"")).split(" ")))
    return {(operator, len(keys), messages, words) for operator, (keys, messages, words) in found.items()}


def test_operator_activity(spark, tables):
    want = activity(load_table(spark, tables, "topic_messages").collect())
    got = [tuple(r) for r in topics.operator_activity(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want


def test_notes_decide_by_time_and_position(spark, scratch):
    # Made-up messages: (topic, partition, offset, second, key, value).
    note = lambda user, action: f"user={user} action={action} term=t"
    sent = [
        ("spark-audit", 0, 5, 10, None, note("ann", "login")), ("spark-audit", 1, 1, 10, None, note("bo", "login")),
        ("spark-audit", 0, 6, 9000, None, note("bo", "logout")), ("spark-audit", 0, 7, 20, None, note("cy", "login") + "\n"),
        ("spark-audit", 0, 8, 20, None, note("", "login")), ("spark", 0, 1, 9, "t", "early"), ("spark", 0, 2, 10, "t", "a  b "),
        ("spark", 0, 3, 8999, "t", None), ("spark", 0, 4, 9000, "t", "gone"), ("spark", 0, 5, 50, None, ""), ("spark", 0, 6, 50, "u", "x"),
    ]
    rows = spark.createDataFrame(sent, "topic string, partition int, offset bigint, second bigint, key string, value string")
    rows = rows.select("topic", "partition", "offset", F.timestamp_seconds("second").alias("timestamp"),
                       F.col("key").cast("binary"), F.col("value").cast("binary"))
    rows.write.parquet(f"{scratch}/topic_messages.parquet")
    got = {tuple(r) for r in topics.operator_activity(spark, scratch).collect()}
    assert got == {("bo", 1, 2, 2), (None, 2, 4, 3)} == activity(rows.collect())
