"""Typed loads, repairs and trends against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests import plain
from wordloom.operators.cells import repaired_totals
from wordloom.plans import records, store, topics
from wordloom.sources.tables import load_table


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def real_day(text, pattern):
    try:
        return dt.date.fromisoformat(text) if re.fullmatch(pattern, text, re.ASCII) else None
    except ValueError:
        return None


def typed(line):
    fields = [field.strip(" ") for field in line.split(";")]
    while fields and not fields[-1]:
        fields.pop()
    bad = lambda reason: (None,) * 6 + (reason,)
    if not fields:
        return bad("blank")
    if len(fields) > 6:
        return bad("too_many_fields")
    number, name, town, amount, day, note = (f or None for f in fields + [""] * (6 - len(fields)))
    if not re.fullmatch(r"[0-9]{1,18}", number or ""):
        return bad("bad_id")
    if amount and not re.fullmatch(r"[0-9]{1,16},[0-9]{2}", amount):
        return bad("bad_amount")
    if day and not real_day(day, r"\d{4}-\d{2}-\d{2}"):
        return bad("bad_date")
    return int(number), name, town, amount and Decimal(amount.replace(",", ".")), day and dt.date.fromisoformat(day), note, None


def record_lines(spark, tables):
    for r in load_table(spark, tables, "record_files").collect():
        for n, line in enumerate(plain.lines(plain.decode(bytes(r.content))), 1):
            yield r.file_id, r.modified, n, line


def test_typed_load(spark, tables):
    want = [(file_id, n, *typed(line)) for file_id, _, n, line in record_lines(spark, tables)]
    got = [tuple(r) for r in records.records_typed_load(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert len({r[-1] for r in want}) > 3


def test_typed_lines_at_the_edges(spark):
    lines = ["", ";;", " 7 ; a b ;", "1;;;;;;x", "1;;;;;;", "٣;a", "1;a;b;1,2", "1;a;b;0001,20;0001-01-01;n", "1;;;;0000-01-01",
             "1;;;;2023-02-29", "1;;;;2024-02-29", "1;;;;2024-2-9", "9" * 19, "9" * 18 + ";\t", "1;;;;2024-02-29 ", "1 \xa0"]
    got = records.typed_records(spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "n int, line string"))
    assert [tuple(r)[1:] for r in got.orderBy("n").collect()] == [typed(line) for line in lines]


def test_current_records(spark, tables, scratch):
    newest, deliveries = {}, Counter()
    for file_id, modified, n, line in record_lines(spark, tables):
        number, *values, reason = typed(line)
        if reason is None:
            deliveries[number] += 1
            newest[number] = max(newest.get(number, ((),)), ((modified, file_id, n), *values), key=lambda r: r[0])
    want = {(i, *values, place[1], place[2], deliveries[i]) for i, (place, *values) in newest.items()}
    assert {tuple(r) for r in records.records_current(spark, tables).collect()} == want


def test_merging_a_file_again_changes_nothing(spark, scratch):
    day = dt.datetime(2024, 1, 1)
    schema = "file_id bigint, modified timestamp, line_no bigint, id bigint, name string, town string, amount decimal(18,2), date date, note string"
    rows = [(f, day + dt.timedelta(f % 2), n, n % 2, f"{f}-{n}", None, None, None, None) for f in (1, 2, 3) for n in (1, 2, 3)]
    delivered = spark.createDataFrame(rows, schema)
    for files in ("file_id = 3", "file_id < 3", "file_id = 1"):
        records.merge_deliveries(delivered.filter(files), f"{scratch}/table")
    got = records.newest_records(spark.read.schema(schema).parquet(f"{scratch}/table")).collect()
    assert {(r.id, r.name, r.deliveries) for r in got} == {(1, "3-3", 6), (0, "3-2", 3)}


def repaired(cells):
    """Row key to count, date and changed, from rows of cells, newest first."""
    found = {}
    for row in cells:
        found.setdefault(bytes(row.row_key), {}).setdefault((row.family, row.qualifier), []).append(bytes(row.value))
    for key, columns in found.items():
        counts, dates = columns.get(("count", "count"), []), columns.get(("date", "date"), [])
        count = next((int.from_bytes(v, "big", signed=True) for v in counts if len(v) in (4, 8)), 0)
        days = (real_day(plain.decode(v), r"\d{8}|\d{4}-\d{2}-\d{2}") for v in dates)
        date = next((f"{d:%Y%m%d}" for d in days if d), None)
        now = (int.from_bytes(counts[0][:4], "big", signed=True) if counts and len(counts[0]) >= 4 else 0, plain.decode(dates[0]) if dates else None)
        yield key, (count, date, (count, date) != now)


def test_repair_of_the_store(spark, tables):
    want = dict(repaired(load_table(spark, tables, "word_cells").orderBy(F.desc("version")).collect()))
    got = {bytes(r.row_key): (r["count"], r.date, r.changed) for r in store.totals_repair(spark, tables).collect()}
    assert got == want and any(changed for _, _, changed in got.values())


def test_repairing_twice_changes_nothing(spark, data_root):
    first = repaired_totals(load_table(spark, os.path.join(data_root, "sf0.01"), "word_cells"))
    named = lambda family, value: F.struct(F.lit(family).alias("family"), F.lit(family).alias("qualifier"), value.alias("value"))
    value = F.unhex(F.substring(F.lpad(F.hex("count"), 16, "0"), 9, 8))
    cells = first.select("row_key", F.inline(F.array(named("count", value), named("date", F.col("date").cast("binary")))))
    again = repaired_totals(cells.filter("value is not null").withColumn("version", F.current_timestamp()))
    assert again.filter("changed").count() == 0
    assert again.select("row_key", "count", "date").exceptAll(first.select("row_key", "count", "date")).count() == 0


def messages(spark, tables):
    rows = load_table(spark, tables, "topic_messages").filter("topic = 'spark'").withColumn("at", F.unix_micros("timestamp"))
    return list({(r.partition, r.offset): r for r in rows.collect()}.values())


def test_trending_words(spark, tables):
    hours = {}
    for r in messages(spark, tables):
        if r.value is not None:
            words = [w for w in plain.decode(bytes(r.value)).split(" ") if w]
            hours.setdefault(plain.batch(r.at, 3600), Counter()).update(words)
    want = set()
    for hour, counts in hours.items():
        before = hours.get(hour - 3600 * 10**6, Counter())
        if not before.total() or not counts.total():
            continue
        rise = {w: Fraction(n, counts.total()) - Fraction(before[w], before.total()) for w, n in counts.items()}
        order = sorted((w for w in rise if rise[w] > 0), key=lambda w: (-rise[w], w.encode()))[:10]
        want |= {(hour, i, w, counts[w], before[w], round(float(rise[w]), 12)) for i, w in enumerate(order, 1)}
    found = topics.kafka_trending_words(spark, tables).withColumn("hour_start", F.unix_micros("hour_start"))
    assert {(*tuple(r)[:5], round(r.rise, 12)) for r in found.collect()} == want and want


def test_word_share_of_keys(spark, tables):
    sent = Counter()
    for r in messages(spark, tables):
        key = None if r.key is None else plain.decode(bytes(r.key))
        sent[key] += 0 if r.value is None else len(plain.words(plain.decode(bytes(r.value))))
    got = {r.key: (r.words, r.share) for r in topics.kafka_key_word_share(spark, tables).collect()}
    assert got == {key: (n, pytest.approx(n / sent.total())) for key, n in sent.items()}
