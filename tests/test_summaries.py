"""Queries whose result is not a single SQL statement: estimates, exports and
previews, checked against exact forms computed here."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from wordloom.operators.cells import to_cells
from wordloom.plans import approx, corpus, sockets, store, topics


def test_corpus_distinct_estimate_within_two_percent(spark, data_root):
    for scale in ("sf0.01", "odd"):
        tables = os.path.join(data_root, scale)
        exact = corpus.corpus_total_words(spark, tables).first()["distinct_words"]
        est = approx.approx_corpus_distinct_words(spark, tables).first()["distinct_words"]
        assert abs(est - exact) <= 0.02 * exact


def test_heavy_hitters_bounds(spark, sf001):
    got = {r["word"]: r["count"] for r in approx.approx_topic_heavy_hitters(spark, sf001).collect()}
    lines = topics.topic_messages(spark, sf001, ["value"]).select(F.col("value").cast("string"))
    exact = {r["word"]: r["count"] for r in topics.count_by(
        topics.drop_empty(topics.tokenize(lines.select(topics.decode_utf8(F.col("value").cast("binary")).alias("line")))),
        "word").collect()}
    n = sum(exact.values())
    for word, count in exact.items():
        if count >= 0.001 * n:
            assert word in got
    for word, count in got.items():
        assert exact[word] >= 0.0005 * n
        assert abs(count - exact[word]) <= 0.01 * exact[word]


def test_length_quantiles_bounds(spark, sf001):
    msgs = topics.topic_messages(spark, sf001, ["value"]).filter(F.col("value").isNotNull())
    lengths = sorted(r[0] for r in msgs.select(F.size(topics.java_split(topics.decode_utf8("value")))).collect())
    m = len(lengths)
    for row in approx.approx_message_length_quantiles(spark, sf001).collect():
        q, v = row["q"], row["words"]
        below = sum(1 for n in lengths if n < v)
        at_most = sum(1 for n in lengths if n <= v)
        assert below <= (q + 0.01) * m and at_most >= (q - 0.01) * m


def test_cells_export_round_trips_through_the_store_reader(spark, sf001):
    from wordloom.sources.store import store_totals

    final = store.final_totals(spark, sf001)
    cells = store.totals_cells(spark, sf001).withColumn("version", F.current_timestamp())
    back = store_totals(cells)
    assert back.exceptAll(final).count() == 0 and final.exceptAll(back).count() == 0


def test_cells_export_refuses_counts_over_32_bits(spark):
    import pytest

    totals = spark.createDataFrame([("a", 2147483647, "20240104"), ("b", 2147483648, None)],
                                   "word string, count bigint, date string")
    with pytest.raises(Exception):
        to_cells(totals).collect()
    ok = to_cells(totals.filter("word = 'a'")).collect()
    assert {(r["family"], bytes(r["value"])) for r in ok} == {
        ("word", b"a"), ("count", bytes.fromhex("7FFFFFFF")), ("date", b"20240104")}


def test_console_preview_shows_true_pairs(spark, sf001, capsys):
    counts = {(r["batch_start"], r["word"]): r["count"] for r in sockets.socket_counts(spark, sf001).collect()}
    per_batch = {}
    for (b, _), _c in counts.items():
        per_batch[b] = per_batch.get(b, 0) + 1
    shown = sockets.socket_console_preview(spark, sf001).collect()
    printed = capsys.readouterr().out
    assert all(f"batch {r['batch_start']}: ({r['word']},{r['count']})\n" in printed for r in shown)
    assert len({(r["batch_start"], r["word"]) for r in shown}) == len(shown)
    for r in shown:
        assert counts[(r["batch_start"], r["word"])] == r["count"]
    got = {}
    for r in shown:
        got[r["batch_start"]] = got.get(r["batch_start"], 0) + 1
    assert got == {b: min(10, n) for b, n in per_batch.items()}


def test_for_each_side_effect_reaches_every_line(spark, sf001):
    receipt = sockets.for_each_side_effect(spark, sf001).first()
    lines = spark.read.parquet(f"{sf001}/socket_lines.parquet")
    assert receipt["lines_delivered"] == lines.count()
    prefix_len = len(sockets.CONSUMER_PREFIX)
    chars = lines.agg(F.sum(F.length("line") + prefix_len)).first()[0]
    assert receipt["chars_delivered"] == chars


def test_text_scan_of_a_folder_numbers_lines_across_splits(spark, scratch):
    from wordloom.sources.files import read_text_lines

    folder = f"{scratch}/texts"
    os.makedirs(folder)
    with open(f"{folder}/a.txt", "w") as f:
        f.write("a0\na1\n")
    with open(f"{folder}/b.txt", "w") as f:
        f.write("".join(f"b{i}\n" for i in range(5000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_text_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in lines:
        by_file.setdefault(os.path.basename(r["path"]), {})[r["line_no"]] = r["line"]
    assert by_file["a.txt"] == {1: "a0", 2: "a1"}
    assert by_file["b.txt"] == {i + 1: f"b{i}" for i in range(5000)}


def test_dedupe_keeps_one_row_per_position(spark, data_root):
    from wordloom.sources.messages import dedupe_positions

    columns = ["topic", "partition", "offset", "timestamp", "value", "key"]
    for scale in ("sf0.01", "odd"):
        msgs = spark.read.parquet(os.path.join(data_root, scale, "topic_messages.parquet"))
        got, want = dedupe_positions(msgs, columns), msgs.select(*columns).distinct()
        assert got.count() == msgs.select("topic", "partition", "offset").distinct().count()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from wordloom.plans import store as store_plans

    jobs = [sockets.socket_running_totals, topics.kafka_daily_word_increments,
            topics.kafka_rows_written, store_plans.running_totals_by_batch]
    utc = [sorted(map(tuple, job(spark, sf001).collect())) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = [sorted(map(tuple, job(spark, sf001).collect())) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_results_do_not_depend_on_the_chunk_size(spark, data_root):
    for scale in ("sf0.01", "odd"):
        tables = os.path.join(data_root, scale)
        for job in (topics.offset_gaps, topics.late_messages):
            whole, cut = job(spark, tables), job(spark, tables, chunk=50)
            assert whole.exceptAll(cut).count() == 0 and cut.exceptAll(whole).count() == 0


def test_a_long_top_list_never_gathers_all_rows(spark):
    from wordloom.operators.counts import top_k

    words = spark.range(20_000).select(F.col("id").cast("string").alias("word"), (F.col("id") % 100).alias("count"))
    top = top_k(words, 5000)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert [r["rank"] for r in top.orderBy("rank").collect()] == list(range(1, 5001))


def test_folder_readers_match_the_table_readers(spark, scratch):
    from wordloom.sources.files import file_lines, read_lines, read_records, read_text_lines

    folder = f"{scratch}/landing"
    os.makedirs(f"{folder}/sub")
    contents = {"a.txt": b"x y\r\nz\n\n", "sub/b.txt": b"1;2;;\r3\n", "empty.txt": b""}
    for name, data in contents.items():
        with open(f"{folder}/{name}", "wb") as f:
            f.write(data)
    lines = {(os.path.relpath(r["path"].replace("file:", ""), folder), r["line_no"], r["line"])
             for r in read_lines(spark, folder).collect()}
    table = spark.createDataFrame(list(contents.items()), "path string, content binary")
    want = {(r["path"], r["line_no"], r["line"]) for r in file_lines(table).collect()}
    assert lines == want
    split_scan = {(os.path.relpath(r["path"].replace("file:", ""), folder), r["line_no"], r["line"])
                  for r in read_text_lines(spark, folder).collect()}
    assert split_scan == want
    fields = {r["line"]: r["fields"] for r in read_records(spark, folder).collect()}
    assert fields["1;2;;"] == ["1", "2"] and fields["3"] == ["3"] and fields[""] == [""]


def test_word_counts_sum_to_the_total_and_top_words_agree(spark, data_root):
    for scale in ("sf0.01", "odd"):
        tables = os.path.join(data_root, scale)
        counts = corpus.corpus_word_counts(spark, tables)
        total = corpus.corpus_total_words(spark, tables).first()
        assert counts.agg(F.sum("count")).first()[0] == total["total_words"]
        assert counts.count() == total["distinct_words"]
        top = corpus.corpus_top_words(spark, tables).orderBy("rank").collect()
        assert all(r["total_words"] == total["total_words"] for r in top)
        best = counts.orderBy(F.desc("count"), "word").limit(10).collect()
        assert [(r["word"], r["count"]) for r in top] == [(r["word"], r["count"]) for r in best]


def test_corpus_and_record_jobs_log_their_lines(spark, sf001, caplog):
    import logging

    from wordloom.plans import records

    with caplog.at_level(logging.INFO, logger="wordloom.jobs"):
        top = corpus.corpus_top_words(spark, sf001).orderBy("rank").collect()
        first = records.record_preview(spark, sf001).orderBy("rec").collect()
    messages = [r.getMessage() for r in caplog.records]
    assert messages[:len(top)] == [f"({r['word']},{r['count']})" for r in top]
    assert f"Nº words: {top[0]['total_words']}" in messages
    assert f"record 1 field 0: {first[0]['fields'][0]}" in messages


def test_command_line_runs_a_job_and_writes_it(spark, sf001, scratch):
    import pytest

    from wordloom.__main__ import main, resolve

    out = f"{scratch}/top"
    main(["corpus.corpus_top_words", sf001, "--out", out])
    written = spark.read.parquet(out)
    assert written.exceptAll(corpus.corpus_top_words(spark, sf001)).count() == 0
    with pytest.raises(SystemExit):
        resolve("nowhere.job")
    with pytest.raises(SystemExit):
        resolve("corpus.no_such_job")
