"""Edge cases of decoding, line cutting, splitting, counting and ranking."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from wordloom.functions.cells import int32_be, int32_be_bytes, is_day_text
from wordloom.functions.text import decode_utf8, format_pair, java_split, prefix, split_lines
from wordloom.functions.time import batch_start, date_stamp, day_stamp
from wordloom.operators.columns import enumerate_fields, join_ordered, where_equals
from wordloom.operators.counts import count_by, top_k, top_k_per_group
from wordloom.operators.tokens import drop_empty, tokenize
from wordloom.sources.files import file_lines


def java_split_in_python(s: str, sep: str) -> list[str]:
    """String.split on a literal one-character separator, in plain Python."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_java_split_matches_python_on_all_short_strings(spark):
    alphabet = ["a", " ", ";", "\t"]
    strings = [""]
    for _ in range(4):
        strings += [s + c for s in strings for c in alphabet if len(s) < 4]
    strings = sorted(set(strings))
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    rows = df.select("s", java_split("s", " ").alias("sp"), java_split("s", ";").alias("sc")).collect()
    for row in rows:
        assert row["sp"] == java_split_in_python(row["s"], " "), row["s"]
        assert row["sc"] == java_split_in_python(row["s"], ";"), row["s"]


def test_record_split_fixtures(spark):
    cases = {"3;;x": ["3", "", "x"], "4;y;;": ["4", "y"], ";z": ["", "z"], ";;": [],
             "": [""], '5;"a;b"': ["5", '"a', 'b"']}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r["line"]: r["f"] for r in df.select("line", java_split("line", ";").alias("f")).collect()}
    assert got == cases


def test_null_line_gives_no_words(spark):
    df = spark.createDataFrame([(None,), ("a",)], "line string")
    assert [r["word"] for r in tokenize(df).collect()] == ["a"]


def test_decode_replaces_ill_formed_bytes_like_python(spark):
    random.seed(3)
    # Made-up byte strings for the test, most of them deliberately ill-formed.
    pieces = [b"\x80", b"\xc3\xa9", b"\xe2\x82", b"\xf0\x9f\x98\x80", b"\xed\xa0\x80", b"a", b"\xff",
              b"\xef\xbb\xbf", b"\xf4\x90\x80\x80", b"\xe0\xa0"]
    samples = [b"".join(random.choice(pieces) for _ in range(random.randint(0, 6))) for _ in range(500)]
    df = spark.createDataFrame(list(enumerate(samples)), "i int, b binary")
    for row in df.select("i", decode_utf8("b").alias("s")).collect():
        assert row["s"] == samples[row["i"]].decode("utf-8", errors="replace")


def test_lines_of_a_file(spark):
    # Made-up files for the test; "latin" is deliberately not UTF-8.
    files = spark.createDataFrame(
        [("a", b"a b\r\nc\rd\n\ne\n"), ("empty", b""), ("nl", b"\n"), ("tail", b"x\ny"),
         ("bom", b"\xef\xbb\xbfhi\r\n"), ("latin", b"caf\xe9\n")],
        "path string, content binary",
    )
    got = {}
    for r in file_lines(files).orderBy("path", "line_no").collect():
        got.setdefault(r["path"], []).append(r["line"])
    assert got == {"a": ["a b", "c", "d", "", "e"], "nl": [""], "tail": ["x", "y"],
                   "bom": ["﻿hi"], "latin": ["caf�"]}


def test_split_lines_keeps_blank_lines(spark):
    df = spark.createDataFrame([("x\n\n  \ny",)], "t string")
    assert df.select(split_lines("t")).first()[0] == ["x", "", "  ", "y"]


WORD_LINES = ["a b a", "b  c", " a", "c  ", "", "   ", "A a, a\tb", "año año", None]
WORD_COUNTS = [("", 3), ("a", 3), ("año", 2), ("b", 2), ("c", 2), ("A", 1), ("a\tb", 1), ("a,", 1)]


def test_word_counts_and_top_k_fixture(spark):
    lines = spark.createDataFrame([(s,) for s in WORD_LINES], "line string")
    words = tokenize(lines)
    assert words.count() == 15
    counts = count_by(words, "word")
    ranked = [(r["word"], r["count"]) for r in top_k(counts, 100).orderBy("rank").collect()]
    assert ranked == WORD_COUNTS
    top3 = [(r["rank"], r["word"]) for r in top_k(counts, 3).orderBy("rank").collect()]
    assert top3 == [(1, ""), (2, "a"), (3, "año")]
    assert drop_empty(words).count() == 12


def test_top_k_per_group_does_not_depend_on_partitioning(spark):
    rows = [(g, f"w{i}", (i * 7919 + g) % 13) for g in range(5) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, word string, count bigint")
    a = top_k_per_group(df, 4, by=["g"]).collect()
    b = top_k_per_group(df.repartition(17), 4, by=["g"]).collect()
    assert sorted(a) == sorted(b)
    expected = []
    for g in range(5):
        grp = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:4]
        expected += [(g, w, c, i + 1) for i, (_, w, c) in enumerate(grp)]
    assert sorted((r["g"], r["word"], r["count"], r["rank"]) for r in a) == sorted(expected)


def test_top_k_plan_has_no_global_sort_or_python(spark, sf001):
    from wordloom.plans.corpus import corpus_top_words

    plan = corpus_top_words(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "TakeOrderedAndProject" in plan or "WindowGroupLimit" in plan


def test_batches_and_days(spark):
    df = spark.createDataFrame([("2024-03-04 00:00:04.999",), ("2024-03-04 00:00:05",)], "s string").select(
        F.to_timestamp("s").alias("ts")
    )
    rows = df.select(batch_start("ts").cast("string"), day_stamp("ts")).collect()
    assert [tuple(r) for r in rows] == [("2024-03-04 00:00:00", "20240304"), ("2024-03-04 00:00:05", "20240304")]


def test_count_cells_round_trip_and_overflow(spark):
    import pytest

    values = [0, 1, 4, -1, 2147483647, -2147483648]
    df = spark.createDataFrame([(v,) for v in values], "c bigint")
    enc = df.select("c", int32_be_bytes("c").alias("b"))
    rows = enc.select("c", "b", int32_be("b").alias("back")).collect()
    for r in rows:
        assert bytes(r["b"]) == r["c"].to_bytes(4, "big", signed=True)
        assert r["back"] == r["c"]
    over = spark.createDataFrame([(2147483648,)], "c bigint")
    with pytest.raises(Exception):
        over.select(int32_be_bytes("c")).collect()


def test_day_text(spark):
    df = spark.createDataFrame([(b"20240104",), (b"2024-01-04",), (b"20240230",), (b"2024010a",)], "v binary")
    assert [r[0] for r in df.select(is_day_text("v")).collect()] == [True, False, False, False]


def test_column_operators(spark):
    items = spark.createDataFrame([(["x", "y", "z"],)], "items array<string>")
    assert [(r["pos"], r["value"]) for r in enumerate_fields(items, "items").collect()] == [
        (0, "x"), (1, "y"), (2, "z")]
    flat = enumerate_fields(items, "items")
    assert [r["value"] for r in where_equals(flat, "value", "x").collect()] == ["x"]
    assert join_ordered(flat, "value", "pos").first()["joined"] == "x,y,z"


def test_user_functions(spark):
    from wordloom.functions.user import check, map_values, predicate, with_supplied

    df = spark.createDataFrame([("hello",)], "v string")
    assert check(df, F.col("v") == "hola").first()["status"] == "[FAILED]"
    assert check(df, F.col("v") == "hello").first()["status"] == "[OK]"
    assert check(df, lambda s: s == "hello", col="v").first()["status"] == "[OK]"
    assert df.select(predicate("v", lambda s: s == "hola")).first()[0] is False
    assert df.select(prefix("v", "Message from consumer:")).first()[0] == "Message from consumer:hello"
    assert map_values(df, "v", F.upper, "u", native=True).first()["u"] == "HELLO"
    assert map_values(df, "v", lambda s: s.upper(), "u").first()["u"] == "HELLO"
    assert with_supplied(df, "label", lambda: "STOCK").first()["label"] == "STOCK"
    assert df.select(format_pair(F.lit("a"), F.lit(3))).first()[0] == "(a,3)"
    assert df.select(format_pair(F.lit(""), F.lit(3), "arrow")).first()[0] == " => 3"


def test_for_each_runs_once_per_row(spark):
    from wordloom.functions.user import for_each

    seen = spark.sparkContext.accumulator(0)
    df = spark.range(0, 1000).select(F.col("id").cast("string").alias("v"))
    for_each(df.repartition(7), "v", lambda v: seen.add(int(v)))
    assert seen.value == sum(range(1000))


def test_int_range(spark):
    from wordloom.sources.ranges import int_range

    df = int_range(spark, partitions=4)
    assert df.agg(F.count("*"), F.min("id"), F.max("id")).first() == (100000, 0, 99999)


import pytest


def test_running_sum_max_and_previous_match_brute_force(spark):
    from wordloom.operators.prefix import previous_value, running

    rng = random.Random(11)
    rows = []
    for g in ("hot", "a", "b"):
        n = 400 if g == "hot" else 7
        orders = rng.sample(range(10_000), n)
        rows += [(g, o, rng.randint(-5, 50)) for o in orders]
    df = spark.createDataFrame(rows, "g string, o bigint, v bigint")
    chunk = F.floor(F.col("o") / F.lit(97))
    summed = running(df, ["g"], "o", "v", "s", chunk=chunk).collect()
    maxed = running(df, ["g"], "o", "v", "m", chunk=chunk, how="max", include_current=False).collect()
    prev = previous_value(df, ["g"], "o", "v", "p", chunk=chunk).collect()
    by_group = {}
    for g, o, v in rows:
        by_group.setdefault(g, []).append((o, v))
    want_s, want_m, want_p = {}, {}, {}
    for g, items in by_group.items():
        items.sort()
        total, best, last = 0, None, None
        for o, v in items:
            want_m[(g, o)] = best
            want_p[(g, o)] = last
            total += v
            want_s[(g, o)] = total
            best = v if best is None else max(best, v)
            last = v
    assert {(r["g"], r["o"]): r["s"] for r in summed} == want_s
    assert {(r["g"], r["o"]): r["m"] for r in maxed} == want_m
    assert {(r["g"], r["o"]): r["p"] for r in prev} == want_p


def test_lines_and_words_match_plain_python_on_random_files(spark):
    import re

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    # Made-up file pieces for the test, some deliberately ill-formed UTF-8.
    piece = st.sampled_from([b"a", b"B", b" ", b"  ", b"\r", b"\n", b"\r\n", b"\t", b";",
                             b"\xc3\xa9", b"\xe9", b"\xef\xbb\xbf", b"\x80", b"\xe2\x82", b"\xc2\xa0"])
    files = st.lists(st.lists(piece, max_size=14).map(b"".join), min_size=1, max_size=30)

    @settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
    @given(files)
    def check(contents):
        rows = [(str(i), c) for i, c in enumerate(contents)]
        df = spark.createDataFrame(rows, "path string, content binary")
        got = sorted(
            (r["path"], r["line_no"], r["pos"], r["word"])
            for r in tokenize(file_lines(df), keep=("path", "line_no"), pos="pos").collect()
        )
        want = []
        for path, content in rows:
            lines = re.split(r"\r\n|\r|\n", content.decode("utf-8", errors="replace"))
            if lines[-1] == "":
                lines.pop()
            for n, line in enumerate(lines, start=1):
                want += [(path, n, p, w) for p, w in enumerate(java_split_in_python(line, " "))]
        assert got == sorted(want)

    check()


def test_a_day_is_stamped_as_text(spark):
    days = ["20240307", "2024-03-07", dt.date(2024, 3, 7)]
    row = spark.range(1).select(*[date_stamp(day).alias(str(i)) for i, day in enumerate(days)], date_stamp().alias("today")).first()
    assert row[:3] == ("20240307",) * 3 and len(row.today) == 8


def test_separators_are_single_characters():
    with pytest.raises(ValueError):
        java_split("line", "::")
