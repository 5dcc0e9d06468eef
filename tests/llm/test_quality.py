"""Quality rules against a plain Python count."""

import random
import re
import time

from wordloom.llm.quality import clean_documents

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    w = WORDS.findall(text)
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    at = {}
    for i in range(len(w) - 4):
        at.setdefault(tuple(w[i : i + 5]), []).append(i)
    covered = {i + k for where in at.values() if len(where) > 1 for i in where for k in range(5)}
    return (
        len(w),
        sum(map(len, w)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(covered),
        len(w) < 10 or 100 * len(covered) > 20 * len(w),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "é#ü |  x", "a b c d e a b c d e", "one two\none two\n\none two\r"]
    texts += ["".join(rng.choice(["a", "b", "ab", "#", " ", " ", " ", "\n", "\t"]) for _ in range(rng.randrange(300))) for _ in range(60)]
    texts += [" ".join(rng.choice("abc") for _ in range(5000))]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(None, "x", "other"), (1, "", "other")]
    got = clean_documents(spark.createDataFrame(rows, "doc_id long, text string, n_words string")).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for i, text in enumerate(texts):
        r = by_id[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected(text), repr(text)
        assert not (r.base_failed and r.kept)


def test_lines_are_removed_and_documents_rejected(spark):
    # Made up for the test: prose with page furniture, and a page that is all furniture.
    prose = "The river was quiet in the early morning light.\nNobody had crossed the old bridge since spring."
    page = "Home | News | Sport | Weather | Contact | About | Help\nCopyright 2020 Example. All rights reserved."
    shout = "\n".join(f"BUY!! {w}!! NOW!! TODAY!! {w}ER!!" for w in ("CHEAP", "BEST", "NEW", "FREE"))
    rows = [(1, prose), (2, prose + "\n" + "Home | News | Help"), (3, page), (4, shout)]
    got = {r.doc_id: r for r in clean_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].kept and got[1].clean_text == prose and got[1].lost == 0
    assert got[2].kept and got[2].clean_text == prose
    assert not got[3].kept and not got[3].base_failed and got[3].clean_text == ""
    assert not got[4].kept


def test_long_runs_of_marks_cost_no_more_than_letters(spark):
    def seconds(text):
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        began = time.monotonic()
        clean_documents(docs).collect()
        return time.monotonic() - began

    letters = min(seconds("a" * 300_000 + " x.") for _ in range(2))
    for run in ("=", "!", "#!", "."):
        assert seconds(run * (300_000 // len(run)) + "x.") < 5 * letters + 5


def test_empty_table(spark):
    assert clean_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
