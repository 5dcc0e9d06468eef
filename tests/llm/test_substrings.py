"""Repeated passages against a dictionary of all windows."""

import random
import re

import numpy as np

from wordloom.llm import substrings
from wordloom.llm.substrings import remove_repeats

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(texts, size=13):
    words = {i: WORDS.findall(t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k : k + size]), i)
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - size + 1) if first[tuple(w[k : k + size])] < i for j in range(size)}
        out[i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    return out


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substrings, "PACKED", 3000)
    monkeypatch.setattr(substrings, "BUCKET_WINDOWS", 2000)
    rng = random.Random(2)
    fresh = lambda n: [f"w{rng.randrange(10**6)}é" for _ in range(n)]
    passages = [fresh(n) for n in (12, 13, 14, 30, 80)]
    texts = [None, "", " \n ", "a " * 13, "a " * 14, "a " * 40]
    for _ in range(200):
        parts = [rng.choice([rng.choice(passages), fresh(rng.randrange(30))]) for _ in range(rng.randrange(1, 6))]
        texts.append(rng.choice(["", "\n"]) + "".join(w + rng.choice([" ", "\n", " \t", "\x0b"]) for p in parts for w in p))
    texts += [texts[20]] * 5 + [" ".join(fresh(60_000) + passages[4])]
    ids = rng.sample(range(10**9), len(texts))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in zip(ids, texts)], "doc_id long, text string, start int, spans string")
    expected = brute_force(dict(zip(ids, texts)))
    rows = remove_repeats(docs.repartition(5)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_removed, WORDS.findall(r.kept_text or "")) == expected[r.doc_id]
        assert r.n_removed == sum(s.end - s.start for s in r.removed)
        assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:]))


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (7, text + " end"), (9, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed, r.kept_text) for r in remove_repeats(docs).collect() if r.kept_text is not None)
    assert got == [(0, 0, text), (5, 0, text), (5, 0, text), (7, 20, "end")]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_a_passage_in_all_documents_fills_no_bucket(spark, monkeypatch):
    monkeypatch.setattr(substrings, "PACKED", 3000)
    monkeypatch.setattr(substrings, "BUCKET_WINDOWS", 2000)
    rng = random.Random(6)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage = fresh(30)
    texts = [" ".join(passage + fresh(6)) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    held, settled = {}, 0
    for row in substrings._pack_windows(docs, 13, buckets=50).collect():
        starts, ends = (np.frombuffer(row[side], np.int32) for side in ("starts", "ends"))
        held[row.bucket] = held.get(row.bucket, 0) + int((ends - starts).sum())
        settled += row.hashes is None
    assert settled and max(held.values()) < 2 * 2000
    expected = brute_force(dict(enumerate(texts)))
    assert all(r.n_removed == expected[r.doc_id][1] for r in remove_repeats(docs).collect())
