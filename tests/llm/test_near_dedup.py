"""Near-duplicate groups against all pairs compared in Python."""

import random
import re

import numpy as np

from wordloom.llm.near_dedup import _corrected, minima, near_duplicates, pack, shingle_set


def brute_force(texts, size=5):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for n, i in enumerate(ids):
        for j in ids[n + 1 :]:
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def edited(rng, words, share):
    return [str(rng.randrange(10**6)) if rng.random() < share else w for w in words]


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", "  \n", "one", "One", "one two", "É a b c d", "é a b c d"]
    for length in (8, 40, 150, 150, 600):
        base = [str(rng.randrange(10**6)) for _ in range(length)]
        texts += [" ".join(edited(rng, base, rng.choice([0, 0.005, 0.01, 0.02, 0.03, 0.05]))) for _ in range(60)]
    passage = " ".join(str(i) for i in range(40))
    texts += [passage + " " + " ".join(str(rng.randrange(10**6)) for _ in range(30)) for _ in range(40)]
    texts += [" ".join(str(i % 70_000) for i in range(140_000))] * 2
    ids = rng.sample(range(10**6), len(texts))
    rows = [(i, t, 0, None) for i, t in zip(ids, texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int, root string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == brute_force(dict(zip(ids, texts)))


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "x"), (2, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True), (2, 2, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_estimate_is_corrected_for_chance():
    rng = np.random.default_rng(0)
    for shared in (0, 300, 800, 1000):
        words = rng.integers(0, 10**9, 1000)
        other = np.concatenate([words[:shared], rng.integers(0, 10**9, 1000 - shared)])
        a, b = (shingle_set(" ".join(map(str, w)).encode(), 1) for w in (words, other))
        truth = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        x, y = (pack(minima(s)).view(np.uint64) for s in (a, b))
        d = x ^ y
        apart = np.bitwise_count((d | (d >> np.uint64(1))) & np.uint64(int("01" * 32, 2))).sum()
        assert abs(_corrected(apart) - truth) < 0.1


def test_texts_of_one_document_link_their_groups(spark):
    a, b = "a b c d e f", "u v w x y z"
    docs = spark.createDataFrame([(5, a), (7, a), (3, b), (5, b)], "doc_id long, text string")
    got = sorted((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(3, 3, True), (5, 3, False), (5, 3, False), (7, 3, False)]


def test_short_texts_at_the_threshold_are_linked(spark):
    # Exactly 80% of their four-word shingles are shared, in pairs and in groups
    # whose members are linked over one text only.
    rng = random.Random(8)
    rows, want = [], {}
    for group in range(3000):
        words = [str(rng.randrange(10**9)) for _ in range(7)]
        texts = [words] + [[*words, str(rng.randrange(10**9))] for _ in range(1 if group % 3 else 6)]
        ids = range(len(rows), len(rows) + len(texts))
        rows += zip(ids, (" ".join(t) for t in rng.sample(texts, len(texts))))
        want |= dict.fromkeys(ids, ids[0])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, shingle_words=4).collect()}
    assert sum(got[i] != c for i, c in want.items()) == 0
