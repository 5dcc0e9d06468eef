"""Vocabulary jobs against plain Python."""

from __future__ import annotations

import math
import os
import unicodedata
from collections import Counter, defaultdict

import pytest

from tests import plain
from wordloom.plans import vocabulary
from wordloom.sources.tables import load_table


@pytest.fixture(params=["sf0.01", "odd"])
def corpus(request, spark, data_root):
    """The folder of tables, and each file's lines as lists of non-empty words."""
    tables = os.path.join(data_root, request.param)
    files = load_table(spark, tables, "corpus_files").select("file_id", "path", "content").collect()
    lines = {(r.file_id, r.path): [[w for w in li.split(" ") if w] for li in plain.lines(plain.decode(bytes(r.content)))] for r in files}
    return tables, lines


def test_spelling_variants(spark, corpus):
    tables, files = corpus
    words = Counter(w for lines in files.values() for line in lines for w in line)
    groups = defaultdict(dict)
    for word, n in words.items():
        kept = [i for i, c in enumerate(unicodedata.normalize("NFC", word)) if unicodedata.category(c)[0] in "LMN"]
        if kept:
            inner = unicodedata.normalize("NFC", word)[kept[0] : kept[-1] + 1]
            groups[unicodedata.normalize("NFC", inner.casefold())][word] = n
    want = set()
    for base, found in groups.items():
        if len(found) > 1:
            main = min(found, key=lambda w: (-found[w], w.encode()))
            want.add((base, len(found), sum(found.values()), main, found[main]))
    got = [tuple(r) for r in vocabulary.corpus_spelling_variants(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want


def test_base_forms():
    forms = {"«Straße!»": "strasse", "don't.": "don't", "Été": "été", "﻿A1": "a1", "--": "", "İ": "i̇"}
    assert {w: vocabulary.base_form(w) for w in forms} == forms


def test_word_pairs(spark, corpus):
    tables, files = corpus
    pairs = Counter(p for lines in files.values() for line in lines for p in zip(line, line[1:]))
    firsts = Counter()
    for (word, _), n in pairs.items():
        firsts[word] += n
    got = {(r.word, r.next_word): (r["count"], r.share) for r in vocabulary.corpus_word_pairs(spark, tables).collect()}
    assert got == {(a, b): (n, n / firsts[a]) for (a, b), n in pairs.items()}


def test_file_keywords(spark, corpus):
    tables, files = corpus
    counts = {key: Counter(w for line in lines for w in line) for key, lines in files.items()}
    held = Counter(w for c in counts.values() for w in c)
    n_files = sum(bool(c) for c in counts.values())
    want = []
    for (file_id, path), found in counts.items():
        scores = {w: n * math.log(n_files / held[w]) for w, n in found.items() if held[w] < n_files}
        # Nine digits tell real differences in these tables from rounding.
        order = sorted(scores, key=lambda w: (-float(f"{scores[w]:.9e}"), w.encode()))[:10]
        want += [(file_id, path, i, w, found[w], held[w], pytest.approx(scores[w])) for i, w in enumerate(order, 1)]
    got = sorted(tuple(r) for r in vocabulary.corpus_file_keywords(spark, tables).collect())
    assert got == sorted(want, key=lambda r: r[:3])


def test_ties_at_the_cut_go_by_word(spark):
    same = 4 * math.log(2)
    rows = [(1, "d", same), (1, "c", 2 * math.log(4)), (1, "b", same * (1 + 1e-12)), (1, "z", 9.0), (1, "a", 1.0), (2, "x", 0.5)]
    top = vocabulary.top_scored(spark.createDataFrame(rows, "file_id int, word string, score double"), 3, "file_id")
    assert sorted((r.file_id, r.rank, r.word) for r in top.collect()) == [(1, 1, "z"), (1, 2, "b"), (1, 3, "c"), (2, 1, "x")]


def edits(word: str, letters: set[str]) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + c + b for a, b in cuts for c in letters} | {a + b[1:] for a, b in cuts if b}
    found |= {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + b[1] + b[0] + b[2:] for a, b in cuts if b[1:]}
    return found - {word}


def base_counts(files) -> Counter:
    counts = Counter(vocabulary.base_form(w) for lines in files.values() for line in lines for w in line)
    del counts[""]
    return counts


def test_word_corrections(spark, corpus):
    tables, files = corpus
    counts = base_counts(files)
    letters = {c for word in counts for c in word}
    want = set()
    for word, n in counts.items():
        near = [w for w in edits(word, letters) if counts.get(w, 0) >= 20 * n] if len(word) >= 5 else []
        if near:
            best = min(near, key=lambda w: (-counts[w], w.encode()))
            want.add((word, n, best, counts[best]))
    got = [tuple(r) for r in vocabulary.corpus_word_corrections(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want


def test_each_edit_corrects(spark):
    # Made-up misspellings; the last two are two edits away.
    rows = [("letter", 100), ("lettter", 1), ("leter", 1), ("lettar", 1), ("lettre", 5), ("eltter", 6), ("tetler", 1), ("leters", 1)]
    found = vocabulary.corrections(spark.createDataFrame(rows, "word string, count bigint")).collect()
    assert {r.word for r in found} == {"lettter", "leter", "lettar", "lettre"}


def test_search_index(spark, corpus):
    tables, files = corpus
    want = {}
    for (file_id, path), lines in files.items():
        for i, line in enumerate(lines, 1):
            for term in filter(None, map(vocabulary.base_form, line)):
                want.setdefault((term, file_id, path), []).append(i)
    index = vocabulary.corpus_search_index(spark, tables)
    got = {(r.term, r.file_id, r.path): (r["count"], r.lines) for r in index.collect()}
    assert got == {key: (len(at), sorted(set(at))) for key, at in want.items()}
    term = next(t for t, _, _ in want if "é" in t)
    spelled = f"«{unicodedata.normalize('NFD', term).upper()}»"
    found = vocabulary.look_up(index, spelled)
    assert {r.file_id for r in found.collect()} == {f for t, f, _ in want if t == term}
    assert "EqualTo(term," in found._jdf.queryExecution().toString()
    assert vocabulary.look_up(index, "--").count() == 0
