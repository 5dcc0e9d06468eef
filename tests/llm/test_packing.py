"""Packed sequences: every id once, no gaps, little padding."""

import itertools
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from wordloom.llm.cutting_stock import patterns
from wordloom.llm.packing import pack_documents
from wordloom.llm.tokenizers import tokenizer_path


def packed(docs, capacity):
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), capacity=capacity).collect()


@pytest.mark.parametrize("capacity", [64, 4096])
def test_every_id_lies_in_one_place(spark, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    rng = random.Random(capacity)
    lengths = [0, 1, 63, 64, 65, 4094, 4095, 4096, 9000, *(rng.randrange(1500) for _ in range(500))]
    texts = [" ".join(rng.choice(["The", "river,", "été", "x1", "<|endoftext|>", "don't"]) for _ in range(n)) for n in lengths]
    rows = [(i, t, 0) for i, t in enumerate([None, *texts])]
    got = packed(spark.createDataFrame(rows, "doc_id long, text string, piece int").repartition(5), capacity)
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t, _ in rows}
    by_doc, by_sequence = {}, {}
    for r in got:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.start)
        assert [r.start for r in pieces] == [0, *itertools.accumulate(r.length for r in pieces)][:-1]
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == want.pop(doc_id)
        assert {r.doc_tokens for r in pieces} == {sum(r.length for r in pieces)}
    assert not want
    for places in by_sequence.values():
        places.sort()
        assert [at for at, _ in places] == [0, *itertools.accumulate(n for _, n in places)][:-1]
        assert sum(n for _, n in places) <= capacity
    if capacity == 4096:
        assert sum(r.length for r in got) > 0.98 * capacity * len(by_sequence)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "b c"), (3, "b c")], "doc_id long, text string")
    got = packed(docs, 4096)
    assert sorted((r.doc_id or 0, r.length) for r in got) == [(0, 2), (3, 3), (3, 3)]
    assert len({r.sequence_id for r in got}) == 1
    assert packed(docs.limit(0), 4096) == []


def least_containers(sizes, counts, capacity):
    """What no packing can do without: large items have a container each, and items
    of at least ``small`` fill up only those that have so much room."""
    large = sizes * 2 > capacity
    bounds = []
    for small in range(1, capacity // 2 + 1):
        roomy, rest = large & (sizes <= capacity - small), ~large & (sizes >= small)
        over = (sizes * counts)[rest].sum() - ((capacity - sizes) * counts)[roomy].sum()
        bounds.append(counts[large].sum() + max(0, over / capacity))
    return max(bounds)


def test_patterns_place_all_items_in_few_containers():
    rng = np.random.default_rng(3)
    for capacity, items in ((10, 5), (10, 3000), (100, 400), (100, 10**7)):
        sizes, counts = np.unique(rng.integers(1, capacity + 1, min(items, 5000)), return_counts=True)
        counts = counts * max(1, items // 5000)
        found = patterns(sizes, counts, capacity)
        total = sum(np.array(p) * n for p, n in found.items())
        assert total.tolist() == counts.tolist()
        assert all(np.array(p) @ sizes <= capacity for p in found)
        assert sum(found.values()) <= 1.01 * least_containers(sizes, counts, capacity) + 0.1 * len(sizes) + 2
