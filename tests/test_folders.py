"""Files read in pieces of any size give the lines of the whole files."""

from __future__ import annotations

import logging
import os
import random
from collections import Counter

import pytest

from tests import plain
from wordloom.plans.folders import folder_word_counts
from wordloom.session import materialize
from wordloom.sources import files as sources
from wordloom.sources.files import read_text_lines

BOM = "﻿".encode()
# Made up: endings of all kinds, characters of several bytes, and broken ones.
PIECES = [b"\n", b"\r", b"\r\n", b"\n\n", b" ", b"a", b"word", "é".encode(), "漢🙂".encode(), b"\xe9", b"\xf0\x9f", BOM]


def write(folder: str) -> dict[str, bytes]:
    rng = random.Random(9)
    files = [b"", BOM, BOM + b"\n", BOM + BOM + b"a\r", b"\n", b"\r", b"\r\n", b"abc", b"ab", b"a\r\rb\r\n", BOM + b"a\nb", "é\n".encode() * 20]
    files += [b"".join(rng.choice(PIECES) for _ in range(rng.randrange(1, 40))) for _ in range(25)]
    os.makedirs(folder)
    for i, content in enumerate(files):
        with open(f"{folder}/{i}.txt", "wb") as out:
            out.write(content)
    return {f"{i}.txt": content for i, content in enumerate(files)}


@pytest.mark.parametrize("size", [2, 5, 64, 1 << 20])
def test_pieces_of_any_size(spark, scratch, monkeypatch, size):
    files = write(f"{scratch}/files")

    def store_in_pieces(rows, name):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            return materialize(rows, name)
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")

    monkeypatch.setattr(sources, "materialize", store_in_pieces)
    rows = read_text_lines(spark, f"{scratch}/files").collect()
    got = sorted((os.path.basename(r.path), r.line_no, r.line) for r in rows)
    want = [(name, n, line) for name, content in files.items() for n, line in enumerate(plain.lines(plain.decode(content)), 1)]
    assert got == sorted(want)


def test_word_counts_per_file(spark, scratch, caplog):
    files = write(f"{scratch}/files")
    with caplog.at_level(logging.INFO, "wordloom.jobs"):
        got = {(os.path.basename(r.path), r.word): r["count"] for r in folder_word_counts(spark, f"{scratch}/files").collect()}
    want = Counter((name, w) for name, c in files.items() for line in plain.lines(plain.decode(c)) for w in plain.words(line))
    assert got == want
    assert f"Nº words: {sum(want.values())}" in caplog.text
