"""Fingerprint likeness against the true likeness of the shingle sets."""

import random

import pytest
from pyspark.sql import functions as F

from wordloom.llm.fingerprints import as_hex, fingerprint_texts, likeness


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


@pytest.mark.parametrize("length", [12, 60, 400, 3000])
def test_likeness_is_unbiased(spark, length):
    rng = random.Random(length)
    rows, truth = [], {}
    for i in range(60):
        a = [str(rng.randrange(10**6)) for _ in range(length)]
        cut = rng.randrange(length + 1)
        b = a[:cut] + [str(rng.randrange(10**6)) for _ in range(length - cut)]
        a, b = " ".join(a), " \n".join(b)
        x, y = shingles(a), shingles(b)
        truth[i] = len(x & y) / len(x | y)
        rows.append((i, a, b))
    df = spark.createDataFrame(rows, "id long, a string, b string")
    both = fingerprint_texts(fingerprint_texts(df, "a", "fa"), "b", "fb")
    errors = [r.likeness - truth[r.id] for r in both.select("id", likeness(both.fa, both.fb).alias("likeness")).collect()]
    assert max(map(abs, errors)) < 0.17
    assert abs(sum(errors) / len(errors)) < 0.03


def test_odd_texts(spark):
    texts = [None, "", " \n", "one", "one ", "two words", "a " * 50_000, "one"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("fingerprint", F.lit("mine"))
    got = {r.id: r for r in fingerprint_texts(df, "text", "fp").select("id", "fingerprint", as_hex(F.col("fp")).alias("hex")).collect()}
    assert all(len(r.hex) == 256 and r.fingerprint == "mine" for r in got.values())
    assert got[0].hex == got[1].hex == got[2].hex == "0" * 256
    assert got[3].hex == got[4].hex == got[7].hex != got[5].hex
    assert fingerprint_texts(df.limit(0), "text", "fp").count() == 0
