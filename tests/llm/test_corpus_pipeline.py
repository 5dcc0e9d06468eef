"""Stages of the corpus pipeline on small made-up tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import cut_repeated_passages, drop_near_duplicates, encode_pieces, identify_language, mix_domains
from wordloom.llm import mixing

# Made up for the test: words that only texts of one kind have.
OWN = {"good": "river garden history letter", "poor": "zz qq xx ww", "en": "the house and garden", "de": "und nicht über Straße"}
COLUMNS = "doc_id long, text string, lang string, row int, n_chars long"


def written(rng, kind, n=40):
    return " ".join(rng.choice((OWN[kind] + " of in at").split()) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, 7, len(t or "")) for i, t, lang in rows], COLUMNS)


def test_language_stage_keeps_known_languages(spark, scratch):
    rng = random.Random(1)
    known = [(i, written(rng, lang), lang) for i, lang in enumerate(["en", "de"] * 100)]
    other = [(900, None, "en"), (901, "", None), (902, "12 34", None), (903, "漢字 仮名 " * 30, None)]
    docs = table(spark, known + other)
    kept = identify_language(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted((i, t, lang, 7, len(t)) for i, t, lang in known)
    assert identify_language(spark, docs.limit(0), scratch).count() == 0


def test_duplicate_stage_keeps_one_of_each_group(spark, scratch):
    words = [str(i) for i in range(100)]
    texts = {1: words, 2: words[1:], 3: words, 5: words[:50], 6: [], 7: []}
    docs = table(spark, [(i, " ".join(t), "en") for i, t in texts.items()] + [(5, " ".join(words[:50]), "en"), (8, None, None)])
    kept = drop_near_duplicates(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5, 6, 7, 8]


def test_passage_stage_cuts_later_copies(spark, scratch):
    passage = " ".join(str(i) for i in range(20))
    docs = table(spark, [(1, f"a {passage} b", "en"), (2, f"c {passage} d", "en"), (3, passage, "en"), (4, None, None), (None, passage, "en")])
    cut = cut_repeated_passages(spark, docs, scratch)
    assert cut.columns == docs.columns
    got = {r.doc_id: (r.text and r.text.split(), r.n_chars) for r in cut.collect()}
    assert got.pop(2) == (["c", "d"], len("c d"))
    assert got == {1: (f"a {passage} b".split(), len(passage) + 4), 4: (None, None), None: (passage.split(), len(passage))}


@pytest.mark.parametrize("weights,rates", [({"good": 0.98, "poor": 0.02}, (1, 0.04)), ({"good": 1, "poor": 0.35}, (1, 0.7)), ({"good": 1, "poor": 0.7}, (1, 1.4))])
def test_mixing_stage_meets_the_wanted_rates(spark, scratch, monkeypatch, weights, rates):
    monkeypatch.setattr(mixing, "WEIGHTS", weights)
    rng = random.Random(4)
    rows = [(i, written(rng, "poor" if i % 3 == 0 else "good"), int(i % 3 > 0), 0) for i in range(9000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    docs = labelled.select("doc_id", "text")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labelled.select("doc_id", "quality", "toxic").write.parquet(f"{scratch}/labels.parquet")
    used = mix_domains(spark, docs, scratch)
    assert used.columns == docs.columns
    counts = {r.poor: r["count"] for r in used.groupBy((F.col("doc_id") % 3 == 0).alias("poor")).count().collect()}
    assert counts[False] / 6000 == pytest.approx(rates[0], abs=0.02)
    assert counts[True] / 3000 == pytest.approx(rates[1], abs=0.02)


def test_encoding_stage_gives_the_text_back(spark, scratch):
    docs = table(spark, [(1, "Straße und Garten", "de"), (2, None, None)])
    got = {r.doc_id: (r.n_tokens, len(np.array(r.ids)), r.decoded) for r in encode_pieces(spark, docs, scratch).collect()}
    assert got[2] == (0, 0, "")
    assert got[1][0] == got[1][1] > 3 and got[1][2] == "Straße und Garten"


def test_stages_pass_their_documents_on(spark, scratch):
    rng = random.Random(6)
    rows = [(i, written(rng, "en", 60), "en") for i in range(40)]
    table(spark, [*rows, (99, rows[5][1], "en"), (100, None, None)]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()) == list(range(40))
