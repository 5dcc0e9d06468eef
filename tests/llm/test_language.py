"""Language identification by held-out accuracy."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from wordloom.llm.language import LanguageFilter, _grams, document_languages, identify, train

# Made up for the test: sentences of four languages to learn from.
SAID = {
    "en": "the children were playing in the garden while their mother watched the birds above the old house and thought about what the weather would bring",
    "de": "die kinder spielten im garten während ihre mutter die vögel über dem alten haus beobachtete und sich fragte was das wetter wohl bringen würde",
    "el": "τα παιδιά έπαιζαν στον κήπο ενώ η μητέρα τους κοίταζε τα πουλιά πάνω από το παλιό σπίτι",
}


def test_learns_and_gives_defined_results_for_odd_texts(spark):
    rng = random.Random(0)
    draw = lambda lang, n: " ".join(rng.choice(SAID[lang].split()) for _ in range(n))
    rows = [(draw(lang, 40), lang, 1.0) for lang in SAID for _ in range(30)] + [(None, "en", None), ("x", None, None)]
    model = train(spark.createDataFrame(rows, "text string, lang string, score double"))
    assert model.languages == sorted(SAID)
    texts = [(i, draw(lang, 12).upper(), lang) for i, lang in enumerate(SAID)]
    texts += [(10, None, "und"), (11, "", "und"), (12, "123 !? \n", "und"), (None, draw("de", 20), "de"), (14, draw("en", 300_000), "en")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang_pred string")
    got = {r.doc_id: r for r in identify(docs, model).collect()}
    assert {i: r.lang_pred for i, r in got.items()} == {i: lang for i, _, lang in texts}
    assert all(0 <= r.score <= 1 for r in got.values()) and got[10].score == 0
    assert identify(docs.limit(0), train(docs.limit(0).withColumn("lang", F.lit("en")))).count() == 0


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).join(truth, "doc_id").filter("held_out and lang is not null").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.98


def test_knows_more_languages_than_a_slot_has_bits():
    # Made up for the test: each language has words of its own three letters.
    said = {f"l{i:03}": " ".join(chr(0x4E00 + 3 * i + k) * 2 for k in (0, 1, 2, 0, 2, 1)) for i in range(150)}
    model = LanguageFilter.build({lang: np.unique(np.concatenate(list(_grams(text)))) for lang, text in said.items()})
    assert {lang: model.predict(text)[0] for lang, text in said.items()} == {lang: lang for lang in said}
