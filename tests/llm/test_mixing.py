"""Document rates must bring the domains to their shares."""

import os
import random

import pytest
from pyspark.sql import functions as F

from wordloom.llm.mixing import document_rates, fit_rates, labelled_domains, mix, train_domains


def made_up(domain, rng):
    own = {"good": "river garden history letter", "poor": "zz qq xx ww", "toxic": "fool liar filth scum"}
    return " ".join(rng.choice((own[domain] + " the of and to in").split()) for _ in range(rng.randrange(20, 60)))


def test_expected_tokens_meet_the_targets(spark):
    rng = random.Random(5)
    truth = [rng.choice(["good", "good", "poor", "toxic"]) for _ in range(400)]
    texts = [made_up(d, rng) for d in truth]
    labelled = spark.createDataFrame(list(zip(texts, truth))[:200] + [(None, "good"), ("x", None)], "text string, domain string")
    rows = [(i, t, 0.5, None) for i, t in enumerate(texts)] + [(None, None, None, None), (7, "", 1.0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rate double, features string")
    got = mix(docs, labelled, {"good": 0.5, "poor": 0.5, "toxic": 0.0}).collect()
    assert len(got) == len(rows) and all(r.rate >= 0 for r in got)
    totals = {d: sum(r.rate * r.n_tokens * r.domains[d] for r in got) for d in ("good", "poor", "toxic")}
    present = sum(r.n_tokens * r.domains["good"] for r in got)
    assert totals["good"] == pytest.approx(present, rel=0.02)
    assert totals["poor"] == pytest.approx(present, rel=0.02)
    assert totals["toxic"] < 0.02 * present
    assert mix(docs.limit(0), labelled).count() == 0
    assert {r.rate for r in mix(docs, labelled.limit(0)).collect()} == {1.0}


def test_toxic_documents_go_and_good_ones_stay(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic")
    rows = document_rates(spark, folder).join(labels, "doc_id").filter("quality = 1")
    used = {r.toxic: r.used for r in rows.groupBy("toxic").agg(F.avg((F.col("rate") >= 0.5).cast("int")).alias("used")).collect()}
    assert used[0] > 0.97 and used[1] < 0.4
    assert labelled_domains(spark, folder).filter("domain is null").count() == 0


def test_a_very_rare_domain_is_learnt_from_a_sample(spark):
    rng = random.Random(8)
    truth = ["good"] * 3000 + ["poor"] * 1000 + ["toxic"]
    labelled = spark.createDataFrame([(made_up(d, rng), d) for d in truth], "text string, domain string")
    classifier = train_domains(labelled, max_labelled=40)
    rows = classifier.posteriors(labelled.limit(20)).collect()
    assert classifier.domains == ["good", "poor", "toxic"]
    assert {len(r.posterior) for r in rows} == {3}


def test_a_domain_with_few_tokens_meets_its_target(spark):
    rows = [(50, [1.0, 0.0])] * 4000 + [(50, [0.0, 1.0])] * 2
    posteriors = spark.createDataFrame(rows, "n_tokens int, posterior array<double>")
    rates = posteriors.select("posterior", fit_rates(posteriors, ["good", "toxic"], {"good": 1.0, "toxic": 0.0}).alias("rate"))
    assert {(r.posterior[1], r.rate) for r in rates.collect()} == {(0.0, 1.0), (1.0, 0.0)}
