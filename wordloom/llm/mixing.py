"""Mixing documents so that each domain gets its share of the tokens.

A classifier learnt from a table of labelled documents gives every document a
probability for each domain. A document's tokens count towards its domains by
these probabilities. Document rates, how often each document is to be used, are
then fitted by least squares with projected gradient steps: no rate falls below
zero, and the expected tokens of each domain approach their target.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.columns import words
from wordloom.session import materialize
from wordloom.sources.tables import load_table

# Labelled documents that the classifier is fitted on, at most (expected number).
MAX_LABELLED = 20_000
FEATURES = 1 << 15
# Shares of the mixture by domain.
WEIGHTS = {"good": 0.98, "poor": 0.02, "toxic": 0.0}
# Steps end when every domain is this close to its target, or when a step changes
# the use of every domain by less than this, both as a share of the domain's own
# tokens. Some targets can't be met: a domain whose documents also belong to
# others keeps a few.
TOLERANCE = 1e-3
MAX_STEPS = 60


@dataclass(frozen=True)
class DomainClassifier:
    domains: list[str]
    model: LogisticRegressionModel

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` as column ``row``, with ``n_tokens`` (its words)
        and ``posterior``, a probability per domain."""
        rows = _features(docs.select(F.struct(*docs.columns).alias("row"), F.col("text")))
        posterior = vector_to_array("probability").alias("posterior")
        return self.model.transform(rows).select("row", "n_tokens", posterior)


def _features(rows: DataFrame) -> DataFrame:
    """Which words occur, hashed, and how many there are."""
    split = rows.withColumn("words", words(F.lower("text"))).withColumn("n_tokens", F.size("words"))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="features").transform(split)


def _sampled_shares(counts: list[int], most: int) -> list[float]:
    """The share of each domain's rows to draw so that ``most`` are expected in
    all: half of them are dealt equally, so rare domains are kept whole, and the
    rest in proportion to the rows left."""
    dealt = [min(count, most / (2 * len(counts))) for count in counts]
    left = sum(counts) - sum(dealt)
    share = min(1.0, (most - sum(dealt)) / left) if left else 1.0
    return [(few + share * (count - few)) / count for few, count in zip(dealt, counts)]


def train_domains(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> DomainClassifier | None:
    """Fit a classifier on ``labelled`` (``text``, ``domain``), on a random
    sample of each domain where there are more than ``max_labelled`` rows; rows
    weigh as many as they stand for. Rows without text or domain are left out.
    None if fewer than two domains remain."""
    rows = labelled.select("text", "domain").filter("text is not null and domain is not null")
    counts = {r["domain"]: r["count"] for r in rows.groupBy("domain").count().collect()}
    if len(counts) < 2:
        return None
    domains = sorted(counts)
    shares = F.array(*map(F.lit, _sampled_shares([counts[domain] for domain in domains], max_labelled)))
    label = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("int") - 1
    sample = rows.withColumn("label", label).withColumn("share", F.get(shares, F.col("label"))).filter(F.rand(11) < F.col("share"))
    chosen = _features(sample).select("features", F.col("label").cast("double"), (1 / F.col("share")).alias("weight"))
    fitted = LogisticRegression(family="multinomial", regParam=0.002, maxIter=60, weightCol="weight").fit(materialize(chosen, "labelled"))
    return DomainClassifier(domains, fitted)


def _stepped(rate: Column, step: Column) -> Column:
    """The rate of a document after one more step, from its ``posterior``."""
    pull = F.aggregate(F.zip_with("posterior", step, lambda p, s: p * s), F.lit(0.0), lambda total, x: total + x)
    return F.greatest(F.lit(0.0), rate - pull)


def _rate(steps: list[list[float]]) -> Column:
    """The rate of a document after these steps, from its ``posterior``."""
    if not steps:
        return F.lit(1.0)
    return F.aggregate(F.array(*[F.array(*map(F.lit, step)) for step in steps]), F.lit(1.0), _stepped)


def fit_rates(posteriors: DataFrame, domains: list[str], weights: dict[str, float]) -> Column:
    """The rate of each document as an expression over its ``posterior``.

    The target of a domain is its weight's share of the mixture, whose size is
    such that the domain with the largest weight keeps its tokens. Errors are
    measured against each domain's present tokens; a step of length one then
    never overshoots. A step needs one number per domain from all documents,
    and a document's rate follows from the steps alone, so nothing is stored
    between them.
    """
    expected = lambda rate: [
        F.coalesce(F.sum(rate * F.col("n_tokens") * F.get("posterior", F.lit(k))), F.lit(0.0)) for k in range(len(domains))
    ]
    present = [max(1.0, total) for total in posteriors.agg(*expected(F.lit(1.0))).first()]
    leading = max(domains, key=lambda d: weights.get(d, 0.0))
    size = present[domains.index(leading)] / (weights.get(leading) or 1.0)
    target = [size * weights.get(domain, 0.0) for domain in domains]
    largest = lambda tokens: max(abs(x) / now for x, now in zip(tokens, present))
    totals, steps = present, []
    while len(steps) < MAX_STEPS and largest(total - wanted for total, wanted in zip(totals, target)) > TOLERANCE:
        steps.append([(total - wanted) / now for total, wanted, now in zip(totals, target, present)])
        rated = posteriors.withColumn("before", _rate(steps[:-1]))
        rated = rated.withColumn("rate", _stepped(F.col("before"), F.array(*map(F.lit, steps[-1]))))
        found = rated.agg(*expected(F.col("rate")), *expected(F.abs(F.col("rate") - F.col("before")))).first()
        totals, moved = found[: len(domains)], found[len(domains) :]
        if largest(moved) <= TOLERANCE:
            break
    return _rate(steps)


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Fit a rate for every row of ``docs`` (``text`` and any other columns).

    Returns ``row``, the input row; ``n_tokens``; ``domains``, the probability
    of each domain by name; and ``rate``, how often the row is to be used.

    A null text counts as empty: it has no tokens and the rate its domains
    give it. Repeated rows get the same rate. Where the labels hold fewer than
    two domains, every rate is 1. An empty table gives an empty result.
    """
    classifier = train_domains(labelled)
    if classifier is None:
        none = F.lit(None).cast("map<string,double>")
        return docs.select(
            F.struct(*docs.columns).alias("row"), F.size(words(F.col("text"))).alias("n_tokens"), none.alias("domains"), F.lit(1.0).alias("rate")
        )
    # Written with the rows, so that each text is classified once; the steps read two columns.
    posteriors = materialize(classifier.posteriors(docs), "posteriors")
    rate = fit_rates(posteriors.select("n_tokens", "posterior"), classifier.domains, weights or WEIGHTS)
    named = F.map_from_arrays(F.array(*map(F.lit, classifier.domains)), "posterior")
    return posteriors.select("row", "n_tokens", named.alias("domains"), rate.alias("rate"))


def labelled_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts of labelled documents with their domain: toxic, good or poor."""
    labels = load_table(spark, tables_dir, "labels").select("doc_id", "quality", "toxic")
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    return docs.join(labels.select("doc_id", domain.alias("domain")), "doc_id").select("text", "domain")


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that the domains have their shares."""
    mixed = mix(load_table(spark, tables_dir, "documents"), labelled_domains(spark, tables_dir))
    return mixed.select("row.doc_id", "n_tokens", "domains", "rate")
